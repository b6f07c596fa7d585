"""The layout of encoded rows, and conversions to NumPy matrices and Spark ML vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

NO_SLOT = -1


@dataclass(frozen=True)
class Layout:
    """Records which numeric features vary in the training data, and the slot count of each categorical feature."""

    numeric_varies: tuple[bool, ...]
    slot_counts: tuple[int, ...]

    @property
    def numeric_count(self) -> int:
        return len(self.numeric_varies)

    @property
    def column_count(self) -> int:
        """The number of raw features. Each is one element of either ``numeric_values`` or ``slots``."""
        return self.numeric_count + len(self.slot_counts)

    @property
    def width(self) -> int:
        """The length of the feature vector after one-hot encoding."""
        return self.numeric_count + sum(self.slot_counts)

    @property
    def varies(self) -> bool:
        """Whether any feature is non-constant in the training data."""
        return any(self.numeric_varies) or any(count > 1 for count in self.slot_counts)


def list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(1, len(list_array)))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = matrix.shape[1] * np.arange(len(matrix) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.flatten())


def feature_matrix(numeric_values: pa.Array, slots: pa.Array) -> np.ndarray:
    """Combine encoded rows into one matrix, with the numeric values followed by the slots."""
    return np.hstack(
        [list_array_to_matrix(numeric_values), list_array_to_matrix(slots)]
    )


def with_feature_vectors(encoded_df: DataFrame, layout: Layout) -> DataFrame:
    """Replace ``numeric_values`` and ``slots`` with a sparse ``features`` vector for Spark ML estimators."""
    numeric_exprs = [
        f"numeric_values[{entry}]" for entry in range(layout.numeric_count)
    ]
    width = layout.width
    indices = [str(index) for index in range(len(numeric_exprs))] + [
        f"nullif(slots[{feature}], {NO_SLOT}) + {len(numeric_exprs)}"
        for feature in range(len(layout.slot_counts))
    ]
    values = ", ".join(numeric_exprs + ["1D"] * (len(indices) - len(numeric_exprs)))
    struct_fields = f"0Y AS type, {width} AS size, indices, slice(array({values}), 1, size(indices)) AS values"
    df = encoded_df.selectExpr(
        "*", f"array_compact(array({', '.join(indices)})) AS indices"
    ).selectExpr(
        "* EXCEPT (numeric_values, slots, indices)",
        f"struct({struct_fields}) AS features",
    )
    features_field = StructField(
        "features", VectorUDT(), metadata={"ml_attr": {"num_attrs": width}}
    )
    # A struct cannot be cast to VectorUDT, but Arrow only sees the struct, so an identity map can retype it.
    return df.mapInArrow(
        lambda batches: batches, StructType([*df.schema.fields[:-1], features_field])
    )
