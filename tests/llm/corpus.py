"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from parcelcast.llm.tokens import DEFAULT_TOKENIZER
from parcelcast.operators.reshape import create_local_df

# Input column names that collide with columns the operators create.
COLLIDING_COLUMN_NAMES = """
    size length row rank score count copies target kept keep_id start ids slot shard content chars
    component_id n_shingles spans value weight unwanted_id _word _bits _key_0 a.b""".split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdeéiklmnorstu", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


# Covers nulls in every column; empty, whitespace-only and very long texts; ties; and a duplicate row.
EDGE_CASE_ROWS = [
    (7, None, "web"),
    (3, "", None),
    (-4, " \t\n\v\f\r", "web"),
    (5, "One", "books"),
    (6, "one", "books"),
    (8, "two words", None),
    (9, "twowords ", "Éa"),
    (
        10,
        "\U0001f3e0 naïve façade  漢字 it's  <|endoftext|> 12,5%\n\n end \x00 ",
        "web",
    ),
    (11, random_text(1, 30_000), "books"),
    (12, random_text(2, 40), "web"),
    (12, random_text(2, 40), "web"),
    (2**40, random_text(2, 40), "web"),
    (None, random_text(3, 25), "web"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, plus the colliding columns."""
    rows_with_source = ((*row, "web")[:3] for row in rows)
    df = create_local_df(
        spark, rows_with_source, "doc_id bigint, text string, source string"
    )
    return df.select(
        "*", *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    ).repartition(num_partitions)


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def library_ids(text: str | None, *end: int) -> list[int]:
    """Return the reference token IDs from encoding the whole text in one call, followed by ``end``."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, *end]


def pack_token_ids(token_ids: Iterable[int]) -> bytes:
    return np.array(list(token_ids), "<u4").tobytes()
