"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by ``doc_id``.

Each file is a sequence of little-endian 64-bit integers:

1. the encoded words, in blocks;
2. the word offset of each block, then its token offset, each list followed by the end offset;
3. the ``doc_id`` of each document, then its token offset, again followed by the end offset;
4. the word, block and document counts, and the magic number ``S8BTOK01``.

A Parquet ``manifest`` in the same directory lists the files in order. Each task attempt writes to a unique
file name and Spark commits the manifest, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from parcelcast.llm import simple8b
from parcelcast.llm.text import lengths_to_offsets, select_id_and_text, split_by_budget
from parcelcast.llm.tokens import EncodedBatch, Encoding, serialize_ids
from parcelcast.session import get_shuffle_parallelism
from parcelcast.sources import files

_FILE_MAGIC = int.from_bytes(b"S8BTOK01", "little")
_MANIFEST_SCHEMA = "part bigint, file_name string, documents bigint, tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_IDS_PER_READ = 1_000_000


def write_token_files(
    docs: DataFrame, output_dir: str, encoding: Encoding, *, block_size: int = 1024
) -> None:
    """Tokenize documents and write them to a new directory, one file per ``doc_id`` range partition.

    The directory must be accessible to both Spark and Arrow. A null or empty text is stored as just the
    end-of-document token. Rows with duplicate ids are all stored, sorted by text. Rows with a null
    ``doc_id`` have no sort key and are dropped. Empty input produces an empty manifest.
    """
    uri = files.to_arrow_uri(docs.sparkSession, output_dir)

    def write_partition(batches: Iterator[EncodedBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.s8b"
        filesystem, path = FileSystem.from_uri(uri)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
            doc_count, token_count = _write_file(
                stream, chain([first_batch], batches), block_size
            )
        entry = {
            "part": partition_id,
            "file_name": file_name,
            "documents": doc_count,
            "tokens": token_count,
        }
        yield pa.RecordBatch.from_pylist([entry])

    texts = select_id_and_text(docs).dropna(subset="doc_id")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encoding.map_ids(sorted_texts, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The token ids are serialized as little-endian unsigned 32-bit integers.
    """
    uri = files.to_arrow_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = FileSystem.from_uri(uri)
            with filesystem.open_input_file(f"{path}/{entry['file_name']}") as source:
                yield from TokenFile.open(source).documents(entry["start"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    # The manifest has one row per write task, so this unpartitioned window is cheap.
    file_offsets = manifest.selectExpr(
        "file_name", "sum(tokens) OVER (ORDER BY part) - tokens AS start"
    )
    return file_offsets.repartition(get_shuffle_parallelism(spark)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


@dataclass(frozen=True)
class TokenFile:
    """An open token file and its index, providing random access to ranges of token ids."""

    source: pa.NativeFile
    word_offsets: np.ndarray
    id_offsets: np.ndarray
    doc_ids: np.ndarray
    doc_offsets: np.ndarray

    @classmethod
    def open(cls, source: pa.NativeFile) -> TokenFile:
        word_count, block_count, doc_count, magic = np.frombuffer(
            source.read_at(32, source.size() - 32), "<i8"
        )
        if magic != _FILE_MAGIC:
            raise ValueError("This is not a complete token file.")
        section_ends = np.cumsum(
            [block_count + 1, block_count + 1, doc_count, doc_count + 1]
        )
        index = np.frombuffer(
            source.read_at(8 * section_ends[-1], 8 * word_count), "<i8"
        )
        return cls(source, *np.split(index, section_ends[:-1]))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, decoding only the blocks that contain them."""
        first_block = np.searchsorted(self.id_offsets, start, side="right") - 1
        word_start, word_end = self.word_offsets[
            [first_block, np.searchsorted(self.id_offsets, end)]
        ]
        values = simple8b.decode(
            np.frombuffer(
                self.source.read_at(8 * (word_end - word_start), 8 * word_start), "<u8"
            )
        )
        return values[
            start - self.id_offsets[first_block] : end - self.id_offsets[first_block]
        ]

    def documents(self, file_start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of bounded size."""
        for doc_start, doc_end in split_by_budget(
            np.diff(self.doc_offsets), _IDS_PER_READ
        ):
            offsets = self.doc_offsets[doc_start : doc_end + 1]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[doc_start:doc_end],
                    "start": file_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": serialize_ids(
                        self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )


def _write_file(
    stream: pa.NativeFile, batches: Iterable[EncodedBatch], block_size: int
) -> tuple[int, int]:
    """Stream the encoded blocks, then write the index footer. Return the document and token counts."""
    index = []
    for batch in batches:
        packed = simple8b.encode(batch.ids, block_size)
        stream.write(packed.words.astype("<u8").tobytes())
        index.append(
            (
                packed.block_words,
                packed.block_values,
                batch.doc_ids,
                np.diff(batch.bounds),
            )
        )
    block_words, block_tokens, doc_ids, doc_tokens = (
        np.concatenate(parts) for parts in zip(*index)
    )
    trailer = [block_words.sum(), len(block_words), len(doc_ids), _FILE_MAGIC]
    footer = [
        lengths_to_offsets(block_words),
        lengths_to_offsets(block_tokens),
        doc_ids,
        lengths_to_offsets(doc_tokens),
        trailer,
    ]
    stream.write(np.concatenate(footer).astype("<i8").tobytes())
    return len(doc_ids), int(doc_tokens.sum())
