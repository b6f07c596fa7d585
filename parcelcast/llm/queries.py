"""Predefined corpus queries. Each takes a Spark session and a data directory, and reads full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, sha2

from parcelcast.llm.exact_dedup import find_exact_duplicates, strip_whitespace
from parcelcast.llm.identifiers import PII_KINDS
from parcelcast.llm.jaccard import find_near_duplicates
from parcelcast.llm.mixing import compute_source_mix
from parcelcast.llm.neighbours import find_nearest_neighbours
from parcelcast.llm.packing import pack_documents
from parcelcast.llm.personal_data import detect_pii
from parcelcast.llm.segments import SimilarityConfig
from parcelcast.llm.sharding import assign_shards
from parcelcast.llm.token_counts import length_histogram
from parcelcast.llm.token_files import read_token_files, write_token_files
from parcelcast.llm.tokens import Encoding
from parcelcast.llm.toxicity import fit_toxicity_model, score_toxicity
from parcelcast.sources.scratch import new_scratch_path
from parcelcast.sources.tables import read_table

# Hold out 20% of the documents. Their labels are never used for training.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    return with_id_checksums(
        pack_documents(read_table(spark, data_dir, "documents"), Encoding(end_id=1))
    )


def with_id_checksums(df: DataFrame) -> DataFrame:
    """Replace the ``ids`` column of chunks or documents with its checksum, ``ids_crc32``."""
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts by kind, a digest of those matches, and all spans as text."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    spans_df = detect_pii(
        read_table(spark, data_dir, "documents", spread=True)
    ).documents
    return spans_df.selectExpr(
        "*", "filter(spans, span -> span.by_rule) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling 1, 2, 3 and at most three repeats."""
    return compute_source_mix(read_table(spark, data_dir, "documents"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with what a context limit of each length retains."""
    return length_histogram(
        read_table(spark, data_dir, "documents", spread=True), Encoding()
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose ``vec_id`` is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by at least 90% Jaccard similarity of three-word shingles."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=90))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's location and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, Encoding(end_id=2)
    )
    return with_id_checksums(read_token_files(spark, output_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and return the document to keep and each text's digest."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(strip_whitespace("text"), 256).alias("digest")
    digests_df = docs.select("doc_id", digest).dropDuplicates(["doc_id"])
    groups_df = find_exact_duplicates(docs).join(digests_df, "doc_id", "left")
    return groups_df.withColumn("text_sha256", coalesce("text_sha256", "digest")).drop(
        "digest"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out of training."""
    model = fit_toxicity_model(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    scores_df = score_toxicity(
        read_table(spark, data_dir, "documents", spread=True), model
    )
    return scores_df.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not in the holdout set."""
    return read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot and which of the 256 shards that slot maps to."""
    return assign_shards(read_table(spark, data_dir, "documents"), 256).select(
        "doc_id", "slot", "shard"
    )
