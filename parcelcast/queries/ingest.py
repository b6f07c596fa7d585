"""Ingestion queries for delivered files: validation, schema inference and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.operators.validation import SHAPE_COLUMNS
from parcelcast.plans import discovery, ingest
from parcelcast.plans.master import write_master
from parcelcast.queries.master import headline_columns
from parcelcast.queries.profile import AS_OF
from parcelcast.sources.csv_files import infer_schemas
from parcelcast.sources.deliveries import DeliveryFolder, whole_files
from parcelcast.sources.run_folder import RunFolder
from parcelcast.sources.schemas import (
    HOTEL_STATS,
    RENT_CONTRACTS,
    TRANSACTIONS,
    TableSchema,
)
from parcelcast.sources.tables import read_table


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files", spread=True)


def _scan_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive with the schema of a folder scan, for jobs that need no files on disk."""
    return whole_files(
        _read_archive(spark, data_dir).selectExpr(
            "file_path", "binary(body) AS content"
        )
    )


def _ingest_table(
    spark: SparkSession, data_dir: str, schema: TableSchema, columns: str
) -> DataFrame:
    archive = _read_archive(spark, data_dir)
    delivery_folder = DeliveryFolder.unpack(
        archive.filter(archive.file_name == schema.file_name)
    )
    run_folder = RunFolder.scratch(spark, "load")
    return ingest.load_table(delivery_folder, schema, run_folder).select(
        *columns.split()
    )


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against its manifest entry: existence, checksum, shape and columns."""
    delivery_folder = DeliveryFolder.unpack(_read_archive(spark, data_dir))
    manifest = read_table(spark, data_dir, "manifest_entries")
    return ingest.validate(
        delivery_folder, manifest, RunFolder.scratch(spark, "validation")
    ).drop(*SHAPE_COLUMNS)


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and SHA-256 of every delivered file, including unlisted ones, for a new manifest."""
    return _scan_archived_files(spark, data_dir).select(
        "file_path", "byte_count", "file_sha256"
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered CSV file, to detect schema drift between deliveries."""
    return infer_schemas(_scan_archived_files(spark, data_dir))


def profile_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files without a predefined schema and profile every column found in any of them."""
    delivery_folder = DeliveryFolder.unpack(_read_archive(spark, data_dir))
    run_folder = RunFolder.scratch(spark, "discovery")
    return discovery.profile_files(delivery_folder, run_folder, AS_OF).drop(
        "stored_table", "stored_column"
    )


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered transaction files into one typed table, keeping records with a price and date."""
    columns = """
        file_path transaction_id instance_date transaction_month actual_worth procedure_area area_id
        area_name_en area_name_ar property_type_en building_name_en load_timestamp"""
    return _ingest_table(spark, data_dir, TRANSACTIONS, columns)


def load_rent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered rent contract files into one typed table, keeping every record."""
    columns = """
        file_path contract_id line_number contract_start_date contract_end_date annual_amount
        contract_amount actual_area area_id ejari_property_type_en project_name_en load_timestamp"""
    return _ingest_table(spark, data_dir, RENT_CONTRACTS, columns)


def load_hotel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered lodging files into one typed table, keeping every record."""
    columns = """
        file_path structure_name measure_code measure_label ref_area h_type h_type_label h_indicator
        time_period obs_value"""
    return _ingest_table(spark, data_dir, HOTEL_STATS, columns)


def master_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the deliveries that pass validation."""
    archive = _read_archive(spark, data_dir)
    run_folder = RunFolder.scratch(spark, "ingest")
    tables = ingest.load_accepted(
        DeliveryFolder.unpack(archive),
        read_table(spark, data_dir, "manifest_entries"),
        run_folder,
        deliveries=archive,
    )
    master = write_master(tables, run_folder)
    return master.select("delivery_id", *headline_columns(master))
