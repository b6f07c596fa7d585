"""DuckDB SQL equivalents of the queries in :mod:`parcelcast.queries.ingest` that need no CSV parsing."""

FILE_CHECKSUMS = """
    SELECT file_path, strlen(body) AS byte_count, sha256(body) AS file_sha256 FROM raw_files"""
