"""Independent DuckDB SQL reference implementations of the storage queries."""

INGESTION_METADATA = """
SELECT *, TIMESTAMPTZ '2026-01-01 10:00:00+00' AS ingestion_timestamp,
       'trade_raw.csv' AS source_file, 'bronze' AS layer
FROM export_records"""

TABLE_PUBLISH = "SELECT * FROM export_records"

LAYER_PREVIEW = "SELECT * FROM export_records ORDER BY ALL NULLS LAST LIMIT 10"
