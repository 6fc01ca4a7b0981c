"""Independent reference implementations of the lake jobs in DuckDB SQL."""

from tallyport.cleaning.sql import (
    CLEANED,
    MEASURES,
    RECORD,
    WITH_CLEANING,
    build_cleaning_ctes,
)
from tallyport.drops.sql import (
    CSV_QUARANTINE,
    DATED,
    IS_MISSING,
    LATEST,
    SPLIT_LINES,
    TYPED_RECORD,
    drop_date,
)
from tallyport.plans.queries import BAD_DROPS
from tallyport.quality.sql import HAS_RULE_VIOLATION

GOLD_PUBLISH = f"{WITH_CLEANING} SELECT * FROM gold"

RUN_SUMMARY = f"""{WITH_CLEANING}
SELECT 'bronze' AS layer, count(*) AS row_count,
       (SELECT count(*) FROM records) AS records_represented
FROM export_records
UNION ALL SELECT 'silver', count(*), count(*) FROM silver
UNION ALL SELECT 'gold', count(*), coalesce(sum(transaction_count), 0)::BIGINT FROM gold"""

RECORD_UPSERT = f"""
WITH {DATED}, {LATEST}
SELECT {RECORD}, drop_date,
       CASE WHEN record_id IN (SELECT record_id FROM export_records) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM latest
UNION ALL
SELECT DISTINCT {RECORD}, NULL, 'kept' FROM export_records ANTI JOIN latest USING (record_id)"""

RECORD_HISTORY = f"""
WITH {DATED},
openers AS (
    SELECT * FROM (SELECT *, dense_rank() OVER (ORDER BY {RECORD}) AS content_no FROM dated)
    WHERE record_id IS NOT NULL
    QUALIFY content_no IS DISTINCT FROM
        lag(content_no) OVER (PARTITION BY record_id ORDER BY drop_date, line_no))
SELECT record_id, row_number() OVER in_order::INT AS version_no,
       {RECORD.removeprefix("record_id, ")}, drop_date AS valid_from,
       lead(drop_date) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM openers WINDOW in_order AS (PARTITION BY record_id ORDER BY drop_date, line_no)"""

GOLD_INCREMENTAL_MERGE = f"""{WITH_CLEANING},
loaded AS (SELECT * FROM records UNION SELECT {RECORD} FROM drop_records)
SELECT country, year, product_category, {MEASURES}
FROM (SELECT {CLEANED} FROM loaded) GROUP BY ALL"""

DROP_ROLLBACK = f"""
WITH {DATED}, {LATEST},
affected AS (
    SELECT record_id, source_file AS withdrawn_file FROM latest WHERE source_file IN {BAD_DROPS}),
fallback AS (
    SELECT * FROM dated JOIN affected USING (record_id) WHERE source_file NOT IN {BAD_DROPS}
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY drop_date DESC, line_no DESC) = 1),
orphans AS (FROM affected ANTI JOIN fallback USING (record_id))
SELECT {RECORD}, drop_date, withdrawn_file, 'reverted' AS rollback_action FROM fallback
UNION ALL BY NAME
SELECT DISTINCT *, 'restored' AS rollback_action FROM export_records JOIN orphans USING (record_id)
UNION ALL BY NAME
SELECT *, 'deleted' AS rollback_action FROM orphans ANTI JOIN export_records USING (record_id)"""

CURRENT_GOLD_REFRESH = f"""
WITH {SPLIT_LINES},
received AS (
    SELECT source_file, line_no, 0 AS came_as_text, {RECORD} FROM drop_records
    UNION ALL
    SELECT source_file, line_no, 1, {TYPED_RECORD}
    FROM split_lines ANTI JOIN ({CSV_QUARANTINE}) USING (source_file, line_no)),
admitted AS (
    SELECT *, {drop_date("source_file")} AS drop_date FROM received WHERE drop_date IS NOT NULL
    QUALIFY avg(if({HAS_RULE_VIOLATION} OR {IS_MISSING}, 1, 0)) OVER (PARTITION BY source_file) <= 0.5),
applied AS (
    SELECT {RECORD} FROM admitted WHERE record_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY record_id ORDER BY drop_date DESC, line_no DESC, came_as_text DESC)),
corrected AS (FROM applied UNION ALL FROM export_records ANTI JOIN applied USING (record_id)),
{build_cleaning_ctes("corrected")}
SELECT country, year, product_category, {MEASURES},
       count(*) FILTER (record_id IN (SELECT record_id FROM applied)) AS delivered_count
FROM silver GROUP BY ALL"""

BRONZE_SCHEMA_EVOLUTION = f"""
WITH {SPLIT_LINES},
loaded AS (
    SELECT {drop_date("source_file")} AS drop_date, fields,
           list_transform(names, lambda name: lower(trim(name, ' '))) AS header
    FROM split_lines WHERE names IS NOT NULL AND trim(line_text, ' ') <> '' AND drop_date NOT NULL),
known_columns AS (
    SELECT column_name, min(drop_date) AS first_seen
    FROM (SELECT drop_date, unnest(header) AS column_name FROM loaded)
    WHERE column_name <> '' GROUP BY 1),
cells AS (
    SELECT drop_date, column_name, first_seen, list_contains(header, column_name) AS in_header,
           nullif(fields[list_position(header, column_name)], '') AS text
    FROM loaded, known_columns)
SELECT * EXCLUDE (text), count(*) AS row_count, count(text) AS value_count,
       min(text) AS min_text, max(text) AS max_text
FROM cells GROUP BY ALL"""
