"""Independent DuckDB SQL reference implementations of the daily drop queries."""

from tallyport.cleaning.sql import (
    CATEGORY,
    COUNTRY,
    DECIMAL,
    FINITE_VALUE,
    RECORD,
    nan_to_null,
    unit_value_subquery,
)
from tallyport.quality.sql import HAS_RULE_VIOLATION, ROW_COUNTS, RULE_COUNTS

_FIELD_TYPES = {
    "record_id": "BIGINT",
    "year": "INT",
    "export_value_usd": "DOUBLE",
    "growth_rate_pct": "DOUBLE",
}


def drop_date(file_name: str) -> str:
    """Return SQL that parses the date from a drop's file name, or null if the name is invalid."""
    return rf"""CASE WHEN regexp_full_match({file_name}, 'trade_raw_\d\d_\d\d_\d{{4}}\.csv')
        THEN try_strptime({file_name}, 'trade_raw_%d_%m_%Y.csv')::DATE END"""


def csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields."""
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?|[^,]*)'),
        lambda field: CASE WHEN field[2] = '"'
            THEN replace(regexp_extract(field, '^,"((?:[^"]|"")*)', 1), '""', '"')
            ELSE field[2:] END)"""


def _try_cast_number(text: str, data_type: str) -> str:
    pattern = f"{DECIMAL}|NaN" if data_type == "DOUBLE" else "[+-]?[0-9]+"
    is_number = f"regexp_full_match({text}, '{pattern}')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({text} AS {data_type}) END"


def _field_text(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _field_value(name: str) -> str:
    text = _field_text(name)
    return _try_cast_number(text, _FIELD_TYPES[name]) if name in _FIELD_TYPES else text


IS_MISSING = f"{nan_to_null('export_value_usd')} IS NULL"
DATED = f"""dated AS (
    SELECT *, {drop_date("source_file")} AS drop_date
    FROM drop_records WHERE drop_date IS NOT NULL)"""
LATEST = """latest AS (
    SELECT *, count(*) OVER (PARTITION BY record_id) AS rows_received FROM dated
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY drop_date DESC, line_no DESC) = 1)"""
SPLIT_LINES = f"""split_lines AS (
    SELECT drop_lines.*, {csv_fields("line_text")} AS fields, {csv_fields("header_line")} AS names
    FROM drop_lines LEFT JOIN landing_files ON source_file = file_name)"""
TYPED_RECORD = ", ".join(
    f"{_field_value(name)} AS {name}" for name in RECORD.split(", ")
)

DROP_ARRIVAL_AUDIT = """
WITH runs AS (
    SELECT run_date::DATE AS run_date,
           strftime(run_date - INTERVAL 1 DAY, 'trade_raw_%d_%m_%Y.csv') AS file_name
    FROM generate_series(DATE '2026-01-01', DATE '2026-04-30', INTERVAL 1 DAY) days(run_date))
SELECT run_date, file_name, arrived_at,
       CASE WHEN arrived_at IS NULL THEN 'missing'
            WHEN arrived_at <= run_date + TIME '10:00:00' THEN 'ready'
            WHEN arrived_at <= run_date + TIME '12:00:00' THEN 'waited' ELSE 'late' END AS status,
       (SELECT count(*) FROM drop_records WHERE source_file = runs.file_name)
           + (SELECT count(*) FROM drop_lines WHERE source_file = runs.file_name) AS row_count
FROM runs LEFT JOIN landing_files USING (file_name)"""

DROP_HEADER_DRIFT = f"""
WITH headers AS (
    SELECT file_name, {csv_fields("header_line")} AS names, {RECORD.split(", ")} AS expected,
           [list_position(names, name) FOR name IN expected IF list_contains(names, name)] AS places
    FROM landing_files WHERE {drop_date("file_name")} IS NOT NULL)
SELECT file_name,
       coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(names, name)], ','),
                '') AS missing_columns,
       coalesce(array_to_string([name FOR name IN names IF NOT list_contains(expected, name)], ','),
                '') AS added_columns,
       places <> list_sort(places) AS is_reordered,
       (SELECT count(*) FROM drop_lines WHERE source_file = file_name) AS line_count
FROM headers WHERE names <> expected"""

CSV_SCHEMA_INFERENCE = f"""
WITH {SPLIT_LINES},
cells AS (
    SELECT source_file, fields, unnest(names) AS column_name,
           generate_subscripts(names, 1)::INT AS column_position
    FROM split_lines),
texts AS (SELECT *, nullif(fields[column_position], '') AS cell FROM cells)
SELECT source_file, column_position, column_name,
       CASE count(cell) WHEN 0 THEN 'string'
            WHEN count({_try_cast_number("cell", "INT")}) THEN 'int'
            WHEN count({_try_cast_number("cell", "BIGINT")}) THEN 'bigint'
            WHEN count({_try_cast_number("cell", "DOUBLE")}) THEN 'double' ELSE 'string' END AS data_type
FROM texts GROUP BY 1, 2, 3"""

_HAS_TYPE_MISMATCH = " OR ".join(
    f"({_field_text(name)} IS NOT NULL AND {_field_value(name)} IS NULL)"
    for name in _FIELD_TYPES
)
CSV_QUARANTINE = f"""
WITH {SPLIT_LINES}
SELECT source_file, line_no, line_text,
       CASE WHEN names IS NULL THEN 'no_header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN len(regexp_extract_all(line_text, '"')) % 2 = 1 THEN 'open_quote'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN {_HAS_TYPE_MISMATCH} THEN 'bad_number' END AS reason
FROM split_lines WHERE reason IS NOT NULL"""

DROP_QUALITY_GATE = f"""
SELECT source_file, {ROW_COUNTS}, {RULE_COUNTS}, count(*) FILTER ({IS_MISSING}) AS missing_values,
       count(*) FILTER ({HAS_RULE_VIOLATION} OR {IS_MISSING}) AS defective_rows,
       2 * defective_rows > row_count AS is_held
FROM drop_records GROUP BY 1"""

MULTI_DROP_DEDUPE = f"""
SELECT *, count(*) OVER alike AS copies, count(DISTINCT source_file) OVER alike AS file_count
FROM drop_records WINDOW alike AS (PARTITION BY {RECORD})
QUALIFY row_number() OVER (alike ORDER BY arrived_at, source_file, line_no) = 1"""

DROP_RESEND_OVERLAP = f"""
WITH members AS (
    SELECT source_file, dense_rank() OVER (ORDER BY {RECORD}) AS record_no,
           count(*) OVER (PARTITION BY source_file) AS records
    FROM (SELECT DISTINCT source_file, {RECORD} FROM drop_records))
SELECT a.source_file AS file_a, b.source_file AS file_b, a.records AS records_a,
       b.records AS records_b, count(*) AS shared_records,
       count(*) / least(a.records, b.records) AS overlap_share
FROM members a JOIN members b ON a.record_no = b.record_no AND a.source_file < b.source_file
GROUP BY 1, 2, 3, 4"""

DROP_VALUE_DRIFT = f"""
WITH of_files AS (
    SELECT source_file, {FINITE_VALUE} AS amount FROM drop_records WHERE amount IS NOT NULL),
pooled AS (
    SELECT source_file, amount, 1 AS own FROM of_files
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT source_file) FROM of_files)), abs(export_value_usd), 0
    FROM export_records WHERE isfinite(export_value_usd)),
gaps AS (
    SELECT *, sum(own) OVER up_to / sum(own) OVER whole
              - sum(1 - own) OVER up_to / nullif(sum(1 - own) OVER whole, 0) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY source_file), up_to AS (PARTITION BY source_file ORDER BY amount))
SELECT source_file, sum(own)::BIGINT AS value_count,
       quantile_disc(amount, 0.5) FILTER (own = 1) AS median_value, max(abs(gap)) AS distance
FROM gaps GROUP BY 1"""

DROP_SCALE_REPAIR = f"""
WITH usual AS (
    SELECT product_category, quantile_disc(unit_value, 0.5) AS price
    FROM {unit_value_subquery("export_records")} GROUP BY 1),
votes AS (
    SELECT source_file, pow(10, round(log10(price / unit_value))) AS factor
    FROM {unit_value_subquery("drop_records")} JOIN usual USING (product_category)),
winners AS (
    SELECT source_file, factor FROM votes v GROUP BY 1, 2
    HAVING count(*) >= 5
       AND count(*) > (SELECT count(*) FROM votes WHERE source_file = v.source_file) / 2)
SELECT drop_records.* REPLACE (export_value_usd * coalesce(factor, 1) AS export_value_usd),
       coalesce(factor, 1) AS scale_factor
FROM drop_records LEFT JOIN winners USING (source_file)"""

GOLD_RESTATEMENTS = f"""
WITH {DATED}, {LATEST},
marked AS (
    SELECT DISTINCT {RECORD},
           CASE WHEN record_id IN (SELECT record_id FROM latest) THEN 'replaced' ELSE 'kept' END
               AS fate
    FROM export_records
    UNION ALL
    SELECT {RECORD}, 'replacing' FROM latest SEMI JOIN export_records USING (record_id)),
grouped AS (
    SELECT {COUNTRY} AS country, year, {CATEGORY} AS product_category,
           {FINITE_VALUE} AS amount, fate
    FROM marked)
SELECT country, year, product_category,
       count(*) FILTER (fate <> 'replacing') AS count_before,
       count(*) FILTER (fate <> 'replaced') AS count_after,
       coalesce(sum(amount) FILTER (fate <> 'replacing'), 0) AS value_before,
       coalesce(sum(amount) FILTER (fate <> 'replaced'), 0) AS value_after
FROM grouped GROUP BY 1, 2, 3 HAVING bool_or(fate <> 'kept')"""

TOTALS_AS_OF = f"""
WITH {DATED},
states AS (
    SELECT * FROM (
        SELECT *, unnest([DATE '2026-02-01', DATE '2026-03-01', DATE '2026-04-01']) AS as_of
        FROM dated)
    WHERE record_id IS NOT NULL AND arrived_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, record_id
                               ORDER BY drop_date DESC, line_no DESC) = 1)
SELECT as_of, year, {CATEGORY} AS product_category, count(*) AS record_count,
       coalesce(sum({FINITE_VALUE}), 0) AS total_export_value
FROM states GROUP BY 1, 2, 3"""
