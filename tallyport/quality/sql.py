"""Independent DuckDB SQL reference implementations of the exact data quality queries."""

from tallyport.cleaning.sql import (
    CATEGORY,
    COUNTRY,
    QUANTITY,
    RECORD,
    WITH_CLEANING,
    unit_value_subquery,
)

_COLUMNS = RECORD.split(", ")
_IS_NEGATIVE_VALUE = "coalesce(export_value_usd < 0, false)"
_IS_FUTURE_YEAR = "coalesce(year > 2024, false)"
_IS_BAD_QUANTITY = "coalesce(contains(quantity, 'units'), false)"

HAS_RULE_VIOLATION = (
    f"({_IS_NEGATIVE_VALUE} OR {_IS_FUTURE_YEAR} OR {_IS_BAD_QUANTITY})"
)
RULE_COUNTS = f"""count(*) FILTER ({_IS_NEGATIVE_VALUE}) AS negative_values,
    count(*) FILTER ({_IS_FUTURE_YEAR}) AS future_years, count(*) FILTER ({_IS_BAD_QUANTITY}) AS bad_quantities"""
ROW_COUNTS = (
    f"count(*) AS row_count, count(*) - count(DISTINCT ({RECORD})) AS duplicate_rows"
)

ROW_COUNT = "SELECT count(*) AS row_count FROM export_records"

DQ_NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count FROM export_records"""
    for name in _COLUMNS
)

DQ_DUPLICATE_COUNT = (
    f"SELECT duplicate_rows FROM (SELECT {ROW_COUNTS} FROM export_records)"
)

DQ_NEGATIVE_VALUES = f"SELECT * FROM export_records WHERE {_IS_NEGATIVE_VALUE}"

DQ_FUTURE_YEARS = f"SELECT * FROM export_records WHERE {_IS_FUTURE_YEAR}"

DQ_BAD_QUANTITY = f"SELECT * FROM export_records WHERE {_IS_BAD_QUANTITY}"

QUALITY_REPORT = f"""
WITH counts AS (
    SELECT {ROW_COUNTS}, {RULE_COUNTS},
           {", ".join(f"count(*) - count({name}) AS nulls_{name}" for name in _COLUMNS)}
    FROM export_records)
UNPIVOT (SELECT * RENAME (row_count AS total_rows) FROM counts)
ON COLUMNS(*) INTO NAME metric VALUE metric_value"""

RULE_VIOLATIONS = f"""
SELECT *, {_IS_NEGATIVE_VALUE} AS is_negative_value, {_IS_FUTURE_YEAR} AS is_future_year, {_IS_BAD_QUANTITY} AS is_bad_quantity
FROM export_records WHERE {HAS_RULE_VIOLATION}"""

DUPLICATE_ROWS = (
    "SELECT *, count(*) AS copies FROM export_records GROUP BY ALL HAVING copies > 1"
)

TOP_VALUES = f"""{WITH_CLEANING},
counts AS (
    SELECT column_name, raw_value, count(*) AS row_count
    FROM records UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (country, region, product_category, quantity))
    GROUP BY ALL)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, raw_value)::INT
           AS value_rank,
       raw_value, row_count
FROM counts QUALIFY value_rank <= 10"""

QUALITY_BY_COUNTRY = f"""
WITH judged AS (
    SELECT *, {COUNTRY} AS sender,
           country IS NULL OR year IS NULL OR product_category IS NULL OR export_value_usd IS NULL
               OR quantity IS NULL OR growth_rate_pct IS NULL AS incomplete
    FROM export_records),
scores AS (
    SELECT sender, {ROW_COUNTS}, count(DISTINCT country) AS spelling_count, {RULE_COUNTS},
           count(*) FILTER (incomplete) AS incomplete_rows,
           avg((NOT incomplete AND NOT {HAS_RULE_VIOLATION})::INT) AS clean_share
    FROM judged GROUP BY 1)
SELECT * RENAME (sender AS country) FROM scores"""

QUANTITY_FORMAT_CENSUS = f"""
SELECT regexp_replace(quantity, '[0-9]+', '9', 'g') AS pattern, count(*) AS row_count,
       count(*) FILTER ({_IS_BAD_QUANTITY}) AS flagged_count, count({QUANTITY}) AS readable_count,
       min(quantity) AS example
FROM export_records GROUP BY 1"""

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in _COLUMNS[1:]
)
CONFLICTING_RECORD_IDS = f"""{WITH_CLEANING}
SELECT record_id, count(*) AS version_count, concat_ws(',', {_CONFLICTING_COLUMN_EXPRS}) AS differing_columns
FROM records WHERE record_id IS NOT NULL GROUP BY 1 HAVING version_count > 1"""

COVERAGE_GAPS = f"""
WITH covered AS (
    SELECT DISTINCT {COUNTRY} AS country, {CATEGORY} AS product_category, year FROM export_records
    WHERE year BETWEEN 2018 AND 2024 AND product_category IS NOT NULL),
missing AS (
    SELECT country, product_category, unnest(range(2018, 2025)) AS year FROM covered
    EXCEPT SELECT * FROM covered),
runs AS (
    SELECT *, year - row_number() OVER (PARTITION BY country, product_category ORDER BY year) AS run
    FROM missing)
SELECT country, product_category, min(year)::INT AS first_year, max(year)::INT AS last_year,
       count(*)::INT AS year_count
FROM runs GROUP BY country, product_category, run"""

UNIT_VALUE_OUTLIERS = f"""{WITH_CLEANING}
SELECT record_id, year, product_category, export_value_usd, quantity, unit_value,
       quantile_disc(unit_value, 0.5) OVER (PARTITION BY product_category, year)
           AS median_unit_value
FROM {unit_value_subquery("records")}
QUALIFY unit_value > 10 * median_unit_value OR unit_value < median_unit_value / 10"""
