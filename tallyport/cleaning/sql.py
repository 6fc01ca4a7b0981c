"""Independent DuckDB SQL implementations of the cleaning queries.

The queries run against views of a data directory's tables. ``WITH_CLEANING`` defines the standard
cleaning stages as CTEs for reuse by other packages.
"""

RECORD = (
    "record_id, country, region, year, product_category,"
    " export_value_usd, quantity, growth_rate_pct, description"
)
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
QUANTITY = f"""
CASE WHEN regexp_full_match(replace(quantity, ' units', ''), ' *{DECIMAL} *')
     THEN TRY_CAST(replace(quantity, ' units', '') AS DOUBLE) END"""
CATEGORY = "trim(product_category, ' ')"
FINITE_VALUE = "CASE WHEN isfinite(export_value_usd) THEN abs(export_value_usd) END"


def title_case(text: str) -> str:
    """Build a SQL expression that trims ``text`` and capitalizes each space-separated word."""
    words = f"string_split(lower(trim({text}, ' ')), ' ')"
    return (
        f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def nan_to_null(expr: str) -> str:
    """Build a SQL expression that converts NaN to null."""
    return f"nullif({expr}, 'NaN'::DOUBLE)"


COUNTRY = title_case("coalesce(country, 'Unknown')")
REPAIRED = f"""* REPLACE (
    {COUNTRY} AS country, {CATEGORY} AS product_category,
    abs(export_value_usd) AS export_value_usd, {QUANTITY} AS quantity)"""
CLEANED = f"""* REPLACE (
    {COUNTRY} AS country,
    trim(coalesce(product_category, (SELECT category_mode FROM fills)), ' ') AS product_category,
    coalesce({nan_to_null("abs(export_value_usd)")}, (SELECT median_export_value FROM fills))
        AS export_value_usd,
    coalesce({QUANTITY}, (SELECT median_quantity FROM fills)) AS quantity,
    coalesce({nan_to_null("growth_rate_pct")}, (SELECT median_growth_rate FROM fills))
        AS growth_rate_pct)"""
MEASURES = """sum(export_value_usd) AS total_export_value,
    avg(growth_rate_pct) AS avg_growth_rate, count(*) AS transaction_count"""


def unit_value_subquery(source: str) -> str:
    """Build a subquery that selects the repaired rows with a valid ``unit_value``."""
    return f"""(
    SELECT *, export_value_usd / quantity AS unit_value FROM (SELECT {REPAIRED} FROM {source})
    WHERE export_value_usd > 0 AND isfinite(export_value_usd)
      AND quantity > 0 AND isfinite(quantity))"""


def build_cleaning_ctes(source: str) -> str:
    """Build the ``records``, ``fills``, ``silver`` and ``gold`` CTEs over raw rows."""
    return f"""
records AS (SELECT DISTINCT {RECORD} FROM {source}),
fills AS (
    SELECT count(*) AS row_count,
           quantile_disc({nan_to_null("abs(export_value_usd)")}, 0.5) AS median_export_value,
           quantile_disc({QUANTITY}, 0.5) AS median_quantity,
           quantile_disc({nan_to_null("growth_rate_pct")}, 0.5) AS median_growth_rate,
           coalesce((SELECT product_category FROM records WHERE product_category IS NOT NULL
                     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown') AS category_mode
    FROM records),
silver AS (SELECT {CLEANED} FROM records),
gold AS (SELECT country, year, product_category, {MEASURES} FROM silver GROUP BY ALL)"""


WITH_CLEANING = f"WITH {build_cleaning_ctes('export_records')}"

OFFICIAL_NAMES = """official AS (
    SELECT lower(trim(country_name, ' ')) AS spelling, * FROM country_register
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY country_name) = 1)"""

CLEAN_DEDUPE = "SELECT DISTINCT * FROM export_records"

CLEAN_PARSE_QUANTITY = f"""
SELECT record_id, quantity AS raw_quantity, {QUANTITY} AS quantity FROM export_records"""

CLEAN_ABS_VALUE = """
SELECT record_id, export_value_usd AS raw_export_value_usd,
       abs(export_value_usd) AS export_value_usd
FROM export_records"""

CLEAN_COUNTRY_NAME = f"""
SELECT record_id, country AS raw_country, {title_case("country")} AS country FROM export_records"""

CLEAN_CATEGORY_LABEL = f"""
SELECT record_id, product_category AS raw_product_category, {CATEGORY} AS product_category
FROM export_records"""

CATEGORY_MODE = f"""{WITH_CLEANING}
SELECT product_category, count(*) AS row_count FROM records WHERE product_category IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""

FILL_MEDIAN = f"""{WITH_CLEANING}
SELECT record_id, export_value_usd, quantity, growth_rate_pct FROM silver"""

FILL_MODE = f"""{WITH_CLEANING}
SELECT record_id, coalesce(product_category, (SELECT category_mode FROM fills)) AS product_category
FROM records"""

FILL_CONSTANT = (
    "SELECT record_id, coalesce(country, 'Unknown') AS country FROM export_records"
)

FILL_STATISTICS = f"{WITH_CLEANING} SELECT * FROM fills"

REPAIR_AUDIT = f"""{WITH_CLEANING},
counts AS (
    SELECT (SELECT count(*) FROM export_records) - count(*) AS duplicate_removed,
           count(*) FILTER (contains(quantity, ' units')) AS quantity_unit_stripped,
           count(*) FILTER ({QUANTITY} IS NULL) AS quantity_filled,
           count(*) FILTER (export_value_usd < 0) AS value_sign_flipped,
           count(*) FILTER ({nan_to_null("export_value_usd")} IS NULL) AS value_filled,
           count(*) FILTER ({nan_to_null("growth_rate_pct")} IS NULL) AS growth_filled,
           count(*) FILTER (country IS NULL) AS country_filled,
           count(*) FILTER (product_category IS NULL) AS category_filled,
           count(*) FILTER (product_category <> {CATEGORY}) AS category_trimmed,
           count(*) FILTER (country <> {COUNTRY}) AS country_respelled
    FROM records)
UNPIVOT counts ON COLUMNS(*) INTO NAME rule_name VALUE row_count"""

_NULLS_PER_COLUMN = " UNION ALL ".join(f"""SELECT '{name}' AS column_name, *
        FROM (SELECT count(*) AS rows_before, count(*) - count({name}) AS nulls_before
              FROM export_records)
        POSITIONAL JOIN (SELECT count(*) AS rows_after, count(*) - count({name}) AS nulls_after
                         FROM silver)""" for name in RECORD.split(", "))
NULL_PROFILE_BEFORE_AFTER = f"{WITH_CLEANING} {_NULLS_PER_COLUMN}"

IMPUTATION_IMPACT = f"""{WITH_CLEANING},
amounts AS (SELECT {COUNTRY} AS country, year, {nan_to_null("export_value_usd")} AS amount FROM records),
totals AS (
    SELECT country, year, count(*) AS transaction_count, count(*) - count(amount) AS filled_count,
           coalesce(sum(amount) FILTER (amount >= 0), 0) AS reported_value,
           coalesce(sum(-amount) FILTER (amount < 0), 0) AS flipped_value,
           coalesce(sum((SELECT median_export_value FROM fills)) FILTER (amount IS NULL), 0)
               AS filled_value
    FROM amounts GROUP BY 1, 2)
SELECT *, filled_value / nullif(reported_value + flipped_value + filled_value, 0) AS filled_share
FROM totals"""

DEDUPE_AFTER_REPAIR = f"""
WITH variants AS (SELECT *, count(*) AS copies FROM export_records GROUP BY ALL)
SELECT {RECORD}, sum(copies)::BIGINT AS raw_rows, count(*) AS raw_variants
FROM (SELECT {REPAIRED} FROM variants) GROUP BY ALL"""

GROUP_MEDIAN_FILL = f"""{WITH_CLEANING},
amounts AS (
    SELECT record_id, {COUNTRY} AS country, year, {CATEGORY} AS product_category,
           {nan_to_null("abs(export_value_usd)")} AS amount
    FROM records),
peers AS (
    SELECT *, quantile_disc(amount, 0.5) OVER (PARTITION BY country, product_category) AS of_pair,
           quantile_disc(amount, 0.5) OVER (PARTITION BY product_category) AS of_category,
           quantile_disc(amount, 0.5) OVER () AS of_table
    FROM amounts)
SELECT record_id, country, year, product_category,
       coalesce(amount, of_pair, of_category, of_table) AS export_value_usd,
       CASE WHEN amount IS NOT NULL THEN 'reported'
            WHEN of_pair IS NOT NULL THEN 'country_category'
            WHEN of_category IS NOT NULL THEN 'category'
            WHEN of_table IS NOT NULL THEN 'table' ELSE 'none' END AS fill_level
FROM peers"""

SILVER_STRICT_QUARANTINE = f"""{WITH_CLEANING},
judged AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN coalesce(trim(country, ' '), '') = '' THEN 'no_country' END,
        CASE WHEN year IS NULL OR year > 2024 THEN 'bad_year' END,
        CASE WHEN coalesce({CATEGORY}, '') = '' THEN 'no_category' END,
        CASE WHEN {nan_to_null("export_value_usd")} IS NULL THEN 'no_value' END,
        CASE WHEN {QUANTITY} IS NULL THEN 'no_quantity' END), '') AS reasons
    FROM records)
SELECT {RECORD}, CASE WHEN reasons IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, reasons
FROM (SELECT {REPAIRED} FROM judged)"""

COUNTRY_ENRICHMENT = f"""{WITH_CLEANING}, {OFFICIAL_NAMES}
SELECT record_id, year, country, country_name, coalesce(o.region, r.region) AS region,
       income_group, coalesce(o.region <> r.region, false) AS region_conflict
FROM records r LEFT JOIN official o ON lower(trim(country, ' ')) = spelling"""


def build_fuzzy_match_query(source: str) -> str:
    """Build a query that finds the closest official names for unmatched countries in ``source``.

    DuckDB computes edit distance in bytes, so the characters in each pair are first mapped to
    single-byte codes.
    """
    return f"""
WITH names AS (
    SELECT lower(trim(country_name, ' ')) AS official, country_name FROM country_register),
unlisted AS (
    SELECT lower(trim(country, ' ')) AS spelling, count(*) AS row_count FROM {source}
    WHERE country IS NOT NULL AND spelling NOT IN (SELECT official FROM names) GROUP BY 1),
alphabets AS (
    SELECT *, list_distinct(regexp_extract_all(spelling || official, '(?s).')) AS letters
    FROM unlisted JOIN names ON abs(length(spelling) - length(official)) <= 2),
codes AS (
    SELECT *, array_to_string(letters, '') AS wide,
           array_to_string(list_transform(letters, lambda c, i: chr(32 + i::INT)), '') AS narrow
    FROM alphabets),
distances AS (
    SELECT spelling, country_name,
           levenshtein(translate(spelling, wide, narrow), translate(official, wide, narrow))
               AS edits
    FROM codes),
nearest AS (
    SELECT * FROM distances WHERE edits <= 2
    QUALIFY edits = min(edits) OVER (PARTITION BY spelling))
SELECT spelling, row_count, min(country_name) AS country_name, min(edits)::INT AS edit_distance,
       count(edits) AS candidate_count
FROM unlisted LEFT JOIN nearest USING (spelling) GROUP BY 1, 2"""


COUNTRY_FUZZY_MATCH = build_fuzzy_match_query("export_records")

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE shipments AS (
    SELECT DISTINCT record_id, lower(trim(country, ' ')) AS sender, year, {CATEGORY} AS goods,
           {nan_to_null("abs(export_value_usd)")} AS amount, {QUANTITY} AS units
    FROM export_records),
links AS (
    SELECT DISTINCT a.record_id AS here, b.record_id AS there
    FROM shipments a JOIN shipments b USING (sender, year, goods, amount, units)
    WHERE a.record_id <> b.record_id),
reached(record_id, other) AS (
    SELECT here, here FROM links
    UNION SELECT record_id, there FROM reached JOIN links ON other = here)
SELECT record_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1"""


def _mode_subquery(name: str) -> str:
    return f"""(SELECT {name} FROM versions WHERE shipment = own.shipment AND {name} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {name}"""


SHIPMENT_CONSOLIDATION = f"""
WITH versions AS MATERIALIZED (
    SELECT record_id, nullif({title_case("country")}, '') AS country, nullif(region, '') AS region,
           year, nullif({CATEGORY}, '') AS product_category,
           {nan_to_null("abs(export_value_usd)")} AS export_value_usd, {QUANTITY} AS quantity,
           {nan_to_null("growth_rate_pct")} AS growth_rate_pct, nullif(description, '') AS description,
           coalesce(coalesce(cluster_id, record_id)::VARCHAR, uuid()::VARCHAR) AS shipment
    FROM (SELECT DISTINCT {RECORD} FROM export_records)
    LEFT JOIN ({DUPLICATE_CLUSTERS}) USING (record_id)),
own AS (
    SELECT shipment, min(record_id) AS record_id, count(*) AS version_count,
           count(DISTINCT record_id) AS id_count
    FROM versions GROUP BY 1)
SELECT record_id, {", ".join(map(_mode_subquery, RECORD.split(", ")[1:]))}, version_count, id_count
FROM own"""
