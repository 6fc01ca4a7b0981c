"""Independent DuckDB SQL reference implementations of the reporting queries."""

from tallyport.cleaning.sql import (
    CATEGORY,
    MEASURES,
    OFFICIAL_NAMES,
    REPAIRED,
    WITH_CLEANING,
    build_fuzzy_match_query,
)

_TOTAL_VALUE_EXPR = "sum(total_export_value) AS total_export_value"
_COUNTRY_SHARE = "total_export_value / nullif(sum(total_export_value) OVER (PARTITION BY country, year), 0)"

GOLD_TRADE_SUMMARY = f"{WITH_CLEANING} SELECT * FROM gold"

GOLD_BY_OFFICIAL_COUNTRY = f"""{WITH_CLEANING}, {OFFICIAL_NAMES},
renamings AS (
    SELECT spelling, country_name FROM official
    UNION ALL
    SELECT spelling, country_name FROM ({build_fuzzy_match_query("silver")})
    WHERE candidate_count = 1 AND edit_distance <= length(spelling) / 3)
SELECT coalesce(country_name, country) AS country, year, product_category, {MEASURES}
FROM silver LEFT JOIN renamings ON lower(country) = spelling GROUP BY 1, 2, 3"""

DASH_VALUE_BY_COUNTRY = f"""{WITH_CLEANING}
SELECT *, CASE WHEN isfinite(total_export_value)
               THEN format('${{:,.2f}}', round(total_export_value, 2)) END AS total_display
FROM (SELECT country, {_TOTAL_VALUE_EXPR} FROM gold GROUP BY 1)"""

DASH_GROUPS_BY_YEAR = (
    f"{WITH_CLEANING} SELECT year, count(*) AS group_count FROM gold GROUP BY 1"
)

DASH_VALUE_BY_COUNTRY_CATEGORY = f"""{WITH_CLEANING}
SELECT country, product_category, {_TOTAL_VALUE_EXPR} FROM gold GROUP BY 1, 2"""

DASH_VALUE_BY_YEAR = (
    f"{WITH_CLEANING} SELECT year, {_TOTAL_VALUE_EXPR} FROM gold GROUP BY 1"
)

DASH_COUNTRY_FACET = f"""{WITH_CLEANING}
SELECT country, count(*) AS group_count,
       count(*) FILTER (year = 2024 AND product_category = 'Machinery') AS matching_count
FROM gold GROUP BY 1"""

DASH_COUNTRY_FILTER = f"""{WITH_CLEANING},
selected AS (SELECT * FROM gold WHERE country = 'Quelmara'),
widgets AS (
    SELECT 'value_by_country' AS widget, country, {_TOTAL_VALUE_EXPR} FROM selected GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'value_by_country_category' AS widget, country, product_category, {_TOTAL_VALUE_EXPR}
    FROM selected GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'value_by_year' AS widget, country, year, {_TOTAL_VALUE_EXPR} FROM selected GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'groups_by_year' AS widget, country, year, count(*) AS group_count
    FROM selected GROUP BY ALL)
SELECT widget, country, year, product_category, total_export_value, group_count FROM widgets"""

KPI_BY_COUNTRY = f"{WITH_CLEANING} SELECT country, {MEASURES} FROM silver GROUP BY 1"

KPI_BY_CATEGORY = (
    f"{WITH_CLEANING} SELECT product_category, {MEASURES} FROM silver GROUP BY 1"
)

KPI_BY_REGION = f"{WITH_CLEANING} SELECT region, {MEASURES} FROM silver GROUP BY 1"

KPI_YEARLY_TREND = f"""{WITH_CLEANING},
yearly AS (SELECT year, {MEASURES} FROM silver GROUP BY 1)
SELECT this.*,
       100 * (this.total_export_value / nullif(earlier.total_export_value, 0) - 1) AS change_pct
FROM yearly this LEFT JOIN yearly earlier ON earlier.year = this.year::BIGINT - 1"""

KPI_TOP_EXPORTERS = f"""
SELECT row_number() OVER (ORDER BY total_export_value DESC, country)::INT AS exporter_rank, *
FROM ({KPI_BY_COUNTRY}) QUALIFY exporter_rank <= 10"""

KPI_TABLES_REFRESH = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) AS row_count, {_TOTAL_VALUE_EXPR},
               coalesce(sum(transaction_count), 0)::BIGINT AS transaction_count FROM ({query})"""
    for table_name, query in {
        "kpi_by_country": KPI_BY_COUNTRY,
        "kpi_by_category": KPI_BY_CATEGORY,
        "kpi_yearly_trend": KPI_YEARLY_TREND,
        "kpi_by_region": KPI_BY_REGION,
        "kpi_top_exporters": KPI_TOP_EXPORTERS,
    }.items()
)

TRADE_CUBE = f"""{WITH_CLEANING}
SELECT grouping(country, year, product_category)::INT AS rollup_level,
       country, year, product_category, {MEASURES}
FROM silver GROUP BY CUBE (country, year, product_category) HAVING count(*) > 0"""

_YEAR_PIVOT_COLUMNS = ", ".join(
    f"sum(export_value_usd) FILTER (year = {year}) AS value_{year}"
    for year in range(2018, 2025)
)
COUNTRY_YEAR_PIVOT = f"""{WITH_CLEANING}
SELECT country, {_YEAR_PIVOT_COLUMNS},
       sum(export_value_usd) FILTER (year IS NULL OR year NOT BETWEEN 2018 AND 2024) AS value_other,
       sum(export_value_usd) AS value_total
FROM silver GROUP BY 1"""

CATEGORY_PERFORMANCE = f"""{WITH_CLEANING}
SELECT product_category, sum(export_value_usd) AS total_export_value,
       coalesce(sum(export_value_usd) FILTER (year = 2018), 0) AS value_2018,
       coalesce(sum(export_value_usd) FILTER (year = 2024), 0) AS value_2024,
       100 * (pow(value_2024 / nullif(value_2018, 0), 1 / 6) - 1) AS compound_growth_pct,
       sum(export_value_usd * growth_rate_pct) / nullif(total_export_value, 0)
           AS weighted_growth_pct
FROM silver WHERE year BETWEEN 2018 AND 2024 GROUP BY 1"""

REPORTED_VS_ACTUAL_GROWTH = f"""{WITH_CLEANING},
earlier AS (
    SELECT country, year::BIGINT + 1 AS year, product_category, total_export_value AS previous_value
    FROM gold)
SELECT country, gold.year, product_category, total_export_value, previous_value,
       avg_growth_rate AS reported_growth_pct,
       100 * (total_export_value / nullif(previous_value, 0) - 1) AS actual_growth_pct
FROM gold LEFT JOIN earlier USING (country, year, product_category) WHERE gold.year IS NOT NULL"""

EXPORT_TREND_FORECAST = f"""{WITH_CLEANING},
lines AS (
    SELECT country, product_category, count(*)::INT AS year_count,
           regr_slope(total_export_value, year - 2021) AS trend_per_year,
           avg(total_export_value) + trend_per_year * (2025 - avg(year)) AS extended
    FROM gold WHERE year BETWEEN 2018 AND 2024 GROUP BY 1, 2 HAVING year_count >= 3)
SELECT * EXCLUDE (extended), CASE WHEN extended < 0 THEN 0 ELSE extended END AS forecast_2025
FROM lines"""

MARKET_SHARE_RANKING = f"""{WITH_CLEANING},
ranked AS (
    SELECT *, total_export_value / nullif(sum(total_export_value) OVER (PARTITION BY year), 0)
                  AS market_share,
           row_number() OVER (PARTITION BY year
                              ORDER BY round(total_export_value, 2) DESC, country)::INT
               AS market_rank
    FROM (SELECT year, country, {_TOTAL_VALUE_EXPR} FROM gold WHERE year IS NOT NULL GROUP BY ALL))
SELECT this.*, earlier.market_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.country = this.country AND earlier.year = this.year::BIGINT - 1"""

TOP_CATEGORIES_PER_COUNTRY = f"""{WITH_CLEANING}
SELECT country, year,
       row_number() OVER (PARTITION BY country, year
                          ORDER BY round(total_export_value, 2) DESC, product_category)::INT
           AS category_rank,
       product_category, total_export_value, {_COUNTRY_SHARE} AS value_share
FROM gold QUALIFY category_rank <= 3"""

EXPORT_CONCENTRATION = f"""{WITH_CLEANING}
SELECT country, year, count(*) FILTER (part > 0) AS category_count, max(part) AS top_share,
       sum(part * part) AS concentration
FROM (SELECT *, {_COUNTRY_SHARE} AS part FROM gold)
GROUP BY 1, 2 HAVING sum(total_export_value) > 0"""

COMPARATIVE_ADVANTAGE = f"""{WITH_CLEANING}
SELECT country, year, product_category, {_COUNTRY_SHARE} AS country_share,
       sum(total_export_value) OVER (PARTITION BY year, product_category)
           / nullif(sum(total_export_value) OVER (PARTITION BY year), 0) AS overall_share,
       country_share / nullif(overall_share, 0) AS advantage
FROM gold"""

LARGEST_TRANSACTIONS = f"""{WITH_CLEANING}
SELECT country, year,
       row_number() OVER (PARTITION BY country, year
                          ORDER BY export_value_usd DESC, record_id, product_category)::INT
           AS value_rank,
       record_id, product_category, export_value_usd,
       export_value_usd / nullif(sum(export_value_usd) OVER (PARTITION BY country, year), 0)
           AS value_share
FROM (SELECT {REPAIRED} FROM records) WHERE isfinite(export_value_usd) QUALIFY value_rank <= 10"""

VALUE_CONCENTRATION_CURVE = f"""{WITH_CLEANING},
placed AS (
    SELECT abs(export_value_usd) AS amount, count(*) OVER () AS total,
           row_number() OVER (ORDER BY abs(export_value_usd) DESC) AS place
    FROM records WHERE isfinite(export_value_usd)),
bands AS (
    SELECT ((100 * place + total - 1) // total)::INT AS band, count(*) AS transaction_count,
           min(amount) AS min_value, max(amount) AS max_value, sum(amount) AS total_export_value
    FROM placed GROUP BY 1)
SELECT *, sum(total_export_value) OVER (ORDER BY band) / nullif(sum(total_export_value) OVER (), 0)
              AS cumulative_share
FROM bands"""

PRICE_VOLUME_GROWTH = f"""{WITH_CLEANING},
yearly AS (
    SELECT product_category, year, sum(export_value_usd) AS amount,
           quantile_disc(export_value_usd / quantity, 0.5)
               FILTER (export_value_usd > 0 AND quantity > 0 AND isfinite(quantity)) AS price
    FROM (SELECT {REPAIRED} FROM records)
    WHERE isfinite(export_value_usd) AND year BETWEEN 2018 AND 2024 GROUP BY 1, 2)
SELECT this.product_category, this.year, this.amount AS total_export_value,
       this.price AS median_unit_value,
       100 * (this.amount / nullif(earlier.amount, 0) - 1) AS value_change_pct,
       100 * (this.price / earlier.price - 1) AS price_change_pct,
       100 * (this.amount * earlier.price / nullif(earlier.amount * this.price, 0) - 1)
           AS volume_change_pct
FROM yearly this LEFT JOIN yearly earlier
    ON earlier.product_category IS NOT DISTINCT FROM this.product_category
    AND earlier.year = this.year - 1"""

# Each pass tags the outliers it removes with its pass number.
_CLIPPING_PASSES = ", ".join(
    f"""clipped_{step} AS MATERIALIZED (
        SELECT product_category, year, growth, coalesce(removed_in, CASE
            WHEN spread > 0 AND abs(growth - centre) > 3.000000000003 * spread THEN {step} END)
            AS removed_in
        FROM (SELECT *, avg(growth) FILTER (removed_in IS NULL) OVER peers AS centre,
                     stddev_pop(growth) FILTER (removed_in IS NULL) OVER peers AS spread
              FROM clipped_{step - 1} WINDOW peers AS (PARTITION BY product_category, year)))"""
    for step in range(1, 11)
)
CLIPPED_GROWTH_RATES = f"""{WITH_CLEANING},
clipped_0 AS (
    SELECT {CATEGORY} AS product_category, year, growth_rate_pct AS growth, NULL::INT AS removed_in
    FROM records WHERE isfinite(growth_rate_pct)),
{_CLIPPING_PASSES}
SELECT product_category, year, count(*) AS value_count, count(*) - count(removed_in) AS kept_count,
       avg(growth) FILTER (removed_in IS NULL) AS mean_growth,
       stddev_pop(growth) FILTER (removed_in IS NULL) AS stddev_growth,
       coalesce(max(removed_in), 0) AS round_count
FROM clipped_10 GROUP BY 1, 2"""

_SCORING_STEPS = ", ".join(
    f"""countries_{step} AS MATERIALIZED (
        SELECT country_name, count(*) AS link_count,
               sum(c.score) / avg(sum(c.score)) OVER () AS score
        FROM links JOIN categories_{step - 1} c USING (category) GROUP BY 1),
    categories_{step} AS MATERIALIZED (
        SELECT category, count(*) AS link_count,
               (1 / sum(1 / c.score)) / avg(1 / sum(1 / c.score)) OVER () AS score
        FROM links JOIN countries_{step - 1} c USING (country_name) GROUP BY 1)"""
    for step in range(1, 21)
)
EXPORT_COMPLEXITY = f"""{WITH_CLEANING}, {OFFICIAL_NAMES},
baskets AS (
    SELECT country_name, {CATEGORY} AS category, sum(abs(export_value_usd)) AS amount
    FROM records JOIN official ON lower(trim(country, ' ')) = spelling
    WHERE product_category IS NOT NULL AND isfinite(export_value_usd) AND export_value_usd <> 0
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT country_name, category FROM baskets
    QUALIFY amount / sum(amount) OVER (PARTITION BY country_name)
        >= sum(amount) OVER (PARTITION BY category) / sum(amount) OVER () * (1 - 1e-12)),
countries_0 AS (SELECT DISTINCT country_name, 1::DOUBLE AS score FROM links),
categories_0 AS (SELECT DISTINCT category, 1::DOUBLE AS score FROM links),
{_SCORING_STEPS}
SELECT 'country' AS kind, country_name AS member_name, link_count, score FROM countries_20
UNION ALL SELECT 'category', category, link_count, score FROM categories_20"""

DASHBOARD_REPORT = f"""{WITH_CLEANING},
pages AS (
    SELECT NULL AS selected_country, * FROM gold UNION ALL SELECT country, * FROM gold)
SELECT selected_country, 'value_by_country' AS widget, country, NULL::INT AS year,
       NULL::VARCHAR AS product_category, sum(total_export_value) AS total_export_value,
       NULL::BIGINT AS group_count
FROM pages GROUP BY 1, 3
UNION ALL SELECT selected_country, 'value_by_country_category', country, NULL, product_category,
                 sum(total_export_value), NULL FROM pages GROUP BY 1, 3, 5
UNION ALL SELECT selected_country, 'value_by_year', NULL, year, NULL, sum(total_export_value), NULL
          FROM pages GROUP BY 1, 4
UNION ALL SELECT selected_country, 'groups_by_year', NULL, year, NULL, NULL, count(*)
          FROM pages GROUP BY 1, 4
UNION ALL SELECT NULL, 'country_choices', country, NULL, NULL, NULL, count(*)
          FROM gold GROUP BY 3"""
