"""Named queries over a data directory: gold tables, dashboard widgets, KPIs and trade analyses.

Each query reads the raw extract and cleans it using exact medians, so results are reproducible to
the cent. If a lake already exists, call the underlying functions on its stored layers instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.cleaning.records import clean_records
from tallyport.cleaning.register import canonicalize_country_names
from tallyport.functions.numbers import known
from tallyport.marts import complexity, dashboard, growth, kpis, markets, transactions
from tallyport.marts.summary import (
    MEASURE_INPUT_COLUMNS,
    build_cube,
    aggregate_measures,
    subtotals,
    trade_summary,
)
from tallyport.runtime import frees_scratch, materialize
from tallyport.schema import GOLD_KEYS
from tallyport.sources.catalog import (
    publish_table,
    read_published,
    generate_unique_table_name,
)
from tallyport.sources.datasets import country_register, export_records
from tallyport.sources.lake import Lake


def _build_silver(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return clean_records(
        export_records(spark, data_dir), [*keys, *MEASURE_INPUT_COLUMNS], rank_error=0
    )


def _build_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the gold export totals, which avoids storing or imputing growth rates."""
    columns = [*GOLD_KEYS, "export_value_usd"]
    silver = clean_records(export_records(spark, data_dir), columns, rank_error=0)
    return silver.groupBy(*GOLD_KEYS).agg(
        F.sum(known(columns[-1])).alias("total_export_value")
    )


@frees_scratch
def _publish_and_read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = Lake.temporary(spark).gold
    name = generate_unique_table_name()
    gold.replace(gold_trade_summary(spark, data_dir))
    publish_table(gold, name)
    return read_published(spark, name)


@frees_scratch
def _build_and_store_kpi(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    totals = subtotals(_build_silver(spark, data_dir, key), [key])
    return kpis.store_kpi(totals, Lake.temporary(spark), name)


def gold_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exports by country, year and product category."""
    return trade_summary(_build_silver(spark, data_dir, *GOLD_KEYS))


@frees_scratch
def gold_by_official_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold summary by official country name, merging misspelled variants."""
    totals = materialize(subtotals(_build_silver(spark, data_dir, *GOLD_KEYS)))
    return aggregate_measures(
        canonicalize_country_names(totals, country_register(spark, data_dir))
    )


def dash_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric and USD-formatted export totals per country for the dashboard table."""
    return dashboard.value_by_country(_publish_and_read_gold(spark, data_dir))


def dash_groups_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (country, category) groups per year for the dashboard bar chart."""
    return dashboard.groups_by_year(_publish_and_read_gold(spark, data_dir))


def dash_value_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum export value per country and category for the dashboard funnel chart."""
    return dashboard.value_by_country_category(_publish_and_read_gold(spark, data_dir))


def dash_value_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum export value per year for the dashboard line chart."""
    return dashboard.value_by_year(_publish_and_read_gold(spark, data_dir))


def dash_country_facet(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2024,
    category: str | None = "Machinery",
) -> DataFrame:
    """Count total and filter-matching gold rows per country for the dashboard's country facet."""
    filters = {"year": year, "product_category": category}
    return dashboard.count_facet_values(
        _publish_and_read_gold(spark, data_dir), "country", filters
    )


def dash_country_filter(
    spark: SparkSession, data_dir: str, country: str | None = "Quelmara"
) -> DataFrame:
    """Build data for all four dashboard charts for the selected country."""
    return dashboard.build_widget_data(_publish_and_read_gold(spark, data_dir), country)


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full dashboard: country filter options, plus unfiltered and per-country charts."""
    return dashboard.build_dashboard_pages(_publish_and_read_gold(spark, data_dir))


def kpi_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute export value, mean growth and transaction count per country."""
    return _build_and_store_kpi(spark, data_dir, "kpi_by_country", "country")


def kpi_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute export value, mean growth and transaction count per product category."""
    return _build_and_store_kpi(spark, data_dir, "kpi_by_category", "product_category")


def kpi_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute export value, its year-over-year change, mean growth and transactions per year."""
    return _build_and_store_kpi(spark, data_dir, "kpi_yearly_trend", "year")


def kpi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute export value, mean growth and transaction count per region."""
    return _build_and_store_kpi(spark, data_dir, "kpi_by_region", "region")


def kpi_top_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by total export value."""
    return _build_and_store_kpi(spark, data_dir, "kpi_top_exporters", "country")


@frees_scratch
def kpi_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five KPI tables from one silver layer and return each table's totals."""
    lake = Lake.temporary(spark)
    lake.silver.replace(clean_records(export_records(spark, data_dir), rank_error=0))
    return kpis.refresh_kpi_tables(lake)


@frees_scratch
def trade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a cube of measures over country, year and category."""
    cube = build_cube(_build_silver(spark, data_dir, *GOLD_KEYS))
    return Lake.temporary(spark).table("gold/trade_cube").replace(cube)


def country_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot export value to one row per country and one column per year."""
    return growth.pivot_value_by_year(_build_gold_totals(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's CAGR and value-weighted growth over the reporting period."""
    return growth.compute_category_growth(
        _build_silver(spark, data_dir, "year", "product_category")
    )


def reported_vs_actual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported growth with growth computed from export values."""
    return growth.compare_growth(gold_trade_summary(spark, data_dir))


def export_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend and next-year forecast per country and category."""
    return growth.forecast_next_year(_build_gold_totals(spark, data_dir))


def market_share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their share of each year's exports."""
    return markets.rank_markets(_build_gold_totals(spark, data_dir))


def top_categories_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by export value per country and year."""
    return markets.get_top_categories(_build_gold_totals(spark, data_dir))


def export_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute export concentration across categories per country and year."""
    return markets.concentration(_build_gold_totals(spark, data_dir))


def comparative_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revealed comparative advantage per country, year and category."""
    return markets.compute_comparative_advantage(_build_gold_totals(spark, data_dir))


def largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest reported transactions per country and year."""
    return transactions.get_largest_transactions(export_records(spark, data_dir))


def value_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of value in the top 1%, 2%, etc. of transactions."""
    return transactions.compute_concentration_curve(export_records(spark, data_dir))


def clipped_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust mean growth per category and year."""
    return transactions.robust_growth(export_records(spark, data_dir))


def price_volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly growth into price and volume effects."""
    return transactions.price_and_volume(export_records(spark, data_dir))


@frees_scratch
def export_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country fitness and category complexity from comparative advantages."""
    raw = export_records(spark, data_dir)
    register = country_register(spark, data_dir)
    links = complexity.find_comparative_advantages(
        complexity.build_export_baskets(raw, register)
    )
    return complexity.fitness_and_complexity(links)
