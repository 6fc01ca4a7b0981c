"""The five KPI tables. Each is built from subtotals whose grouping keys include its dimension."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyport.functions.numbers import percent_change, sum_or_zero
from tallyport.marts.growth import get_previous_year_value
from tallyport.marts.summary import aggregate_measures, subtotals
from tallyport.runtime import run_concurrently, frees_scratch, materialize
from tallyport.schema import GOLD_KEYS
from tallyport.sources.lake import Lake


def by_country(totals: DataFrame) -> DataFrame:
    """Aggregate measures by country."""
    return aggregate_measures(totals, ["country"])


def by_category(totals: DataFrame) -> DataFrame:
    """Aggregate measures by product category."""
    return aggregate_measures(totals, ["product_category"])


def by_region(totals: DataFrame, region: str = "region") -> DataFrame:
    """Aggregate measures by region as reported; cleaning does not modify that column."""
    return aggregate_measures(totals, [region])


def yearly_trend(totals: DataFrame) -> DataFrame:
    """Aggregate measures by year, with the year-over-year value change if the prior year exists."""
    change = percent_change(
        "total_export_value", get_previous_year_value("total_export_value", [])
    )
    return aggregate_measures(totals, ["year"]).withColumn("change_pct", change)


def top_exporters(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` countries by total export value, breaking ties by ascending name."""
    order = [F.desc("total_export_value"), "country"]
    top_n = by_country(totals).orderBy(*order).limit(count)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order)).alias("exporter_rank"), "*"
    )


KPI_TABLES = {
    "kpi_by_country": by_country,
    "kpi_by_category": by_category,
    "kpi_yearly_trend": yearly_trend,
    "kpi_by_region": by_region,
    "kpi_top_exporters": top_exporters,
}


def store_kpi(totals: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Overwrite one KPI table in the gold layer and return the stored rows."""
    return lake.table(f"gold/{name}").replace(KPI_TABLES[name](totals))


@frees_scratch
def refresh_kpi_tables(lake: Lake) -> DataFrame:
    """Rebuild all five KPI tables from a single silver scan and return a summary row per table.

    All tables except top exporters cover all of silver, so those four have matching export value
    and transaction totals.
    """
    totals = materialize(subtotals(lake.silver.read(), [*GOLD_KEYS, "region"]))
    tables = run_concurrently(
        lake.spark, *[partial(store_kpi, totals, lake, n) for n in KPI_TABLES]
    )
    summaries = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum("total_export_value").alias("total_export_value"),
            sum_or_zero("transaction_count").alias("transaction_count"),
        )
        for name, table in zip(KPI_TABLES, tables)
    ]
    return reduce(DataFrame.unionByName, summaries)
