"""Dashboard widget queries over the published gold table."""

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.functions.columns import column
from tallyport.functions.numbers import format_usd
from tallyport.marts.summary import sum_export_value
from tallyport.schema import GOLD_KEYS

_VALUE_COLUMN = "total_export_value"
# Chart name -> (grouping keys, measure).
_CHART_SPECS = {
    "value_by_country": (["country"], _VALUE_COLUMN),
    "value_by_country_category": (["country", "product_category"], _VALUE_COLUMN),
    "value_by_year": (["year"], _VALUE_COLUMN),
    "groups_by_year": (["year"], "group_count"),
}


def build_filter_condition(filters: Mapping[str, Any]) -> Column:
    """Build a predicate matching every column value in ``filters``, ignoring ``None`` values."""
    conditions = (
        column(name) == value for name, value in filters.items() if value is not None
    )
    return reduce(lambda acc, condition: acc & condition, conditions, F.lit(True))


def filter_by_country(gold: DataFrame, country: str | None = None) -> DataFrame:
    """Filter by ``country``, if given. Spark pushes the predicate down to the scan."""
    return gold.filter(build_filter_condition({"country": country}))


def value_by_country(gold: DataFrame) -> DataFrame:
    """Sum export value per country for the table widget, adding a USD-formatted display column."""
    totals = sum_export_value(gold, "country")
    return totals.withColumn("total_display", format_usd("total_export_value"))


def groups_by_year(gold: DataFrame) -> DataFrame:
    """Count (country, category) groups, not transactions, per year for the bar chart."""
    return gold.groupBy("year").agg(F.count("*").alias("group_count"))


def value_by_country_category(gold: DataFrame) -> DataFrame:
    """Sum export value per country and category for the funnel chart."""
    return sum_export_value(gold, "country", "product_category")


def value_by_year(gold: DataFrame) -> DataFrame:
    """Sum export value per year for the line chart."""
    return sum_export_value(gold, "year")


def count_facet_values(
    gold: DataFrame, facet: str = "country", filters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Count total rows and rows matching the other active filters for each facet value.

    Values with no matches are retained so that the dashboard can show them greyed out.
    """
    return gold.groupBy(facet).agg(
        F.count("*").alias("group_count"),
        F.count_if(build_filter_condition(filters or {})).alias("matching_count"),
    )


def build_widget_data(gold: DataFrame, country: str | None = None) -> DataFrame:
    """Build data for all four charts, for one country or all; ``widget`` identifies the chart."""
    charts = _aggregate_widgets(filter_by_country(gold, country), _CHART_SPECS)
    return charts.withColumn("country", F.coalesce("country", F.lit(country)))


def build_dashboard_pages(gold: DataFrame) -> DataFrame:
    """Build data for all four charts per ``selected_country``, where null means unfiltered.

    The unfiltered page also includes the ``country_choices`` widget.
    """
    pages = gold.withColumn(
        "selected_country", F.explode(F.array(F.lit(None), "country"))
    )
    choices = _aggregate_widgets(
        gold, {"country_choices": (["country"], "group_count")}
    )
    charts = _aggregate_widgets(pages, _CHART_SPECS, "selected_country")
    return charts.unionByName(choices, allowMissingColumns=True)


def _aggregate_widgets(
    gold: DataFrame, widgets: Mapping[str, tuple[list[str], str]], *page_keys: str
) -> DataFrame:
    """Compute all ``widgets`` in a single aggregation; columns a widget does not use are null."""
    widget_structs = [
        F.struct(
            F.lit(name).alias("widget"),
            *[F.when(F.lit(key in keys), F.col(key)).alias(key) for key in GOLD_KEYS],
            F.when(F.lit(measure == _VALUE_COLUMN), F.col(_VALUE_COLUMN)).alias(
                _VALUE_COLUMN
            ),
            F.when(F.lit(measure == "group_count"), 1).alias("group_count"),
        )
        for name, (keys, measure) in widgets.items()
    ]
    return (
        gold.select(*page_keys, F.inline(F.array(*widget_structs)))
        .groupBy(*page_keys, "widget", *GOLD_KEYS)
        .agg(
            *[
                F.sum(measure).alias(measure)
                for measure in (_VALUE_COLUMN, "group_count")
            ]
        )
    )
