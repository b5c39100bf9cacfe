"""Silver tables and reports that readers see change all at once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.money import exact_money
from tradelake.operators.cleaning import apply_rule
from tradelake.plans.lake import SILVER_ENTITIES
from tradelake.plans.reports import gold_reports
from tradelake.schemas import SILVER_RULES
from tradelake.sinks.versions import VersionedTables

# The measure that sums up each report.
REPORT_TOTALS = {
    "daily_sales": "total_sales",
    "commission_by_product": "total_commission",
    "buyers_by_city": "total_orders",
    "high_return_products": "commission_lost",
    "below_average_sellers": "total_sales",
}


def refresh_reports(versions: VersionedTables, sources: Mapping[str, DataFrame]) -> int:
    """Publish the silver tables and the five reports of ``sources`` as one new version; returns its number.

    Any error fails the refresh and leaves readers with the version they have.
    """
    reports = gold_reports(*[sources[e] for e in ("order_items", "customers", "products", "sellers")])
    silver = {f"silver_{e}": apply_rule(sources[e], SILVER_RULES[e]) for e in SILVER_ENTITIES}
    return versions.publish({**silver, **reports})


def version_totals(versions: VersionedTables) -> DataFrame:
    """Rows and exact total of every report in every version, and which version is current."""
    known = versions.versions()
    found = []
    for version in known:
        for report, measure in REPORT_TOTALS.items():
            table = versions.read(report, version)
            total = F.coalesce(F.sum(exact_money(measure)), F.lit(0)).cast("double")
            labels = [F.lit(version).alias("version"), F.lit(report).alias("report")]
            found.append(table.agg(F.count("*").alias("rows"), total.alias("total")).select(*labels, "rows", "total", F.lit(version == known[-1]).alias("current")))
    return reduce(DataFrame.union, found)
