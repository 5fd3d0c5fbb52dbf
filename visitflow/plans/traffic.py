"""Traffic, visitor and page reports over the visit table.

Reports parse the visit messages of ``folder``, or read the visit table at ``stored``
when it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.times import valid_day
from visitflow.functions.xml_fields import first_action_seconds
from visitflow.operators import pages, reports, sketches, visitors
from visitflow.plans import inputs
from visitflow.session import new_run_dir


def visit_facts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One current row per visit: site, visitor, referrer, conversion and actions.

    The table is written to ``target`` (a new folder below the shared
    checkpoint folder when not given) for downstream jobs, partitioned by day,
    and read back.
    """
    target = target or new_run_dir(spark, "visit_facts")
    facts = inputs.facts(spark, folder).withColumn(inputs.DAY_COLUMN, valid_day(F.col("serverDate")))
    facts.hint("rebalance", inputs.DAY_COLUMN).write.mode("overwrite").partitionBy(inputs.DAY_COLUMN).parquet(target)
    return inputs.facts(spark, folder, stored=target)


def daily_site_summary(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Visits, visitors, actions, mean duration, bounce and conversion per site and day."""
    return reports.daily_site_summary(inputs.facts(spark, folder, stored=stored))


def hourly_traffic(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Visits and actions per server date and hour, with the top visitor's share."""
    return reports.hourly_traffic(inputs.facts_reused(spark, folder, stored=stored))


def country_device_mix(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Visits per country and device, with the device's share in the country."""
    return reports.country_device_mix(inputs.facts(spark, folder, stored=stored))


def local_hour_offset(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Each country's usual offset between local and server hour."""
    return reports.local_hour_offset(inputs.facts(spark, folder, stored=stored))


def duration_histogram(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Visit durations in fixed bands per device."""
    return reports.duration_histogram(inputs.facts(spark, folder, stored=stored))


def visitor_summary(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """One profile row per visitor."""
    return reports.visitor_summary(inputs.facts(spark, folder, stored=stored))


def returning_visitors(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """New and returning visits per site and day."""
    return reports.returning_visitors(inputs.facts_reused(spark, folder, stored=stored))


def referrer_summary(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Visits, bounce, conversion and mean actions per referrer type and site."""
    return reports.referrer_summary(inputs.facts(spark, folder, stored=stored))


def conversion_by_segment(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Conversion per device, referrer type and returning status, with subtotals."""
    return reports.conversion_by_segment(inputs.facts_reused(spark, folder, stored=stored))


def site_report(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Per-site totals beside the site catalogue, unknown site ids included."""
    return reports.site_report(inputs.facts(spark, folder, stored=stored), inputs.table(spark, folder, "sites"))


def heavy_visitors(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """The 20 visitors with most visits."""
    return reports.heavy_visitors(inputs.facts(spark, folder, stored=stored))


def top_pages(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """The ten most viewed pages per site and day."""
    return pages.top_pages(inputs.facts(spark, folder, stored=stored))


def landing_pages(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Entries and bounces per landing page and site."""
    return pages.landing_pages(inputs.facts(spark, folder, stored=stored))


def exit_pages(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Exits per page and site, with the exit rate."""
    return pages.exit_pages(inputs.facts_reused(spark, folder, stored=stored))


def page_transitions(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Moves from page to page within visits, per site."""
    return pages.page_transitions(inputs.facts(spark, folder, stored=stored))


def url_parameter_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Query parameters of tracked URLs per site, and whether the site excludes them."""
    detailed = inputs.facts(spark, folder, with_actions=True)
    return pages.url_parameter_usage(detailed, inputs.table(spark, folder, "sites"))


def outlink_hosts(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """External hosts visitors leave to, per site."""
    return pages.outlink_hosts(inputs.facts(spark, folder, stored=stored))


def slow_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages by exact median and 95th percentile of server generation time."""
    return pages.slow_pages(inputs.facts(spark, folder, with_actions=True))


def action_type_mix(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Actions per type and site with each type's share."""
    return pages.action_type_mix(inputs.facts(spark, folder, stored=stored))


def approx_distinct_visitors(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Estimated distinct visitors per site and day (HyperLogLog++)."""
    return sketches.approx_distinct_visitors(inputs.facts(spark, folder, stored=stored))


def approx_duration_quantiles(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Estimated median, 90th and 99th percentile of duration per site."""
    return sketches.approx_duration_quantiles(inputs.facts(spark, folder, stored=stored))


def approx_top_urls(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Heavy-hitter page URLs from one bounded-memory pass."""
    return sketches.approx_top_urls(inputs.facts(spark, folder, stored=stored))


def sample_visits(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """A reproducible one-percent sample of visits."""
    return sketches.sample_visits(inputs.facts(spark, folder, stored=stored))


def site_local_hours(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Visits per site by the hour in its own time zone, against the local hour visits report."""
    return reports.site_local_hours(inputs.facts(spark, folder, stored=stored), inputs.table(spark, folder, "sites"))


def visitor_retention(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Share of each day's new visitors who come back on each later day, per site."""
    return visitors.visitor_retention(inputs.facts(spark, folder, stored=stored))


def conversion_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions per site credited to the last referrer that was not direct, beside the plain count."""
    visits = inputs.facts(spark, folder, with_actions=True).select(
        "visitId", "idSite", "visitorId", "referrerType", "converted", first_action_seconds("actions").alias("start")
    )
    return visitors.conversion_attribution(inputs.reused(visits))
