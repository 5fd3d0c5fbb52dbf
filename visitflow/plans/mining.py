"""Graph and model jobs over the visit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.operators import mining
from visitflow.plans import inputs
from visitflow.session import shared_dir


def url_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of page URLs over observed page-to-page moves."""
    shared_dir(spark)
    return mining.url_pagerank(inputs.facts(spark, folder))


def visitor_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """One person id per visitor, stitched through logged-in member ids."""
    shared_dir(spark)
    return mining.identity_components(inputs.facts_reused(spark, folder))


def visit_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Five behaviour clusters of visits by depth, duration and conversion."""
    return mining.visit_kmeans(inputs.facts(spark, folder))


def frequent_page_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of pages viewed together in at least 0.5% of visits."""
    return mining.frequent_page_sets(inputs.facts(spark, folder))


def conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion probability of held-out visits from a model trained on the rest."""
    return mining.conversion_model(inputs.facts_reused(spark, folder))
