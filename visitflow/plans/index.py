"""Jobs over the visit index: duplicates, reconciliation, merges and loads."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import index as ix
from visitflow.operators.mapping import conform_to_mapping as _conform
from visitflow.operators.mapping import load_mapping
from visitflow.operators.visits import parsed_visit_details, parsed_visits, visit_facts_from
from visitflow.plans import inputs
from visitflow.plans.exports import export_visits
from visitflow.schemas import VISIT_COLUMNS
from visitflow.session import new_run_dir
from visitflow.sinks.versions import append_rows, newest_version, read_version, write_version

# The visitor id of a crawler whose visits are not wanted in the index.
CRAWLER = "7c1e9a04d2b85f36"


def visit_index(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.table(spark, folder, "visit_index")


def index_duplicate_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents to delete for visits indexed more than once, with the keeper."""
    return ix.index_duplicate_docs(visit_index(spark, folder))


def visit_index_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Visits missing from, extra in, or changed in the index against the broker."""
    return ix.reconcile(visit_index(spark, folder), inputs.facts(spark, folder))


def visit_index_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The index merged with the latest parsed visits: one document per visit id.

    The merged index is written as a new version of ``target``, so readers
    switch from the old index to the new one at once.
    """
    target = target or new_run_dir(spark, "visit_index_versions")
    write_version(ix.merge_visits(visit_index(spark, folder), inputs.facts(spark, folder)), target)
    return read_version(spark, target)


def visitor_erasure(spark: SparkSession, folder: str, visitors: tuple[str, ...] = (CRAWLER,), target: str | None = None) -> DataFrame:
    """The index without the documents of the given visitors, written as a new version of ``target``."""
    target = target or new_run_dir(spark, "visit_index_versions")
    visits = parsed_visit_details(inputs.visit_msgs(spark, folder)).select("visitId", "visitorId")
    write_version(ix.without_visitors(visit_index(spark, folder), visits, list(visitors)), target)
    return read_version(spark, target)


def index_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How far each site's newest document trails its newest message."""
    visits = visit_facts_from(inputs.visit_msgs(spark, folder), keep=("timestamp",))
    return ix.index_freshness(visits.select("visitId", "idSite", "timestamp"), visit_index(spark, folder))


def conform_to_mapping(spark: SparkSession, folder: str, type_name: str = "visitSessionTyped") -> DataFrame:
    """Parsed visit records cast to the types a mapping of the mappings table declares."""
    mapping = load_mapping(spark, inputs.table(spark, folder, "index_mappings"), type_name)
    return _conform(inputs.visit_rows(spark, folder), mapping)


def _fresh_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per visit message, conformed to the ``visitSession`` mapping, under an id made of the message's position."""
    mapping = load_mapping(spark, inputs.table(spark, folder, "index_mappings"), "visitSession")
    fresh = parsed_visits(inputs.visit_msgs(spark, folder), keep=("topic", "partition", "offset"))
    return _documents(_conform(fresh, mapping), ix.document_ids())


def _documents(visits: DataFrame, doc_id: Column) -> DataFrame:
    return visits.select(doc_id.alias("doc_id"), *VISIT_COLUMNS, F.current_timestamp().alias("indexed_at"))


def _make_index(spark: SparkSession, folder: str, target: str, columns: list[str]) -> None:
    """Fill a missing index with the documents of the ``visit_index`` table."""
    if newest_version(spark, target).number < 0:
        append_rows(visit_index(spark, folder).select(*columns), target, load="first documents")


def visit_index_load(spark: SparkSession, folder: str, target: str | None = None, mode: str = "keep", load: str | None = None) -> DataFrame:
    """Load freshly parsed visits into ``target`` and return its rows afterwards.

    A missing target is created holding the existing index documents (from
    the ``visit_index`` table); without ``target`` a new one is made below the
    shared checkpoint folder. ``replace`` keeps only the new rows. A load that is tried
    again under the same name ``load`` adds its rows once.
    """
    if mode not in ("keep", "replace"):
        raise ValueError(f"mode must be keep or replace, not {mode!r}")
    target = target or new_run_dir(spark, "visit_index")
    docs = _fresh_documents(spark, folder)
    if mode == "keep":
        _make_index(spark, folder, target, docs.columns)
        append_rows(docs, target, load or uuid.uuid4().hex)
    else:
        write_version(docs, target)
    return read_version(spark, target).select(*VISIT_COLUMNS)


def parallel_index_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load visits from the topics and from export files into one index at the same time.

    Readers see each load wholly or not at all, whichever ends first. Running the job again on
    the same ``target`` adds only what a failed load left out.
    """
    target = target or new_run_dir(spark, "visit_index")
    mapping = load_mapping(spark, inputs.table(spark, folder, "index_mappings"), "visitSession")
    exported = _conform(export_visits(spark, folder), mapping)
    loads = {"topics": _fresh_documents(spark, folder), "exports": _documents(exported, F.substring(F.sha2(F.uuid(), 256), 1, 20))}
    _make_index(spark, folder, target, loads["topics"].columns)
    with ThreadPoolExecutor(len(loads)) as pool:
        for done in [pool.submit(append_rows, rows, target, load) for load, rows in loads.items()]:
            done.result()
    return read_version(spark, target).select(*VISIT_COLUMNS)


def index_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's visits (visit_facts) that have a document in the index."""
    return ix.index_coverage(visit_index(spark, folder), inputs.facts(spark, folder))
