"""Graph and machine-learning jobs over visits.

Iterative algorithms run as DataFrame iterations driven by the Spark driver,
which only ever sees scalars (a change measure, a handful of cluster means).
Lineage is cut every few rounds with ``checkpoint()`` into the cluster's
shared checkpoint folder, so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.graph import connected_components
from visitflow.operators.pages import page_transitions
from visitflow.operators.reports import with_returning

def url_pagerank(
    facts: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 400, rounds_per_check: int = 10
) -> DataFrame:
    """PageRank over page-to-page moves (all sites), weighted by move counts.

    Rank of nodes without out-edges is spread evenly over all nodes. With that
    choice the PageRank vector is the solution y of
    ``y = (1 - d)/N + d * M y`` (M without the dangling columns) scaled to sum
    1, so rounds need no global sum. Every node also carries a zero-weight
    edge to itself, so one join and one aggregation per round yield every
    node's new value. Rounds run lazily in blocks of ``rounds_per_check``;
    each block ends with a checkpoint and one scalar (the L1 change), and
    rounds stop when it falls below ``tol``.
    """
    edges = page_transitions(facts).groupBy("from", "to").agg(F.sum("moves").cast("double").alias("w"))
    out_w = edges.groupBy("from").agg(F.sum("w").alias("out"))
    edges = edges.join(out_w, "from").select(
        F.col("from").alias("src"), F.col("to").alias("dst"), (F.col("w") / F.col("out")).alias("p")
    )
    edges = edges.checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("url")).union(edges.select(F.col("dst").alias("url"))).distinct()
    self_edges = nodes.select(F.col("url").alias("src"), F.col("url").alias("dst"), F.lit(0.0).alias("p"))
    edges = edges.unionByName(self_edges).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("url", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    ranks = nodes.select("url", F.lit(1.0 / n).alias("y"))
    done = 0
    while done < max_rounds:
        previous = ranks
        for _ in range(rounds_per_check):
            ranks = (
                edges.join(ranks.withColumnRenamed("url", "src"), "src")
                .groupBy("dst")
                .agg((F.lit(base) + damping * F.sum(F.col("y") * F.col("p"))).alias("y"))
                .withColumnRenamed("dst", "url")
            )
        done += rounds_per_check
        ranks = ranks.checkpoint(eager=True)
        change = (
            ranks.join(previous.withColumnRenamed("y", "y0"), "url")
            .agg(F.sum(F.abs(F.col("y") - F.col("y0"))))
            .first()[0]
        )
        if change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {done} rounds")
    total = ranks.agg(F.sum("y")).first()[0]
    return ranks.select("url", (F.col("y") / F.lit(total)).alias("rank"))


def identity_components(facts: DataFrame) -> DataFrame:
    """Connected components of visitor ids linked through logged-in user ids.

    ``personId`` is the smallest visitorId of the component. Long chains of shared
    logins take few rounds, and rounds run until no link changes.
    """
    visitors = facts.where(F.col("visitorId") != "").select("visitorId").distinct()
    links = facts.where((F.col("visitorId") != "") & (F.col("userId") != "")).select("visitorId", "userId").distinct()
    links = links.checkpoint(eager=True)
    # Visitors of one user link to the smallest of them.
    smallest = links.groupBy("userId").agg(F.min("visitorId").alias("first"))
    found = connected_components(links.join(smallest, "userId").select("visitorId", "first"))
    labels = visitors.join(found.withColumnRenamed("node", "visitorId"), "visitorId", "left").select(
        "visitorId", F.coalesce("component", "visitorId").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("visitors"))
    members = (
        links.join(labels, "visitorId").select("label", "userId").distinct()
        .groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    )
    return (
        labels.join(sizes, "label")
        .join(members, "label", "left")
        .select(
            "visitorId",
            F.col("label").alias("personId"),
            "visitors",
            F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        )
    )


def visit_features(facts: DataFrame) -> DataFrame:
    """Depth, duration and conversion features of each visit."""
    return facts.select(
        "visitId",
        F.ln(1 + F.col("nbUrl").cast("double")).alias("x1"),
        F.ln(1 + F.greatest(F.col("duration"), F.lit(0)).cast("double")).alias("x2"),
        F.when(F.col("converted").isin(0, 1), F.col("converted")).otherwise(0).cast("double").alias("x3"),
    )


def _nearest(centers: list[tuple[float, float, float]]) -> F.Column:
    """Index of the nearest center (ties: lowest index), as a column expression."""
    dists = [
        (F.col("x1") - c[0]) ** 2 + (F.col("x2") - c[1]) ** 2 + (F.col("x3") - c[2]) ** 2 for c in centers
    ]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        better = dists[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.when(better, dists[i]).otherwise(best_d)
    return best


def visit_kmeans(facts: DataFrame, k: int = 5, seed: int = 7, max_rounds: int = 100, tol: float = 1e-12) -> DataFrame:
    """Cluster visits into ``k`` groups by Lloyd's algorithm, run to a fixed point.

    MLlib's k-means (k-means|| start, Lloyd rounds to convergence) finds the
    centers; a DataFrame check then repeats assign-and-average rounds until
    no center moves, so each visit is nearest to its own cluster's mean. The
    driver holds only the k means.
    """
    feats = visit_features(facts).persist()
    vec = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, initMode="k-means||", maxIter=300, tol=0.0).fit(vec)
    centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        assigned = feats.withColumn("cluster", _nearest(centers))
        means = assigned.groupBy("cluster").agg(F.avg("x1"), F.avg("x2"), F.avg("x3")).collect()
        new = list(centers)
        for row in means:
            new[row[0]] = (row[1], row[2], row[3])
        moved = max(abs(a - b) for old, cur in zip(centers, new) for a, b in zip(old, cur))
        centers = new
        if moved < tol:
            break
    else:
        raise RuntimeError(f"clusters still change after {max_rounds} rounds")
    return feats.select("visitId", _nearest(centers).cast("int").alias("cluster"))


def frequent_page_sets(facts: DataFrame, support: float = 0.005) -> DataFrame:
    """Every set of pages contained in at least ceil(support x visits) baskets (FP-growth)."""
    baskets = facts.select(F.array_distinct(F.filter("urls", lambda u: u != "")).alias("items")).persist()
    total = baskets.count()
    min_count = math.ceil(support * total)
    if total == 0:
        return baskets.select(F.col("items"), F.size("items").alias("size"), F.lit(0).cast("long").alias("visits")).limit(0)
    model = FPGrowth(itemsCol="items", minSupport=max(min_count - 0.5, 0.5) / total, minConfidence=1.0).fit(baskets)
    found = model.freqItemsets.where(F.col("freq") >= min_count)
    return found.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").alias("visits")
    )


CATEGORICAL = ("device", "referrerType", "countryCode", "serverHourText", "localHourText", "returning")


def model_inputs(facts: DataFrame) -> DataFrame:
    """Label, allowed features and the held-out flag of each visit with a 0/1 label."""
    flagged = with_returning(facts, per_site=False)
    labeled = flagged.where(F.col("converted").isin(0, 1))
    def category(c: str) -> F.Column:
        return F.when(F.col(c) == "", F.lit("(none)")).otherwise(F.col(c)).alias(c)

    return labeled.select(
        "visitId",
        F.col("converted").cast("double").alias("label"),
        category("device"),
        category("referrerType"),
        category("countryCode"),
        F.col("serverHour").cast("string").alias("serverHourText"),
        F.col("localHour").cast("string").alias("localHourText"),
        F.when(F.col("_returning"), "yes").otherwise("no").alias("returning"),
        F.size(F.filter("actionTypes", lambda t: t == "action")).cast("double").alias("pageActions"),
        F.substring("visitId", -1, 1).isin("0", "5").alias("heldOut"),
    )


def conversion_model(facts: DataFrame) -> DataFrame:
    """Logistic regression on visit attributes; probabilities for held-out visits."""
    data = model_inputs(facts).persist()
    train = data.where(~F.col("heldOut"))
    test = data.where("heldOut")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["pageActions"], outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)
    scored = model.transform(test)
    return scored.select("visitId", vector_to_array("probability")[1].alias("probability"))
