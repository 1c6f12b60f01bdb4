"""Graph algorithms over move networks, as iterated DataFrame joins and aggregates.

Nodes are municipalities, so the graphs are small, but each step is still a
distributed join plus aggregate and nothing is gathered on the driver. Iterations are
chained lazily in rounds of ``round_size`` steps; after each round the state is
written under the session's checkpoint folder (cutting the lineage so a lost
executor recomputes one round, not the whole history) and tested for convergence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.session import settle


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-8,
                      round_size: int = 10) -> DataFrame:
    """``(zone, rank)`` of the directed graph ``(source, target, weight)``.

    Ranks sum to 1 and satisfy r(v) = (1 - d)/N + d * (sum over u -> v of r(u) w(u, v)/W(u)
    + D/N), where D is the rank held by nodes without outgoing weight. That fixed point
    is proportional to the solution of x = 1/N + d * P'x, where P holds the transition
    probabilities and has empty rows for such nodes, so the iteration needs no global
    sum per step: x is iterated until its L1 change guarantees every rank to within
    ``rel_tol`` relative error, and normalised once at the end. (Starting from 1/N, x
    rises monotonically to its fixed point, so the remaining L1 error E is at most
    d/(1 - d) times the last change; every entry of x is at least 1/N and their sum at
    least 1, so each normalised rank is within N * E relative of the exact one.)
    """
    w = edges.groupBy("source", "target").agg(F.sum("weight").cast("double").alias("weight"))
    nodes = settle(w.select(F.col("source").alias("zone")).union(w.select(F.col("target").alias("zone")))
                   .distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_w = w.groupBy("source").agg(F.sum("weight").alias("__W"))
    # Every node also sends itself a zero-weight edge, so each step's aggregate covers
    # all nodes and a step is one broadcast join plus one aggregate.
    probs = settle(w.join(out_w, "source").where(F.col("__W") > 0)
                   .select("source", "target", (F.col("weight") / F.col("__W")).alias("__p"))
                   .unionByName(nodes.select(F.col("zone").alias("source"), F.col("zone").alias("target"),
                                             F.lit(0.0).alias("__p"))))
    x = settle(nodes.withColumn("__x", F.lit(1.0 / n)))
    tol = rel_tol / n * (1 - damping) / damping

    def step(cur: DataFrame) -> DataFrame:
        # The rank vector has one row per municipality, so it is broadcast.
        vec = F.broadcast(cur.select(F.col("zone").alias("source"), "__x"))
        return (probs.join(vec, "source").groupBy(F.col("target").alias("zone"))
                .agg((F.lit((1 - damping) / n) + F.lit(damping) * F.sum(F.col("__p") * F.col("__x")))
                     .alias("__x")))

    change = None
    while change is None or change >= tol:
        before = x
        for _ in range(round_size):
            x = step(x)
        x = settle(x)
        change = (x.join(before.withColumnRenamed("__x", "__prev"), "zone")
                  .agg(F.sum(F.abs(F.col("__x") - F.col("__prev")))).first()[0])
    total = x.agg(F.sum("__x")).first()[0]
    return x.select("zone", (F.col("__x") / F.lit(total)).alias("rank"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``(zone, component)``: undirected components labelled by their smallest node.

    ``edges`` holds ``(source, target)``; rows with a NULL end are ignored. Alternates two
    steps on edges that point from the larger to the smaller node: every node hangs its
    larger neighbours, then its smaller ones, under the smallest node it can see. Paths
    shrink geometrically, so a long chain needs few rounds, and the loop runs until the
    edges are stars around the smallest nodes. Neighbourhoods are only ever reduced to
    their minimum, never gathered, so a node with very many neighbours is safe. Each
    round is written out, which cuts the lineage.
    """
    u, v = F.col("u"), F.col("v")
    known = edges.select(F.col("source").alias("u"), F.col("target").alias("v")).where(u.isNotNull() & v.isNotNull())
    lone = known.where(u == v).select("u")
    cur = settle(known.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct())

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long")),
                            F.sum(F.hash("v", "u").cast("long"))).first())

    def larger(e: DataFrame) -> DataFrame:
        both = e.union(e.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return both.where(v > u).join(low, "u").select(v.alias("u"), F.col("m").alias("v")).distinct()

    def smaller(e: DataFrame) -> DataFrame:
        low = e.groupBy("u").agg(F.min("v").alias("m"))
        return (e.join(low, "u").where(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
                .union(low).distinct())

    state, before = mark(cur), None
    while state != before:
        cur = settle(smaller(larger(cur)))
        before, state = state, mark(cur)
    roots = cur.select("v").union(lone).distinct().join(cur.select(u.alias("v")), "v", "left_anti")
    return (cur.select(u.alias("zone"), v.alias("component"))
            .union(roots.select(v.alias("zone"), v.alias("component"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(zone, component, size)``: :func:`component_labels` with the number of nodes of each component."""
    labels = component_labels(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("zone", "component", "size")


def modularity_communities(edges: DataFrame) -> DataFrame:
    """``(zone, community, size)``: groups of nodes with more weight inside than chance would give.

    Every node starts alone. Two communities attract each other when the weight between them
    exceeds the product of their total weights over the graph's, which is what random
    links would carry. In each round half of the communities, drawn anew by a hash, may
    join the one that attracts them most, if it is in the other half. It ends when no two
    communities attract each other; each merge leaves one community fewer, so it always
    does. Directions are ignored, and a community is named by one of its nodes.
    """
    weight = F.sum("weight").cast("double").alias("weight")
    pairs = edges.select("source", "target", "weight").where("source is not null and target is not null")
    links = settle(pairs.union(pairs.select("target", "source", "weight")).groupBy("source", "target").agg(weight))
    labels = settle(links.select(F.col("source").alias("zone")).distinct().withColumn("community", F.col("zone")))
    total = links.agg(F.sum("weight")).first()[0]
    step = 0
    while True:
        volumes = links.groupBy("source").agg(F.sum("weight").alias("volume"))
        between = (links.where("source <> target").join(volumes, "source")
                   .join(volumes.toDF("target", "other_volume"), "target")
                   .withColumn("gain", F.col("weight") - F.col("volume") * F.col("other_volume") / F.lit(total)))
        best = settle(between.where("gain > 0").groupBy("source")
                      .agg(F.min_by("target", F.struct(-F.col("gain"), "target")).alias("target")))
        if best.isEmpty():
            break
        step += 1

        def stays(name: str, step: int = step) -> Column:
            return F.pmod(F.xxhash64(F.lit(step), name), F.lit(2)) == 0

        joins = best.where(~stays("source") & stays("target")).toDF("old", "new")
        if joins.isEmpty():
            continue
        labels = settle(labels.join(joins, F.col("community") == F.col("old"), "left")
                        .select("zone", F.coalesce("new", "community").alias("community")))
        for end in ("source", "target"):
            links = (links.join(joins, F.col(end) == F.col("old"), "left")
                     .withColumn(end, F.coalesce("new", end)).drop("old", "new"))
        links = settle(links.groupBy("source", "target").agg(weight))
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "community").select("zone", "community", "size")
