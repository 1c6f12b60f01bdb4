"""Mixes sources to target weights, with Spark expressions only.

The mix has as many words as the corpus. Sources share it by weight, but none gives more
than ``max_repeats`` times its words; what it cannot give is shared by the others. The
mix is made of equal blocks of up to ``block_words`` words, small enough for the smallest source. Sainte-Laguë apportionment (seats go
to the highest quotients votes / 1, votes / 3, votes / 5, ...) turns the targets into whole
blocks per source, and each source's blocks into whole blocks per shard. Inside a shard
documents stand in a seeded order, and its blocks are taken from the start, going round
again where a source is repeated. Shards hold about ``shard_docs`` documents, so the order
is computed in small groups however large a source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.session import ensure_checkpoint_dir

#: White space that parts words: space, tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def apportion(votes: DataFrame, group: list[str], keys: list[str], seats: Column) -> DataFrame:
    """Sainte-Laguë seats: ``votes (group, keys, votes)`` with a column ``seats`` of whole seats.

    In each group ``seats`` are shared among the rows. Seats that a row is certain to get are
    given at once: a share of n rows differs from its exact quota by at most half its part of n, and
    a half. Only quotients within that margin are ranked. Ties go to the smaller key.
    """
    whole = Window.partitionBy(*group)
    sized = (votes.withColumn("total", F.sum("votes").over(whole)).withColumn("rows", F.count(F.lit(1)).over(whole))
             .withColumn("all_seats", seats)
             .withColumn("part", F.when(F.col("total") > 0, F.col("votes") / F.col("total")).otherwise(0.0))
             .withColumn("margin", F.col("part") * F.col("rows") / 2 + 1)
             .withColumn("quota", F.col("part") * F.col("all_seats"))
             .withColumn("sure", F.greatest(F.lit(0), F.floor(F.col("quota") - F.col("margin"))).cast("long")))
    tries = F.sequence(F.col("sure") + 1, F.greatest(F.col("sure") + 1, F.ceil(F.col("quota") + F.col("margin")).cast("long")))
    open_seats = F.col("all_seats") - F.sum("sure").over(whole)
    ranked = (sized.withColumn("open", open_seats).withColumn("seat", F.explode(tries))
              .withColumn("place", F.row_number().over(
                  whole.orderBy(F.desc(F.col("votes") / (2 * F.col("seat") - 1)), *keys))))
    won = F.sum(((F.col("place") <= F.col("open")) & (F.col("votes") > 0)).cast("long"))
    return ranked.groupBy(*group, *keys).agg((F.first("sure") + won).alias("seats"))


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)``: words the source gives to a mix as large as all sources.

    ``weights`` are dealt to the sources in order of their names, NULL last, and repeat.
    Sources limited by ``max_repeats`` are those with the least room per weight, so one sorted pass
    finds them all.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").asc_nulls_last())
    tight = everything.orderBy("room", F.col("source").asc_nulls_last())
    before = tight.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
            .withColumn("room", F.col("most") / F.col("weight")).withColumn("level", level)
            .withColumn("free", F.col("room") >= F.col("level"))
            .withColumn("level", F.min_by(F.when(F.col("free"), F.col("level")),
                                          F.when(F.col("free"), F.col("room"))).over(everything))
            .withColumn("target", F.when(F.col("free"), F.col("weight") * F.col("level")).otherwise(F.col("most")))
            .select("source", "source_size", "n_docs", "target"))


def plan_mixture(docs: DataFrame, weights: Sequence[float], max_repeats: int = 3, block_words: int = 64,
                 shard_docs: int = 5000, seed: int = 1) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` for every row of ``(doc_id, text, source)``.

    ``size`` counts words between ASCII white space, and ``taken`` the words that the mix takes,
    repeats included: up to ``max_repeats * size``. A document at the end of a shard's blocks is
    taken in part. NULL and empty texts have size 0 and give nothing. The same rows and seed
    always give the same plan. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                        .alias("size")).checkpoint()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(Window.partitionBy(F.lit(0)))
    # A source's share is off by about half a block, so the smallest gets at least sixteen.
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(smallest / 16))).cast("long")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")),
                             weights, max_repeats).withColumn("block", F.coalesce(block, F.lit(1).cast("long")))
    blocks = apportion(targets.select(F.lit(0).alias("mix"), "source", F.col("target").alias("votes"), "block"),
                       ["mix"], ["source"], F.ceil(F.col("total") / F.col("block")).cast("long"))
    quotas = (targets.alias("t").join(blocks.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")))
              .select("t.*", "seats", F.ceil(F.col("n_docs") / shard_docs).cast("long").alias("shards")).checkpoint())

    placed = (sizes.alias("d").join(quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")))
              .select("d.*", "source_size", "target", "seats", "shards", "block",
                      F.xxhash64(F.lit(seed), "doc_id", "size").alias("rank"))
              .withColumn("shard", F.pmod("rank", "shards")))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("votes"), F.first("seats").alias("source_seats"))
    shares = apportion(shards, ["source"], ["shard"], F.col("source_seats"))

    inside = Window.partitionBy("d.source", "d.shard")
    end = F.sum("size").over(inside.orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    words, total = F.col("words"), F.col("shard_size")
    rounds = F.when(total > 0, F.floor(words / total)).otherwise(0)
    rest = words - rounds * total
    return (placed.alias("d").join(shares.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                                   & (F.col("d.shard") == F.col("s.shard")))
            .select("d.doc_id", "d.source", "size", "source_size", "target", "block", F.col("s.seats").alias("blocks"),
                    end.alias("end"), F.sum("size").over(inside).alias("shard_size"))
            .withColumn("words", F.least(F.col("blocks") * F.col("block"), total * max_repeats))
            .select("doc_id", "source", "size", "source_size", "target",
                    (rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("end"), rest) - F.col("end") + F.col("size")))
                    .cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float], **options: int) -> DataFrame:
    """The documents of the mix: ``docs`` with a row per repeat, and ``taken``, the words of that row.

    A repeat that is taken in part is cut after its last word taken. A repeated ``doc_id``
    keeps each of its rows once per repeat of the row of its size.
    """
    plan = (plan_mixture(docs, weights, **options).where("taken > 0").groupBy("doc_id", "size")
            .agg(F.max("taken").alias("taken")))
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.alias("d").join(plan.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (words == F.col("p.size")))
    part = F.least(F.col("p.size"), F.col("p.taken") - F.col("copy") * F.col("p.size"))
    start = F.array_join(F.slice(F.regexp_extract_all("d.text", F.lit(rf"([\x20\x09-\x0D]*{WORD})"), F.lit(1)),
                                 F.lit(1), F.col("part").cast("int")), "")
    text = F.when(F.col("part") < F.col("p.size"), start).otherwise(F.col("d.text"))
    kept = [F.col(f"d.`{name}`") for name in docs.columns if name not in ("text", "n_chars", "taken")]
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("p.taken") / F.col("p.size")).cast("int") - 1)))
            .withColumn("part", part)
            .select(*kept, text.alias("text"), F.length(text).cast("long").alias("n_chars"), F.col("part").alias("taken")))
