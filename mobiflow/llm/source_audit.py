"""How the sources of each language differ in their vocabulary, and by which terms.

1. **Collapse copies.** Identical texts of a language meet in one place, with how often each
   source has them; tasks combine the copies they see before anything is shuffled.
2. **Count once.** Each distinct text is split into terms once, and its document frequencies
   and counts are added with those multiplicities.
3. **Compare sparsely.** The gap between two sources is a sum over the whole vocabulary, in
   which a term's part depends on its two counts alone. So terms are reduced to how many have
   which pair of counts, and only terms that both sources hold are looked at together; all
   others follow from each source's own counts.

All arithmetic is on whole numbers, so results do not depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.session import ensure_checkpoint_dir

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
#: A source's share of a term is given in parts of this, so that it is a whole number.
SCALE = 1_000_000_000
#: Characters of text, and counted terms, that a task holds before it passes them on.
_HELD_CHARS, _HELD_TERMS = 1 << 25, 500_000

#: Letters A-Z in lower case, other ASCII characters than letters as spaces.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())
_COPIES = "lang string, text string, sources array<struct<source:string,copies:bigint>>"
_COUNTS = "lang string, source string, term string, documents bigint, occurrences bigint"
_SOURCES = pa.list_(pa.struct([("source", pa.string()), ("copies", pa.int64())]))


def _combine_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct ``(lang, text)`` seen so far, with its copies by source."""

    def rows(held: dict) -> pa.RecordBatch:
        sources = [[{"source": s, "copies": n} for s, n in found.items()] for found in held.values()]
        return pa.RecordBatch.from_arrays([pa.array([key[k] for key in held], pa.string()) for k in (0, 1)]
                                          + [pa.array(sources, _SOURCES)], ["lang", "text", "sources"])

    held, chars = defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            found = held[lang, text]
            chars += 0 if found else len(text)
            found[source] += 1
            if chars > _HELD_CHARS:
                yield rows(held)
                held, chars = defaultdict(Counter), 0
    yield rows(held)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by ``(lang, source, term)``; term NULL counts all documents. Copies of a text follow each other."""
    names = [part.split()[0] for part in _COUNTS.split(", ")]
    counted, size = defaultdict(dict), 0

    def rows() -> pa.RecordBatch:
        found = [(*group, term and term.decode(), *numbers) for group, terms in counted.items() for term, numbers in terms.items()]
        columns = list(zip(*found)) or [[]] * len(names)
        kinds = [pa.string()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def add(texts: dict) -> None:
        nonlocal size
        for (lang, text), sources in texts.items():
            terms = Counter(text.encode("utf-8", "replace").translate(_LETTERS).split())
            for source, copies in sources.items():
                into = counted[lang, source]
                size -= len(into)
                for term, n in [(None, 0), *terms.items()]:
                    numbers = into.get(term)
                    if numbers:
                        numbers[0] += copies
                        numbers[1] += copies * n
                    else:
                        into[term] = [copies, copies * n]
                size += len(into)

    place, texts = None, {}
    for batch in batches:
        for own, lang, text, sources in zip(*(batch.column(k) for k in range(4))):
            if own.as_py() != place:
                add(texts)
                place, texts = own.as_py(), {}
                if size > _HELD_TERMS:
                    yield rows()
                    counted.clear()
                    size = 0
            found = texts.setdefault((lang.as_py(), text.as_py()), Counter())
            for entry in sources.as_py():
                found[entry["source"]] += entry["copies"]
    add(texts)
    yield rows()


def common_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """``(lang, term, count, holders)`` of the terms in so many documents, ``holders`` being ``(source, count)``.

    The row of a language without ``term`` lists all its sources. Tasks have added up their
    counts before, so terms are dealt once and both groupings happen where they arrive.
    """
    texts = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    copies = texts.mapInArrow(_combine_copies, _COPIES).select(F.xxhash64("lang", "text").alias("place"), "*")
    counts = copies.repartition("place").sortWithinPartitions("place").mapInArrow(_count_terms, _COUNTS)
    return (counts.repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("count"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"),
                                         F.collect_list(F.struct("source", "count")).alias("holders"))
            .where((F.col("documents") >= least_documents) | F.col("term").isNull()).drop("documents"))


def _share(count: Column, total: str) -> Column:
    """Smoothed share of a term that occurs ``count`` times among ``total`` words, in parts of ``SCALE``.

    Dividing in two steps keeps every product within 64 bits for counts up to 90 trillion.
    """
    size = F.col(total) + F.nullif(F.col("terms"), F.lit(0))
    high, low = 100_000, SCALE // 100_000
    first = (count + 1) * high
    return 1 + low * F.call_function("div", first, size) + F.call_function("div", first % size * low, size)


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_gaps(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the gap between every ordered pair of sources of a language.

    Every pair starts with the gap of terms that neither source has, times all terms. Terms that
    one of them has, and then those that both have, add how much their gap differs from that.
    Sums stay below ``4 (SCALE + terms)²``: within 64 bits for up to 500 million terms.
    """
    none = F.lit(0).cast("long")
    pairs = (groups.select("lang", F.col("source").alias("a"), F.col("total").alias("total_a"), "terms")
             .join(groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b")), "lang").where("a <> b")
             .withColumns({"p": _share(none, "total_a"), "q": _share(none, "total_b")}).withColumn("neither", _gap(F.col("p"), F.col("q"))))
    p, q, neither = F.col("p"), F.col("q"), F.col("neither")
    own = (terms.select("lang", F.explode("holders").alias("x")).groupBy("lang", "x.source", "x.count")
           .agg(F.count(F.lit(1)).alias("n")))
    in_a = (own.withColumnRenamed("source", "a").join(pairs, ["lang", "a"])
            .select("lang", "a", "b", (F.col("n") * (_gap(_share(F.col("count"), "total_a"), q) - neither)).alias("part")))
    in_b = (own.withColumnRenamed("source", "b").join(pairs, ["lang", "b"])
            .select("lang", "a", "b", (F.col("n") * (_gap(p, _share(F.col("count"), "total_b")) - neither)).alias("part")))
    shared = (terms.where(F.size("holders") > 1).select("lang", "holders", F.explode("holders").alias("x"))
              .select("lang", "x", F.explode("holders").alias("y")).where("x.source < y.source")
              .groupBy("lang", F.col("x.source").alias("a"), F.col("y.source").alias("b"),
                       F.col("x.count").alias("of_a"), F.col("y.count").alias("of_b")).agg(F.count(F.lit(1)).alias("n")))
    both = (shared.union(shared.select("lang", "b", "a", "of_b", "of_a", "n")).join(pairs, ["lang", "a", "b"])
            .withColumns({"u": _share(F.col("of_a"), "total_a"), "v": _share(F.col("of_b"), "total_b")}))
    u, v = F.col("u"), F.col("v")
    in_both = both.select("lang", "a", "b", (F.col("n") * (_gap(u, v) - _gap(u, q) - _gap(p, v) + neither)).alias("part"))
    nowhere = pairs.select("lang", "a", "b", (F.col("terms") * neither).alias("part"))
    return (nowhere.union(in_a).union(in_b).union(in_both).groupBy("lang", F.col("a").alias("source"), F.col("b").alias("item"))
            .agg(F.coalesce(F.sum("part"), F.lit(0)).alias("value")))


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source of a language differs from the others.

    Terms are runs of letters and characters beyond ASCII, with A-Z in lower case; those in at
    least ``least_documents`` documents of a language are compared. With ``p`` and ``q`` the
    smoothed shares of a term, in parts of ``SCALE``, its gap is ``(p - q)² / q``, rounded down.

    * ``part`` = ``pair``: ``item`` is another source, ``value`` the gaps of all terms between both, added up.
    * ``part`` = ``term``: ``item`` is a term more common here than in the whole language, ``value`` its
      gap to the language; the ``top`` greatest.

    ``rank`` counts from 1 by ``value``, greatest first, then by ``item``. NULL texts, languages and
    sources count as empty, repeated rows as so many documents. A source without terms is
    compared like any other; a language without common terms has gaps of 0. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = common_terms(docs, least_documents).checkpoint()
    terms = counted.where("term is not null")
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("count").alias("lang_total"))
    held = terms.select("lang", "term", F.col("count").alias("lang_count"), F.explode("holders").alias("x"))
    totals = held.groupBy("lang", "x.source").agg(F.sum("x.count").alias("total"))
    groups = (counted.where("term is null").select("lang", F.explode("holders.source").alias("source")).join(langs, "lang", "left")
              .join(totals, ["lang", "source"], "left").fillna(0).checkpoint())

    shares = (held.select("lang", "x.source", "term", "lang_count", "x.count").join(groups, ["lang", "source"])
              .select("lang", "source", F.col("term").alias("item"), _share(F.col("count"), "total").alias("p"),
                      _share(F.col("lang_count"), "lang_total").alias("q")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", _gap(F.col("p"), F.col("q")).alias("value"))
               .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))
    pairs = _pair_gaps(terms, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(ranked)).union(telling)
