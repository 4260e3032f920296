"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed pseudo-random position between 0 and 2^60. A source whose target is q
times its size gives floor(q) whole copies of itself, and for the rest one more copy of the
documents below a threshold position. The threshold is read off histograms: tokens summed per source and
bucket of positions, then again inside the one bucket where the budget ends, and so on until that
bucket holds a single position. Positions do not depend on the budget, so thresholds are nested:
a larger budget keeps all documents of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncledger.llm.columns import WORD_PATTERN, packed, text_or_empty
from syncledger.session import stored

POSITION_BITS = 60
BUCKET_BITS = 12


def size_in_words(text: Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def position(doc_id: Column, text: Column) -> Column:
    """The document's place in [0, 2^60), the same in every run; only repeats of a row share one."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - POSITION_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Split the total size over the sources by weight: source, source_size, target.

    ``sizes`` has one row per source: source, source_size. Sources in code point order, NULL last, take
    the weights in turn. No target exceeds ``max_copies`` times its source; the excess goes to the others by
    weight. Filling all sources at one level per unit of weight reaches their caps in the order of
    cap over weight, so running sums in that order tell which sources end at their cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double").alias("weight"),
                            (F.col("source_size") * max_copies).cast("double").alias("cap"))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    levels = weighted.withColumn("level", level).withColumn("capped", F.col("level") * F.col("weight") >= F.col("cap"))
    final = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.select("source", "source_size",
                         F.when(F.col("capped"), F.col("cap")).otherwise(final * F.col("weight")).alias("target"))


def source_thresholds(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """How often each source is taken: source, source_size, target, copies, threshold.

    ``sized`` has source, size and position per document. A document is taken ``copies`` times, and
    once more if its position is below ``threshold``.
    """
    shift = POSITION_BITS - BUCKET_BITS
    bucket = lambda bits: F.shiftright("position", bits)
    level = stored(sized.groupBy("source", bucket(shift).alias("bucket")).agg(
        F.sum("size").alias("tokens"), F.min("position").alias("first"), F.max("position").alias("last")), "mix-histogram")
    targets = source_targets(level.groupBy("source").agg(F.sum("tokens").alias("source_size")), weights, max_copies)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(targets.withColumn("copies", copies.cast("long")).withColumn(
        "rest", F.col("target") - F.col("copies") * F.col("source_size")), "mix-targets")
    open_sources = plan.select("source", "rest")
    found = []
    while True:
        running = Window.partitionBy("source").orderBy("bucket")
        through = (level.alias("l").join(open_sources.alias("o"), F.col("l.source").eqNullSafe(F.col("o.source")))
                   .select("l.*", "rest").withColumn("upto", F.sum("tokens").over(running)))
        # The budget of a source ends in its first bucket whose running sum exceeds the rest.
        edge = stored(through.filter(F.col("upto") > F.col("rest")).groupBy("source").agg(
            F.min(F.struct("bucket", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("rest"),
                           "tokens", "first", "last")).alias("e")).select("source", "e.*"), "mix-edge")
        single = F.col("first") == F.col("last")
        # One position cannot be split: it is taken if that comes closer to the target.
        found.append(edge.filter(single).select("source", F.when(
            2 * F.col("rest") >= F.col("tokens"), F.col("first") + 1).otherwise(F.col("first")).alias("threshold")))
        wider = edge.filter(~single)
        if wider.isEmpty():
            break
        inside, shift = shift, max(0, shift - BUCKET_BITS)
        rows = sized.alias("d").join(
            wider.alias("w"), F.col("d.source").eqNullSafe(F.col("w.source")) & (F.shiftright("d.position", inside) == F.col("w.bucket")))
        level = stored(rows.select("d.*").groupBy("source", bucket(shift).alias("bucket")).agg(
            F.sum("size").alias("tokens"), F.min("position").alias("first"), F.max("position").alias("last")), "mix-histogram")
        open_sources = wider.select("source", "rest")
    thresholds = found[0]
    for part in found[1:]:
        thresholds = thresholds.unionByName(part)
    return stored(plan.alias("p").join(thresholds.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")), "left").select(
        "p.source", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold")), "mix-plan")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, size and position of every document, written once for all passes."""
    row = packed(docs)
    return stored(row.select(F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"),
                             size_in_words(F.col("row.text")).alias("size"),
                             position(F.col("row.doc_id"), F.col("row.text")).alias("position")), "mix-sizes")


def times_taken(at: str = "position") -> Column:
    return F.col("copies") + (F.col(at) < F.col("threshold")).cast("long")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """The share each document has in the mix: doc_id, source, size, source_size, target, taken.

    ``taken`` counts the document's words times its copies. A NULL text has size 0 and a NULL source is a
    source of its own. Rows repeated whole are taken alike. An empty table gives no rows.
    """
    sized = measured(docs)
    plan = source_thresholds(sized, weights, max_copies)
    return sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "d.source", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: repeated for each copy, absent at none."""
    plan = source_thresholds(measured(docs), weights, max_copies)
    rows = packed(docs).withColumn("position", position(F.col("row.doc_id"), F.col("row.text")))
    taken = rows.join(plan, F.col("row.source").eqNullSafe(F.col("source"))).withColumn("times", times_taken())
    return taken.filter("times > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("row.*")
