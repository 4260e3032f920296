"""Repair of a state snapshot: what a database with its keys and references would accept, and the rest.

A row cannot stay if a different row has its key, or if it refers to a row that does not stay. Removing a row
thus removes what depends on it, down to the archive. Runs that only refer to each other keep each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.operators.chains import leading_to_a_hit
from syncledger.operators.validate import possible_repeats, row_key
from syncledger.schema import KEYS, REFERENCES, STATE_TABLES
from syncledger.session import cut, few_or_all
from syncledger.sources.state import State

# Tables in an order in which every table follows those that it refers to.
PARENTS_FIRST = ("changesets", "sync_runs", "sync_files", "sync_entities", "entity_history")


def _with_reference(rows: DataFrame, column: str, parents: DataFrame, key: str) -> DataFrame:
    """``rows`` with the orphan reason added where ``column`` names none of ``parents``.

    A reference is looked up once however many rows share it, so a file with many entities is no hot key, and few
    missing ones reach the rows without a shuffle.
    """
    named = rows.filter(F.col(column).isNotNull()).select(column).distinct()
    missing = few_or_all(named.join(parents.select(F.col(key).alias(column)), column, "left_anti").withColumn("missing", F.lit(True)))
    reason = F.when(F.col("missing"), F.array(F.lit(f"orphan:{column}"))).otherwise(F.array().cast("array<string>"))
    return rows.join(missing, column, "left").withColumn("reasons", F.concat("reasons", reason)).drop("missing")


def _staying_runs(runs: DataFrame) -> DataFrame:
    """Ids of runs with a key of their own whose chain of base runs ends in one that stays, or in itself."""
    own = runs.filter(F.size("reasons") == 0).select("id", F.col("base_sync_id").alias("next"))
    known = own.select(F.col("id").alias("next"), F.lit(True).alias("known"))
    nodes = own.join(known, "next", "left").select("id", "next", (F.col("next").isNotNull() & F.col("known").isNull()).alias("hit"))
    return cut(own.select("id").join(leading_to_a_hit(nodes), "id", "left_anti"))


def judge_rows(state: State) -> dict[str, DataFrame]:
    """The distinct rows of every table with ``reasons``, empty for rows that stay."""
    judged: dict[str, DataFrame] = {}
    staying: dict[str, DataFrame] = {}
    none = F.array().cast("array<string>")
    for name in PARENTS_FIRST:
        keys = KEYS[name]
        again, alone = possible_repeats(state.table(name), row_key(name))
        again = cut(again.distinct().withColumn("own_key", row_key(name)))
        repeated = again.groupBy("own_key").agg(F.when(F.count("*") > 1, F.array(F.lit("duplicate_key"))).otherwise(none).alias("reasons"))
        rows = alone.withColumn("reasons", none).unionByName(cut(again.join(repeated, "own_key").drop("own_key")))
        if name == "sync_runs":
            staying[name] = _staying_runs(rows)
        for child, column, parent, key in REFERENCES:
            if child == name:
                rows = _with_reference(rows, column, staying[parent], key)
        judged[name] = rows
        if name in ("changesets", "sync_files"):
            staying[name] = cut(rows.filter(F.size("reasons") == 0).select(*keys))
    return judged


def quarantine_report(judged: dict[str, DataFrame]) -> DataFrame:
    """Per table and key with quarantined rows: the distinct reasons and how many rows."""
    parts = [judged[name].filter(F.size("reasons") > 0).groupBy(row_key(name).alias("key_value")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"), F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "key_value", "reasons", "rows") for name in STATE_TABLES]
    return reduce(DataFrame.unionByName, parts)
