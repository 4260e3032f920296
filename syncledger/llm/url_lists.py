"""Judging web captures by the list entries that were in force when they were fetched.

A list changes over time: an entry blocks or allows a domain or a path below a host from its date
on, until the next entry for the same pattern. Entries thus become intervals, and each capture is joined
with the interval that holds its fetch time, for every pattern that could match its URL. The join runs on
pattern and month, so that a capture only meets entries of its own month and a busy host is spread over
the months of the crawl. Top-level domains that no entry lists are left out before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncledger.llm.columns import let, packed
from syncledger.session import stored

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)"
TOP_DOMAIN_SLOTS = 4096


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host, all parent domains, and its host with each leading part of the path.

    a.b.example/x/y gives a.b.example, b.example, example, a.b.example/x and a.b.example/x/y.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = let(labels, lambda x: F.transform(F.sequence(F.lit(1), F.size(x)), lambda i: F.array_join(F.slice(x, i, F.size(x)), ".")))
    steps = F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda s: s != "")
    paths = let(steps, lambda x: F.when(F.size(x) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(x), F.lit(1))), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(x, 1, i), "/"))))
        .otherwise(F.array().cast("array<string>")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """pattern, action, since, until: each entry is in force until the next for its pattern, the last for good.

    Of entries for one pattern at the same time, a block beats an allow and that a removal.
    Actions are block, allow and remove; removals only end what was in force.
    """
    # Hosts are the same in any case, paths are not.
    host = F.substring_index("pattern", "/", 1)
    pattern = F.rtrim(F.concat(F.lower(host), F.substr("pattern", F.length(host) + 1)), F.lit("/"))
    clean = entries.select(pattern.alias("pattern"), "action", F.col("listed_at").alias("since")).dropna()
    rank = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).otherwise(0)
    one = clean.groupBy("pattern", "since").agg(F.max_by("action", rank).alias("action"))
    following = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return one.withColumn("until", following).filter(F.col("action").isin("block", "allow"))


def without_unlisted_top_domains(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``asked`` without most of the top-level domains that no entry lists.

    Every capture asks for its top-level domain, so ``com`` alone would be a large part of the join. The listed
    ones are known by hash slots, of which there are never more than ``TOP_DOMAIN_SLOTS``; the join itself decides.
    """
    top = ~F.col("pattern").rlike("[./]")
    slot = F.pmod(F.xxhash64("pattern"), F.lit(TOP_DOMAIN_SLOTS))
    listed = [r.slot for r in known.filter(top).select(slot.alias("slot")).distinct().collect()]
    return asked.filter(~top | slot.isin(listed))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with its verdict: columns row, blocked, pattern, listed_at.

    ``captures`` has url and fetched_at, ``entries`` has pattern, action and listed_at. Of all entries in
    force at the fetch time the one with the longest pattern decides. A capture that no entry covers, or
    without URL or time, is not blocked. Repeated rows are judged alike; an empty table gives no rows.
    """
    rows = stored(packed(captures).withColumn("capture", F.monotonically_increasing_id()), "captures")
    month = lambda c: (F.year(c) * 12 + F.month(c)).cast("int")
    asked = rows.select("capture", F.col("row.fetched_at").alias("at"), F.explode(url_patterns(F.col("row.url"))).alias("pattern"))
    asked = asked.filter("at is not null").withColumn("month", month("at"))
    # An entry is only needed in months with captures: a stray fetch time far from the others adds one, not all between.
    crawled = sorted(r.month for r in rows.select(month("row.fetched_at").alias("month")).dropna().distinct().collect())
    in_force = lambda m: (m >= month("since")) & (F.col("until").isNull() | (m <= month("until")))
    known = stored(validity_intervals(entries), "list-entries")
    asked = without_unlisted_top_domains(asked, known)
    known = known.withColumn("month", F.explode(F.filter(F.array(*map(F.lit, crawled)).cast("array<int>"), in_force)))
    active = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    matches = asked.join(known, ["pattern", "month"]).filter(active)
    deciding = matches.groupBy("capture").agg(F.max(F.struct(F.length("pattern").alias("size"), "pattern", "action", "since")).alias("m"))
    return rows.join(deciding, "capture", "left").select(
        "row", F.coalesce(F.col("m.action") == "block", F.lit(False)).alias("blocked"), F.col("m.pattern").alias("pattern"), F.col("m.since").alias("listed_at"))
