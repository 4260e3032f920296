"""Applying many requests at once with the result of applying them one by one in ``seq`` order.

A request *claims* keys it would create (a run id, a file id, "the one full run of a layer")
and may *need* keys to exist (a base run). It is accepted when its static checks pass, none of
its claims is in the table or was taken by an earlier accepted request, and each need is in the
table or was created by an earlier accepted request. A request depends only on earlier ones, so
the system has exactly one solution, and the fixpoint iteration below reaches it: after round
``k`` every request whose chain of earlier colliding requests is shorter than ``k`` is final.
The first guess already lets the first claimer of each key win, so typical logs converge in one
or two rounds; each round aggregates the claim rows only, never the state tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.session import cut


def resolve_claims(requests: DataFrame, claims: DataFrame, taken: DataFrame, kinds,
                   needs: DataFrame | None = None) -> DataFrame:
    """Decide which requests are accepted when applied in ``seq`` order.

    ``requests``: ``request_id, seq, static_ok``.
    ``claims``: ``request_id, seq, claim, key`` -- keys the request would create, by kind. A claim
    whose optional column ``takes`` is false needs its key to be free but leaves it free.
    ``taken``: ``claim, key`` -- keys that already exist.
    ``kinds``: the claim kinds used.
    ``needs``: ``request_id, seq, claim, key`` -- keys that must exist when the request applies.

    Returns ``requests`` with ``accepted``, ``conflict_<kind>`` per claim kind (the key exists or
    an earlier accepted request took it) and ``missing`` (a needed key does not exist yet).
    """
    kinds = list(kinds)
    have = taken.select("claim", "key", F.lit(True).alias("in_table")).distinct()
    if "takes" not in claims.columns:
        claims = claims.withColumn("takes", F.lit(True))
    c = cut(claims.join(have, ["claim", "key"], "left").withColumn("in_table", F.coalesce("in_table", F.lit(False))))
    if needs is None:
        needs = claims.drop("takes").limit(0)
    n = cut(needs.join(have, ["claim", "key"], "left").withColumn("in_table", F.coalesce("in_table", F.lit(False))))
    base = requests.select("request_id", "seq", "static_ok")

    # First guess: needs met by the table alone, and the earliest such claimer of each key wins.
    table_hit = c.groupBy("request_id").agg(F.max("in_table").alias("table_hit"))
    unmet = n.filter(~F.col("in_table")).select("request_id").distinct().withColumn("unmet", F.lit(True))
    g = (base.join(table_hit, "request_id", "left").join(unmet, "request_id", "left")
         .withColumn("ok", F.col("static_ok") & ~F.coalesce("table_hit", F.lit(False)) & F.col("unmet").isNull()))
    first = (c.filter("takes").join(g.filter("ok").select("request_id"), "request_id", "left_semi")
             .groupBy("claim", "key").agg(F.min("seq").alias("first_seq")))
    lost = (c.join(first, ["claim", "key"]).filter(F.col("first_seq") < F.col("seq"))
            .select("request_id").distinct().withColumn("lost", F.lit(True)))
    acc = cut(g.join(lost, "request_id", "left").select(
        "request_id", "seq", (F.col("ok") & F.col("lost").isNull()).alias("accepted")))

    while True:
        nxt = cut(_round(base, c, n, acc))
        changed = (nxt.join(acc.withColumnRenamed("accepted", "prev"), ["request_id", "seq"])
                   .filter(F.col("accepted") != F.col("prev")).limit(1).count())
        acc = nxt
        if changed == 0:
            break

    conflicts = _claim_conflicts(c, acc)
    flags = conflicts.groupBy("request_id").agg(
        *[F.max(F.when(F.col("claim") == k, F.col("conflict"))).alias(f"conflict_{k}") for k in kinds])
    missing = _missing_needs(n, c, acc)
    out = base.join(acc.select("request_id", "accepted"), "request_id").join(flags, "request_id", "left") \
        .join(missing, "request_id", "left")
    return out.withColumns({
        **{f"conflict_{k}": F.coalesce(F.col(f"conflict_{k}"), F.lit(False)) for k in kinds},
        "missing": F.coalesce("missing", F.lit(False)),
    })


def _winners(c: DataFrame, acc: DataFrame) -> DataFrame:
    return (c.filter("takes").join(acc.filter("accepted").select("request_id"), "request_id", "left_semi")
            .groupBy("claim", "key").agg(F.min("seq").alias("win_seq")))


def _claim_conflicts(c: DataFrame, acc: DataFrame) -> DataFrame:
    """Per claim row: the key is in the table or was taken by an earlier accepted request."""
    return (c.join(_winners(c, acc), ["claim", "key"], "left")
            .withColumn("conflict", F.col("in_table") | F.coalesce(F.col("win_seq") < F.col("seq"), F.lit(False))))


def _missing_needs(n: DataFrame, c: DataFrame, acc: DataFrame) -> DataFrame:
    """Per request: some needed key neither exists nor was created by an earlier accepted request."""
    return (n.join(_winners(c, acc), ["claim", "key"], "left")
            .withColumn("m", ~F.col("in_table") & ~F.coalesce(F.col("win_seq") < F.col("seq"), F.lit(False)))
            .groupBy("request_id").agg(F.max("m").alias("missing")))


def _round(base: DataFrame, c: DataFrame, n: DataFrame, acc: DataFrame) -> DataFrame:
    bad = _claim_conflicts(c, acc).groupBy("request_id").agg(F.max("conflict").alias("bad"))
    miss = _missing_needs(n, c, acc)
    return (base.join(bad, "request_id", "left").join(miss, "request_id", "left")
            .select("request_id", "seq",
                    (F.col("static_ok") & ~F.coalesce("bad", F.lit(False))
                     & ~F.coalesce("missing", F.lit(False))).alias("accepted")))
