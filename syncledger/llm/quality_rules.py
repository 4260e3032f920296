"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Each rule compares one signal of a text, a share between 0 and 1, with a cutoff. Cutoffs are not
set by hand: labelled documents are held out, and for every stratum and rule only those cutoffs
are eligible whose false rejections among the good held-out documents are few enough that an
exact binomial test excludes a true rate above the allowed risk. Cutoffs are tested from loose to
strict up to the first that fails, so only strata and rules share the error probability
(Bonferroni) and all guarantees hold together. Of the eligible cutoffs the one that removes the
most bad documents for the good ones it costs is taken, the loosest on ties. A stratum with too
few labels to prove anything gets the cutoffs proven on all strata pooled, whose guarantee is on
the good documents of all strata together. If these are too few as well, it keeps its documents.

Everything runs as DataFrame expressions: per document with array functions, then over counts per
stratum, rule and cutoff, whose number does not depend on the number of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncledger.llm.columns import WHITE_SPACE, let, packed, text_or_empty, without_white_space, words
from syncledger.session import stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
STEPS = 50  # candidate cutoffs between 0 and 1
RULES = ("symbol_share", "repeated_line_share", "repeated_word_share")


def _repeat_words(hashes: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice."""
    windows = F.when(F.size(hashes) >= 3, F.zip_with(
        F.zip_with(F.slice(hashes, 1, F.size(hashes) - 2), F.slice(hashes, 2, F.size(hashes) - 2),
                   lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        F.slice(hashes, 3, F.size(hashes) - 2),
        lambda ab, c: F.xxhash64(ab["a"], ab["b"], c))).otherwise(F.array().cast("array<bigint>"))

    def covered(ordered: Column) -> Column:
        # Equal windows are neighbours once sorted; a window repeats if a neighbour equals it.
        same = lambda j, k: F.coalesce(F.get(ordered, j)["h"] == F.get(ordered, k)["h"], F.lit(False))
        starts = F.transform(
            F.filter(F.transform(ordered, lambda w, j: F.when(same(j, j - 1) | same(j, j + 1), w["at"])),
                     lambda at: at.isNotNull()), lambda at: at)
        return let(starts, lambda s: F.size(F.array_distinct(F.concat(
            s, F.transform(s, lambda at: at + 1), F.transform(s, lambda at: at + 2)))))

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
        let(F.sort_array(F.transform(w, lambda h, at: F.struct(h.alias("h"), at.alias("at")))), covered)))


def text_measures(text: Column) -> Column:
    """A struct of the word, symbol, line and repetition counts of one text (NULL counts as empty).

    Windows are compared by 64-bit hashes of their words.
    """
    text = text_or_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    word_counts = let(F.transform(words(text), lambda w: F.xxhash64(w)),
                      lambda h: F.struct(F.size(h).alias("n"), _repeat_words(h).alias("repeated")))
    return let(F.struct(line_counts.alias("lines"), word_counts.alias("words")), lambda c: F.struct(
        c["words"]["n"].cast("long").alias("n_words"),
        F.length(without_white_space(text)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        c["lines"]["n"].cast("long").alias("n_lines"),
        (c["lines"]["n"] - c["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
        c["words"]["repeated"].cast("long").alias("n_repeat_words")))


def base_failed(m: Column) -> Column:
    """Too short to judge, or more than half of its words repeat."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def signals(m: Column) -> Column:
    share = lambda part, whole: F.coalesce(F.try_divide(m[part].cast("double"), m[whole]), F.lit(0.0))
    return F.struct(share("n_symbols", "word_chars").alias("symbol_share"),
                    share("n_dup_lines", "n_lines").alias("repeated_line_share"),
                    share("n_repeat_words", "n_words").alias("repeated_word_share"))


def _log_gamma(z: Column) -> Column:
    """ln Gamma(z) for z >= 1 by Stirling's series, shifted by 8 to where it is exact to 1e-12."""
    product = F.lit(1.0)
    for i in range(8):
        product = product * (z + i)
    x = z + 8
    series = 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5)))
    return (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + series - F.log(product)


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) and k below the mean; 1 for k at or above it.

    The terms are summed from k downwards, where they shrink, over as many standard deviations
    as can still add to a double.
    """
    k, n = k.cast("double"), n.cast("double")
    largest = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    steps = F.least(k, F.ceil(40 * F.sqrt(n * p)) + 40).cast("int")
    start = F.struct(F.lit(1.0).cast("double").alias("term"), F.lit(1.0).cast("double").alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * (k - i + 1) / (n - k + i) * ((1 - p) / p)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    total = F.when(steps >= 1, F.aggregate(F.sequence(F.lit(1), F.greatest(steps, F.lit(1))), start, add)["sum"]).otherwise(1.0)
    return F.when(k >= n * p, 1.0).otherwise(F.least(F.lit(1.0), largest * total))


def certified_cutoffs(labelled: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """The chosen cutoff per stratum and rule: columns stratum, rule, cutoff, n_good, false_rejections.

    ``labelled`` has stratum, good (boolean) and one column per rule. A rule rejects signals above
    its cutoff. ``risk`` is the largest share of good documents that all rules of a stratum may
    reject together, ``error`` the probability that any guarantee fails. Rows with a NULL label are
    left out.
    """
    each_risk = risk / len(RULES)
    by_rule = labelled.filter("good is not null").select(
        "stratum", "good",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("signal")) for r in RULES])).alias("s"))
    # A signal in bin b is above the cutoffs 0, 1/STEPS, .. (b - 1)/STEPS.
    counts = by_rule.groupBy("stratum", F.col("s.rule").alias("rule"), F.ceil(F.col("s.signal") * STEPS).alias("bin")).agg(
        F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad"))
    groups = counts.groupBy("stratum", "rule").agg(F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"))
    candidates = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))).alias("bin"))
    above = Window.partitionBy("stratum", "rule").orderBy(F.desc("bin"), "candidate")
    ranked = (counts.select("stratum", "rule", "bin", "good", "bad", F.lit(False).alias("candidate"),
                            F.lit(0).cast("long").alias("n_good"), F.lit(0).cast("long").alias("n_bad"))
              .unionByName(candidates.select("stratum", "rule", F.col("bin").cast("long"), F.lit(0).cast("long").alias("good"),
                                             F.lit(0).cast("long").alias("bad"), F.lit(True).alias("candidate"), "n_good", "n_bad"))
              # Rows of the candidate's own bin are not above it, so a candidate sorts first there.
              .withColumn("candidate", ~F.col("candidate"))
              .withColumns({"lost": F.sum("good").over(above), "caught": F.sum("bad").over(above)})
              .filter(~F.col("candidate")))
    # A stricter cutoff never loses fewer, so those that pass are the ones before the first failure.
    tests = F.count("*").over(Window.partitionBy()) / STEPS
    eligible = ranked.withColumn("tests", tests).filter(
        binomial_cdf(F.col("lost"), F.col("n_good"), each_risk) <= error / F.col("tests"))
    gain = F.col("caught") / F.greatest("n_bad", F.lit(1)) - F.col("lost") / F.greatest("n_good", F.lit(1))
    best = eligible.groupBy("stratum", "rule").agg(
        F.max(F.struct(gain.alias("gain"), "bin", "lost", "n_good")).alias("best"))
    return best.select("stratum", "rule", (F.col("best.bin") / STEPS).alias("cutoff"), F.col("best.n_good").alias("n_good"),
                       F.col("best.lost").alias("false_rejections"))


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05, stratum: str = "lang") -> DataFrame:
    """Every row of ``docs`` with its measures and verdict: columns row, measures, base_failed, kept.

    ``row`` holds the input row whole. ``labels`` gives ``quality`` (1 good, 0 bad) for some
    ``doc_id``. Texts that are NULL or empty have no words and fail the base rules. A NULL stratum
    is a stratum of its own. Repeated rows are judged alike; a repeated label counts once per
    repeat. An empty table gives no rows, and without labels only the base rules apply.
    """
    measured = stored(packed(docs).withColumn("measures", text_measures(F.col("row.text"))), "quality-measures")
    slim = measured.select(F.col("row.doc_id").alias("doc_id"), F.col(f"row.{stratum}").alias("stratum"),
                           base_failed(F.col("measures")).alias("failed"), signals(F.col("measures")).alias("s"))
    # The rules judge what passes the base rules, so only such documents are held out.
    held_out = stored(slim.filter("not failed").join(
        labels.filter("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id")
        .select("stratum", "good", "s.*"), "quality-held-out")
    # All strata pooled take as much of the error probability as each stratum.
    share = error / (held_out.select("stratum").distinct().count() + 1)
    cutoffs = stored(certified_cutoffs(held_out, risk, error - share), "quality-cutoffs")
    pooled = {c.rule: c.cutoff for c in certified_cutoffs(held_out.withColumn("stratum", F.lit("")), risk, share).collect()}
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("cut_stratum")).agg(
        F.lit(True).alias("proven"), *[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"max_{r}") for r in RULES])
    s = signals(F.col("measures"))
    rejected = F.lit(False)
    for r in RULES:
        cutoff = F.when(F.col("proven"), F.col(f"max_{r}")).otherwise(F.lit(pooled.get(r)).cast("double"))
        rejected = rejected | F.coalesce(F.ceil(s[r] * STEPS) > F.round(cutoff * STEPS), F.lit(False))
    failed = base_failed(F.col("measures"))
    return (measured.join(by_stratum, F.col(f"row.{stratum}").eqNullSafe(F.col("cut_stratum")), "left")
            .select("row", "measures", failed.alias("base_failed"), (~failed & ~rejected).alias("kept")))
