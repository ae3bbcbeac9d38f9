"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects texts in which some share is above a cutoff. A holdout of labelled
texts tells, per stratum, how many good texts a cutoff would reject. A cutoff may be
used only if an exact binomial test shows that it rejects at most ``risk`` of all good
texts. Tests run from the mildest cutoff to stricter ones and stop at the first that
fails, so a rule needs no correction for its many cutoffs; ``error`` is divided by the
number of rules and strata.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]"
WINDOW_WORDS = 5
#: Per mille; a rule rejects shares above its cutoff.
CUTOFFS = (10, 20, 30, 50, 75, 100, 150, 200, 300, 400, 500, 600, 700, 800, 900)
#: Numerator and denominator of each rule's share.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def bound(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of five words that occur twice or more in ``words``."""
    windows = F.when(
        F.size(words) > WINDOW_WORDS,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), lambda at: F.xxhash64(*[F.get(words, at + n) for n in range(WINDOW_WORDS)])
        ),
    )

    def positions(placed: Column) -> Column:
        twice = F.filter(
            placed,
            lambda x, at: (F.get(placed, at - 1)["hash"].eqNullSafe(x["hash"])) | (F.get(placed, at + 1)["hash"].eqNullSafe(x["hash"])),
        )
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda x, at: F.struct(x.alias("hash"), at.alias("at"))))
        start = F.struct(F.lit(0).alias("sum"), F.lit(-WINDOW_WORDS).alias("last"))
        grown = F.aggregate(
            bound(placed, positions),
            start,
            lambda so_far, at: F.struct((so_far["sum"] + F.least(F.lit(WINDOW_WORDS), at - so_far["last"])).alias("sum"), at.alias("last")),
            lambda so_far: so_far["sum"],
        )
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), grown).otherwise(0)

    return F.coalesce(bound(windows, covered), F.lit(0)).cast("long")


def count_letters(text: Column, letters: str) -> Column:
    """Number of characters of ``text`` that match a pattern."""
    return (F.length(text) - F.length(F.regexp_replace(text, letters, ""))).cast("long")


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and the measures of each whole text; a null text counts as empty.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines that hold a word and
    equal an earlier line, ``n_lines`` all lines that hold a word.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    prepared = docs.select(
        *keep,
        F.array_remove(F.split(whole, f"{WHITE_SPACE}+"), "").alias("_words"),
        lines.alias("_lines"),
        count_letters(whole, r"[#*$%&|<>]+").alias("n_symbols"),
        count_letters(whole, "[A-Z]+").alias("n_capitals"),
    )
    return prepared.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_capitals",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
    )


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1, by Stirling's series from x + 7 on."""
    y = x + 7
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5))
    return series - sum((F.log(x + n) for n in range(1, 7)), F.log(x))


def binomial_at_most(k: Column, n: Column, chance: float) -> Column:
    """Exact probability of at most ``k`` of ``n`` successes; 1 if ``k`` is not below the mean.

    Terms further than 40 standard deviations below ``k`` add nothing in double precision.
    """
    k, n = k.cast("double"), n.cast("double")
    top = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * math.log(chance) + (n - k) * math.log1p(-chance)
    steps = F.least(k, F.ceil(40 * F.sqrt(n * chance)) + 50).cast("long")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), steps),
        start,
        lambda so_far, at: F.struct(
            (so_far["term"] * (k - at) / (n - k + at + 1) * ((1 - chance) / chance)).alias("term"), (so_far["sum"] + so_far["term"]).alias("sum")
        ),
        lambda so_far: so_far["sum"],
    )
    return F.when(k < n * chance, F.exp(top) * total).otherwise(1.0)


def share(rule: str) -> Column:
    """A rule's share in per mille, 0 where there is nothing to divide by."""
    part, whole = RULES[rule]
    return F.coalesce(F.try_divide(1000.0 * F.col(part), F.col(whole)), F.lit(0.0))


def choose_cutoffs(labelled: DataFrame, stratum: str, good: str, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs allowed and useful on the holdout: one row per ``stratum`` with a map ``cutoffs`` from rule to cutoff.

    ``labelled`` has the measures, the stratum (null is one of its own) and the boolean ``good``.
    All rules together reject at most ``risk`` of a stratum's good texts; of the allowed cutoffs a rule
    takes the one that rejects most bad texts less good ones, the mildest of equals, or none if no gain is left.
    """
    passed = {rule: sum((share(rule) > cutoff).cast("int") for cutoff in CUTOFFS) for rule in RULES}
    levels = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), count.alias("level")) for rule, count in passed.items()])).alias("seen")
    counted = (
        labelled.where(F.col(good).isNotNull())
        .select(F.col(stratum).alias("stratum"), F.col(good).alias("good"), levels)
        .groupBy("stratum", "seen.rule", "seen.level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    filled = (
        counted.select("stratum").distinct()
        .select("stratum", F.explode(F.array(*map(F.lit, RULES))).alias("rule"))
        .select("stratum", "rule", F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS)))).alias("level"))
        .unionByName(counted, allowMissingColumns=True)
        .groupBy("stratum", "rule", "level")
        .agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    )
    rule = Window.partitionBy("stratum", "rule")
    above = rule.orderBy(F.desc("level"))
    tested = filled.select(
        "stratum", "rule", "level", F.sum("good").over(above).alias("good"), F.sum("bad").over(above).alias("bad"), F.sum("good").over(rule).alias("n")
    ).where("level > 0")
    strata = counted.select(F.count_distinct(F.struct("stratum")).alias("strata"))
    allowed = (
        tested.withColumn("chance", binomial_at_most(F.col("good"), F.col("n"), risk / len(RULES)))
        .withColumn("worst", F.max("chance").over(above))
        .join(strata, F.col("worst") * F.col("strata") <= error / len(RULES))
        .where("bad > good")
    )
    best = allowed.groupBy("stratum", "rule").agg(F.max_by("level", F.struct(F.col("bad") - F.col("good"), "level")).alias("level"))
    cutoff = F.element_at(F.array(*map(F.lit, CUTOFFS)), F.col("level"))
    return best.groupBy(F.col("stratum").alias(stratum)).agg(F.map_from_entries(F.collect_list(F.struct("rule", cutoff))).alias("cutoffs"))


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang", risk: float = 0.02, error: float = 0.05
) -> DataFrame:
    """One row per row of ``docs``: ``key``, measures of words, ``base_failed``, ``kept`` and the other measures.

    ``labels`` has ``key`` and ``quality`` (1 is good, null is passed over); rows that repeat a key count once.
    A text fails the base rule if it has fewer than 10 words or more than a fifth of them stand in repeated
    windows. The others are kept unless a certified cutoff rejects them; a stratum with too few labels has none.
    """
    rated = labels.groupBy(key).agg((F.min("quality") == 1).alias("_good"))
    measured = measure(docs.select(F.col(key), F.col(text), F.col(stratum).alias("_stratum")), text, (key, "_stratum"))
    measured = cut_lineage(measured, "measures")
    cutoffs = choose_cutoffs(measured.join(rated, key), "_stratum", "_good", risk, error).withColumnRenamed("_stratum", "_of")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejected = [F.coalesce(share(rule) > F.get(F.array(F.col("cutoffs")[rule]), F.lit(0)), F.lit(False)) for rule in RULES]
    joined = measured.join(cutoffs, F.col("_stratum").eqNullSafe(F.col("_of")), "left")
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    others = [name for name in MEASURES if name not in first]
    return joined.select(key, *first, failed.alias("base_failed"), (~F.greatest(failed, *rejected)).alias("kept"), *others)
