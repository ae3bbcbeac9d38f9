"""Word statistics over a text corpus and over key/count records.

Tokenising is a JVM-side generator (``posexplode`` over a regex extraction), and
every statistic is an aggregation with map-side partial sums, so a frequent
word costs one partial row per task rather than one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import STOP_WORDS, TOKEN_PATTERN, is_content_word, tokens
from ..workspace import cut_lineage


def line_tokens(lines: DataFrame, text_col: str = "value", id_col: str = "line_id",
                pattern: str = TOKEN_PATTERN) -> DataFrame:
    """One row per token occurrence: (id, pos, word); stop words are kept."""
    return lines.select(id_col, F.posexplode(tokens(text_col, pattern)).alias("pos", "word"))


def content_tokens(lines: DataFrame, text_col: str = "value", id_col: str = "line_id",
                   stop_words=STOP_WORDS) -> DataFrame:
    """Tokens without stop words; ``pos`` still counts the stop words, so it may skip."""
    return line_tokens(lines, text_col, id_col).where(is_content_word("word", stop_words))


def words(lines: DataFrame, text_col: str = "value", keep=(), stop_words=STOP_WORDS) -> DataFrame:
    """A ``word`` column of every non-stop token occurrence, plus the ``keep`` columns."""
    return (
        lines.select(*keep, F.explode(tokens(text_col)).alias("word"))
        .where(is_content_word("word", stop_words))
    )


def word_counts(lines: DataFrame, text_col: str = "value", stop_words=STOP_WORDS) -> DataFrame:
    """Occurrences of each non-stop word."""
    return words(lines, text_col, stop_words=stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_by(lines: DataFrame, key: str, text_col: str = "value") -> DataFrame:
    """Occurrences of each non-stop word per value of ``key`` (for example a source file)."""
    return words(lines, text_col, keep=[key]).groupBy(key, "word").agg(F.count(F.lit(1)).alias("count"))


def merge_counts(counts: DataFrame, key: str = "word", count: str = "count") -> DataFrame:
    """Sum partial counts per key; merging a merged result again changes nothing. A total beyond 64 bits is NULL."""
    return counts.groupBy(key).agg(F.sum(F.col(count).cast("decimal(20,0)")).try_cast("bigint").alias("count"))


def length_distribution(counts: DataFrame, key: str = "word", count: str = "count") -> DataFrame:
    """Occurrences (not distinct keys) per key length in characters."""
    return (
        counts.groupBy(F.char_length(key).alias("length"))
        .agg(F.sum(F.col(count).cast("decimal(20,0)")).try_cast("bigint").alias("count"))
    )


def token_length_distribution(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences per token length of non-stop tokens, straight from the lines."""
    return (
        words(lines, text_col)
        .groupBy(F.char_length("word").alias("length"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def corpus_stats(counts: DataFrame, count: str = "count") -> DataFrame:
    """Total occurrences and distinct keys of a count table; 0 and 0 when empty."""
    return counts.agg(
        F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias("total_words"),
        F.count(F.lit(1)).alias("unique_words"),
    )


def top_words(counts: DataFrame, k: int = 20, key: str = "word", count: str = "count") -> DataFrame:
    """The ``k`` keys with the largest counts, ties by key; ranked 1..k.

    The limit is planned as a per-task top-k followed by one small merge.
    """
    ordered = counts.orderBy(F.col(count).desc(), F.col(key).asc()).limit(k)
    rank = Window.orderBy(F.col(count).desc(), F.col(key).asc())
    return ordered.select(F.row_number().over(rank).alias("rank"), key, count)


def word_report(counts: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` keys of merged counts, with corpus totals repeated on every row.

    The totals are scalar subqueries over the merged counts, so no join is needed.
    """
    merged = merge_counts(counts)
    totals = corpus_stats(merged).select(F.struct("total_words", "unique_words")).scalar()
    return top_words(merged, k).select(
        "rank", "word", "count",
        totals.getField("total_words").alias("total_words"),
        totals.getField("unique_words").alias("unique_words"))


def distinctive_words(lines: DataFrame, source: str = "source", text_col: str = "value", k: int = 20) -> DataFrame:
    """The ``k`` words that set each source apart: their count there, weighted by how few sources have them.

    The score is count x ln((N + 1) / (d + 1)) for a word in d of N sources. Words that every source has say nothing
    and are left out before counts and weights are joined, so the most common words cause no large groups.
    """
    counts = word_counts_by(lines, source, text_col)
    sources = lines.agg(F.count_distinct(source)).scalar()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_d"), F.lit(sources).alias("_n")).where(F.col("_d") < F.col("_n"))
    score = F.round(F.col("count") * F.ln((F.col("_n") + 1) / (F.col("_d") + 1)), 6)
    best = Window.partitionBy(source).orderBy(F.desc("score"), "word")
    ranked = counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select(source, "rank", "word", "count", "score")


def phrases(lines: DataFrame, text_col: str = "value", k: int = 100, stop_words=STOP_WORDS) -> DataFrame:
    """The ``k`` pairs of neighbouring words that stand together far more often than chance has it, by log-likelihood ratio.

    Neighbours have at least one space or tab between them, and neither is a stop word.
    """
    lowered = F.lower(text_col)
    # Each piece is a word with what stands between it and the one before.
    pieces = F.regexp_extract_all(lowered, F.lit("([^a-z0-9]*)([a-z0-9]+)"), 0)
    pairs = F.zip_with(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    apart = lines.select(F.explode(pairs).alias("pair")).where(F.col("pair.b").rlike("^[^a-z0-9]*[ \t]"))

    def word(piece: str):
        return F.regexp_extract(piece, "[a-z0-9]+$", 0)

    words_apart = apart.select(word("pair.a").alias("first_word"), word("pair.b").alias("second_word"))
    words_apart = words_apart.where(is_content_word("first_word", stop_words) & is_content_word("second_word", stop_words))
    counts = cut_lineage(words_apart.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")), "word-pairs")
    total = counts.agg(F.sum("count")).scalar()
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("_f"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("_s"))
    joined = counts.join(firsts, "first_word").join(seconds, "second_word").withColumn("_n", total)
    both, f, s, n = (F.col(name).cast("double") for name in ("count", "_f", "_s", "_n"))

    def part(observed, row, column):
        return F.when(observed > 0, observed * F.ln(observed * n / (row * column))).otherwise(0.0)

    score = 2 * (part(both, f, s) + part(f - both, f, n - s) + part(s - both, n - f, s) + part(n - f - s + both, n - f, n - s))
    found = joined.where(both * n > f * s).withColumn("score", F.round(score, 4))
    order = [F.desc("score"), "first_word", "second_word"]
    top = found.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "first_word", "second_word", "count", "score")


def unique_word_estimate(lines: DataFrame, text_col: str = "value", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-stop words (HyperLogLog++); 0 for no tokens."""
    return words(lines, text_col).agg(
        F.approx_count_distinct("word", rsd).alias("unique_words_estimate"))


def sketched_top_words(found: DataFrame, k: int = 20, max_tracked: int = 65_536) -> DataFrame:
    """``word`` and ``count_estimate`` of the words that stand out, at most ``k``.

    Each task keeps a frequent-items sketch of at most ``max_tracked`` words, so the
    shuffle carries one small sketch per task whatever the input size.
    """
    top = found.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("count_estimate"))


def counted_candidates(found: DataFrame, known: list[str], k: int, candidates: int) -> DataFrame:
    """The ``k`` most frequent of at most ``candidates`` words that aren't ``known``, with their exact counts.

    The candidates are the words with the smallest hash of each remainder, whatever their counts.
    """
    others = found.where(~F.col("word").isin(known)).withColumn("_hash", F.xxhash64("word"))
    picked = others.groupBy(F.pmod("_hash", F.lit(candidates))).agg(F.min("_hash").alias("_hash")).select("_hash")
    counts = others.join(F.broadcast(picked), "_hash", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("count_estimate"))
    return counts.orderBy(F.desc("count_estimate"), "word").limit(k)


def approx_top_words(lines: DataFrame, k: int = 20, max_tracked: int = 65_536, text_col: str = "value") -> DataFrame:
    """Approximate ``k`` most frequent non-stop words with approximate counts.

    A sketch lists the words that stand out. If there are fewer than ``k``, all others are
    about as rare as each other, and the places left go to some of them.
    """
    found = words(lines, text_col)
    top = sketched_top_words(found, k, max_tracked).collect()
    if len(top) < k:
        top += counted_candidates(found, [row["word"] for row in top], k - len(top), max_tracked).collect()
    listed = lines.sparkSession.createDataFrame(top, "word string, count_estimate long")
    rank = Window.orderBy(F.col("count_estimate").desc(), F.col("word"))
    return listed.select(F.row_number().over(rank).alias("rank"), "word", "count_estimate")
