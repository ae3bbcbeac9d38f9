"""Text jobs over the ``text_lines`` corpus and the ``count_records`` files.

Each SQL constant is the same result stated in DuckDB SQL over views of the
tables under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import text as ops
from ..sources.counts import parse_records
from ..sources.tables import COUNT_RECORDS, TEXT_LINES, read_table
from ..sources.text import read_text_by_source, write_text_by_source
from ..workspace import fresh_dir
from ._io import counts_output, csv_output


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus lines."""
    return read_table(spark, data_dir, TEXT_LINES)


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid (shard, word, count) records of the earlier word-count files."""
    return parse_records(read_table(spark, data_dir, COUNT_RECORDS), "value")


def corpus_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as plain text files per source and read back line by line."""
    path = fresh_dir(spark, "corpus-text")
    write_text_by_source(corpus(spark, data_dir), path, mode="overwrite")
    return read_text_by_source(spark, path)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its position; stop words kept."""
    return ops.line_tokens(corpus(spark, data_dir))


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-stop token occurrence with its original position."""
    return ops.content_tokens(corpus(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-stop word."""
    return ops.word_counts(corpus(spark, data_dir))


def word_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-stop word per source file."""
    return ops.word_counts_by(corpus(spark, data_dir), "source")


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-stop token occurrences per token length."""
    return ops.token_length_distribution(corpus(spark, data_dir))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and distinct non-stop words."""
    return ops.corpus_stats(word_counts(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent non-stop words, ties by word."""
    return ops.top_words(word_counts(spark, data_dir), 20)


def approx_unique_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct non-stop words."""
    return ops.unique_word_estimate(corpus(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 20 most frequent non-stop words with estimated counts."""
    return ops.approx_top_words(corpus(spark, data_dir), 20)


def text_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as ``word<TAB>count`` files and parsed back."""
    return counts_output(word_counts(spark, data_dir), "word_counts")


def parse_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of the count files, repeats kept."""
    return count_records(spark, data_dir)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total count per key over all count files."""
    return ops.merge_counts(count_records(spark, data_dir))


def text_length_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per key length of the count files, written as ``length<TAB>count`` files."""
    histogram = ops.length_distribution(count_records(spark, data_dir))
    back = counts_output(histogram.withColumn("length", F.col("length").cast("string")),
                         "length_histogram", key="length")
    return back.select(F.col("length").cast("int").alias("length"), "count")


def text_word_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 keys of the count files with totals, delivered as one small CSV file."""
    report = ops.word_report(count_records(spark, data_dir), 20)
    return csv_output(report, "word_report", single_file=True)


def count_records_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged counts written as key/count files and read back."""
    return counts_output(merge_counts(spark, data_dir), "merged_counts")


def word_counts_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier count files plus new corpus counts, merged and written for the next run."""
    earlier = count_records(spark, data_dir).select("word", "count")
    new = word_counts(spark, data_dir)
    merged = ops.merge_counts(earlier.unionByName(new))
    return counts_output(merged, "word_counts_merged")


def distinctive_words_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words that set each source file apart from the others."""
    return ops.distinctive_words(corpus(spark, data_dir))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 two-word phrases that stand out most from chance."""
    return ops.phrases(corpus(spark, data_dir))


# --- DuckDB statements of the same results --------------------------------------------
# Lower-casing: DuckDB folds 'İ' to plain 'i', Spark (Java) to 'i' + U+0307, which
# splits the token; the replace below gives DuckDB the same split.

_TOKENS = r"""
WITH toks AS (
  SELECT line_id, source, unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))),
                                                    '[a-z0-9]+')) AS word
  FROM text_lines
), words AS (SELECT * FROM toks WHERE word NOT IN ('the', 'a', 'an', 'is', 'are'))
"""

WORD_COUNTS_SQL = _TOKENS + "SELECT word, CAST(count(*) AS BIGINT) AS count FROM words GROUP BY word"

WORD_COUNTS_BY_SOURCE_SQL = _TOKENS + """
SELECT source, word, CAST(count(*) AS BIGINT) AS count FROM words GROUP BY source, word
"""

WORD_LENGTH_DISTRIBUTION_SQL = _TOKENS + """
SELECT CAST(length(word) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS count
FROM words GROUP BY 1
"""

CORPUS_STATS_SQL = _TOKENS + """
SELECT CAST(count(*) AS BIGINT) AS total_words, CAST(count(DISTINCT word) AS BIGINT) AS unique_words
FROM words
"""

TOP_WORDS_SQL = _TOKENS + """
, c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word,
       CAST(n AS BIGINT) AS count
FROM c ORDER BY n DESC, word LIMIT 20
"""

_RECORDS = r"""
WITH parts AS (
  SELECT shard, value, strpos(value, chr(9)) AS tab FROM count_records
), records AS (
  SELECT shard, substr(value, 1, tab - 1) AS word,
         TRY_CAST(trim(substr(value, tab + 1), ' ') AS BIGINT) AS count
  FROM parts
  WHERE tab > 0 AND regexp_full_match(substr(value, tab + 1), ' *[+-]?[0-9]+ *')
)
"""

PARSE_COUNT_RECORDS_SQL = _RECORDS + "SELECT shard, word, count FROM records WHERE count IS NOT NULL"

MERGE_COUNTS_SQL = _RECORDS + """
SELECT word, CAST(sum(count) AS BIGINT) AS count FROM records WHERE count IS NOT NULL GROUP BY word
"""

LENGTH_HISTOGRAM_SQL = _RECORDS + """
SELECT CAST(length(word) AS INTEGER) AS length, CAST(sum(count) AS BIGINT) AS count
FROM records WHERE count IS NOT NULL GROUP BY 1
"""

WORD_REPORT_SQL = _RECORDS + """
, m AS (SELECT word, sum(count) AS n FROM records WHERE count IS NOT NULL GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS count,
       CAST((SELECT coalesce(sum(n), 0) FROM m) AS BIGINT) AS total_words,
       CAST((SELECT count(*) FROM m) AS BIGINT) AS unique_words
FROM m ORDER BY n DESC, word LIMIT 20
"""

INCREMENTAL_MERGE_SQL = r"""
WITH parts AS (
  SELECT value, strpos(value, chr(9)) AS tab FROM count_records
), earlier AS (
  SELECT substr(value, 1, tab - 1) AS word, TRY_CAST(trim(substr(value, tab + 1), ' ') AS BIGINT) AS count
  FROM parts WHERE tab > 0 AND regexp_full_match(substr(value, tab + 1), ' *[+-]?[0-9]+ *')
), toks AS (
  SELECT unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9]+')) AS word
  FROM text_lines
), new AS (
  SELECT word, count(*) AS count FROM toks WHERE word NOT IN ('the', 'a', 'an', 'is', 'are') GROUP BY word
)
SELECT word, CAST(sum(count) AS BIGINT) AS count
FROM (SELECT * FROM earlier WHERE count IS NOT NULL UNION ALL SELECT * FROM new)
GROUP BY word
"""

DISTINCTIVE_WORDS_SQL = _TOKENS + """
, c AS (SELECT source, word, count(*) AS n FROM toks WHERE word NOT IN ('the', 'a', 'an', 'is', 'are') GROUP BY 1, 2),
d AS (SELECT word, count(*) AS d, (SELECT count(DISTINCT source) FROM text_lines) AS all_sources FROM c GROUP BY 1),
s AS (SELECT source, word, n, round(n * ln((all_sources + 1) / (d + 1)), 6) AS score FROM c JOIN d USING (word) WHERE d < all_sources),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS rank FROM s)
SELECT source, CAST(rank AS INTEGER), word, n, score FROM r WHERE rank <= 20
"""
