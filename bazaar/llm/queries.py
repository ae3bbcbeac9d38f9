"""Ready queries over the corpus tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each takes ``(spark, data_dir)``, covers its whole table, and returns one row per document,
page or hit. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .exact_search import search_exactly
from .language import identify_languages, learn_languages
from .language_model import learn_language_model, score_texts
from .mixing import sample_to_targets
from .near_duplicates import near_duplicate_groups
from .quality import WHITE_SPACE, apply_quality_rules
from .segmentation import decode_pieces, encode_sampled
from .token_counts import count_tokens
from .token_store import read_tokens, write_tokens
from .urls import judge_pages
from .vectors import search_vectors

TOKEN_LIMIT = 4096
#: Ends each document in the token files.
END_ID = 2
#: Host, path and verdict; a rule fits its host with all subdomains and every path that starts with its own.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """Fold of a row by the checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % folds


def topic_of(text: Column) -> Column:
    """Rough topic of a text: tables, legal notices, contact details or prose."""
    return (
        F.when(text.contains(" | "), "tables")
        .when(text.rlike("(?i)licen[cs]e|copyright"), "legal")
        .when(text.rlike(r"\w@\w"), "contact")
        .otherwise("prose")
    )


def with_mix_columns(docs: DataFrame) -> DataFrame:
    """Add what documents are mixed by: ``topic`` and ``n_tokens``, the number of words."""
    words = F.size(F.array_remove(F.split("text", f"{WHITE_SPACE}+"), ""))
    return docs.withColumns({"topic": topic_of(F.col("text")), "n_tokens": F.when(F.col("text").isNull(), 0).otherwise(words)})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the certified quality rules keep it."""
    return apply_quality_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of each document, learned from two of three folds; ``held_out`` marks the third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold("doc_id", 3) == 1).alias("held_out"))
    model = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of each document, and whether it decodes to the same text."""
    path = tokenizer_file("piece_bpe_32k.model")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)  # stands in for the text, which decoding need not carry along
    encoded = encode_sampled(table(spark, data_dir, "documents").select("doc_id", "text", digest.alias("digest")), path).drop("text")
    same = F.sha2("decoded", 256) == F.col("digest")
    return decode_pieces(encoded, path).select("doc_id", F.size("pieces").alias("n_pieces"), same.alias("lossless"), "pieces")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the token limit."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability with which each document is drawn so that sources, languages and topics get their target weights."""
    docs = with_mix_columns(table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")).drop("text")
    return sample_to_targets(docs, ["source", "lang", "topic"])


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the token files."""
    files = write_tokens(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for each page, by rule or through the page's aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_pages(table(spark, data_dir, "pages"), rules)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, most_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model learned from six of seven folds; ``held_out`` marks the seventh."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    return score_texts(docs, learn_language_model(docs.where("not held_out")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return search_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others, exact, after rounding components down to 64ths."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.when(finite, F.transform("embedding", lambda x: F.floor(64 * x)))
    return search_exactly(vectors.withColumn("embedding", scaled), F.col("vec_id") % 20 == 0)
