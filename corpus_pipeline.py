"""From raw documents to sampled token pieces: language, quality, near-duplicates, mix, encoding.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before it kept. All but
the last return the columns of ``documents``. ``run`` writes every stage's result as Parquet
and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.language import UNKNOWN, identify_languages, learn_languages
from bazaar.llm.near_duplicates import near_duplicate_groups
from bazaar.llm.mixing import sample_to_targets
from bazaar.llm.quality import apply_quality_rules
from bazaar.llm.queries import table, tokenizer_file, with_mix_columns
from bazaar.llm.segmentation import encode_sampled
from bazaar.workspace import cut_lineage

#: A text none of whose languages makes up this part is rejected as mixed.
LEAST_SHARE = 0.3


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """Rename the columns that a stage does not use, so that none it adds can take their place; and select all as they were."""
    names = {name: name if name in used else f"_kept_{at}" for at, name in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(now).alias(name) for name, now in names.items()]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and label the others with theirs."""
    docs, columns = set_aside(docs, "text", "lang")
    found = identify_languages(docs, learn_languages(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    return found.withColumn("lang", F.col("lang_pred")).select(columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Write ``docs`` with a number ``_row`` of each row's own, as ids may be missing or repeated."""
    return cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the certified quality rules reject, each row by its own text."""
    rows = with_row_key(docs)
    labels = table(spark, data_dir, "labels").join(rows.select("doc_id", "_row"), "doc_id").select("_row", "quality")
    kept = apply_quality_rules(rows, labels, key="_row").where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the first by id, one without an id only if none has any."""
    rows = with_row_key(docs)
    keyed = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("key"), "text")
    first = near_duplicate_groups(keyed, key="key", shingle_words=3, most_bits=2).where("key._row = component_id._row").select("key._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics get their target weights."""
    docs, columns = set_aside(docs, "doc_id", "source", "lang", "text")
    return sample_to_targets(with_mix_columns(docs), ["source", "lang", "topic"]).where("drawn").select(columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as sampled pieces."""
    return encode_sampled(docs.select("doc_id", "source", "lang", "text"), tokenizer_file("piece_bpe_32k.model")).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", draw_mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name)
    return docs
