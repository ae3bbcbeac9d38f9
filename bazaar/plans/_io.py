"""Write-then-read helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.counts import read_counts, write_counts
from ..sources.csv import read_csv, write_csv
from ..workspace import fresh_dir


def csv_output(df: DataFrame, label: str, single_file: bool = False) -> DataFrame:
    """Write ``df`` as headed CSV to a new folder and read it back with the same schema."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    write_csv(df, path, mode="overwrite", single_file=single_file)
    return read_csv(spark, path, df.schema)


def parquet_output(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table to a new folder and read it back."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def counts_output(df: DataFrame, label: str, key: str = "word") -> DataFrame:
    """Write ``key<TAB>count`` files to a new folder and parse them back."""
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, label)
    write_counts(df, path, key=key, mode="overwrite")
    return read_counts(spark, path, key_name=key)
