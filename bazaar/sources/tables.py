"""The shop's stored tables, one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES = "invoice_lines"
ORDER_DOCS = "order_docs"
SENSOR_READINGS = "sensor_readings"
TEXT_LINES = "text_lines"
COUNT_RECORDS = "count_records"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
