"""Sensor drop folder: JSON files of readings that arrive one after another.

The stream source takes files in arrival (modification time) order. One file
per micro-batch makes every file its own batch, which is what gives each
file its own watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

READING_SCHEMA = StructType([
    StructField("sensor_id", StringType()),
    StructField("temperature", DoubleType()),
    StructField("timestamp", StringType()),
    StructField("file_no", IntegerType()),
])


def read_sensor_stream(spark: SparkSession, directory: str, schema: StructType = READING_SCHEMA,
                       files_per_batch: int = 1) -> DataFrame:
    """Stream the JSON readings dropped into ``directory``, ``files_per_batch`` files per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .json(directory)
    )


def read_sensor_files(spark: SparkSession, directory: str, schema: StructType = READING_SCHEMA) -> DataFrame:
    """Read every file of the drop folder at once, as a batch."""
    return spark.read.schema(schema).json(directory)
