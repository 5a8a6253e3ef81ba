"""Readers for the input tables: Parquet (the default), CSV and streams.

A data directory holds one ``<name>.parquet`` per table.  Readers apply the
declared schema, so column types never depend on inference, and projections
and filters written downstream reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segscope.sources.csv_records import csv_records
from segscope.sources.schemas import schema_of

# How CSV exports spell a null: the raw text columns may hold the word NULL itself.
NULL_MARK = "\\N"
# Spark's reader needs a null marker of its own; this one occurs in no text.
UNUSED_MARK = "\0null\0"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data directory."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str, null_mark: str = NULL_MARK) -> DataFrame:
    """Read a CSV export of table ``name`` with its declared schema.

    ``path`` is a file or a folder of files, each with a header line.  Values equal to
    ``null_mark`` are null (``\\N``; many databases export ``NULL``), quoted or not.  Empty
    texts stay empty, quoted or not; an empty number or time is null.  Spaces around texts are kept,
    quoted texts may hold line breaks, and quotes in them are doubled.  A row with too
    few or too many values, or one that is no number where one belongs, fails the job.
    """
    fields = schema_of(name).fields
    options = {"nullValue": UNUSED_MARK, "escape": '"', "mode": "FAILFAST", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    texts = F.from_csv("record", F.lit(", ".join(f"`{field.name}` string" for field in fields)), options)

    def value(field: T.StructField) -> Column:
        text = F.coalesce(F.col(f"values.{field.name}"), F.lit(""))
        known = F.nullif(text, F.lit(null_mark))
        return known if field.dataType == T.StringType() else F.nullif(known, F.lit("")).cast(field.dataType)

    return csv_records(spark, path).select(texts.alias("values")).select(*[value(field).alias(field.name) for field in fields])


def write_csv_table(df: DataFrame, path: str, null_mark: str = NULL_MARK) -> None:
    """Write a table as CSV in the layout ``read_csv_table`` reads back."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", null_mark)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSS")
        .csv(path)
    )


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open Parquet files of table ``name`` as a stream with its declared schema.

    ``path`` is a directory that new files land in, or a glob.  A single
    stored file is streamed through a glob on its own name.
    """
    if path.endswith(".parquet") and not os.path.isdir(path):
        path = path + "*"
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
