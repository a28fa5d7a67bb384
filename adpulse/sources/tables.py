"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files). Tables are read with their fixed
schema, so a file whose types drifted fails instead of being coerced, and
so no schema inference runs over a large folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.operators.filters import file_day_rows
from adpulse.schemas import AD_LOG, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema.

    Tables the library has no schema for are read with the schema stored in
    their files.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_log_of_day(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """The log rows that arrived in the files of one day, from every host.

    Of a log that :func:`adpulse.sinks.tables.write_log_by_file_day` laid out,
    only that day's folder is read. In any other, ``file_day`` is missing and
    the file names decide alone.
    """
    schema = StructType([*AD_LOG.fields, StructField("file_day", StringType())])
    log = spark.read.schema(schema).parquet(table_path(data_dir, "ad_log"))
    in_folder = F.col("file_day").isNull() | (F.col("file_day") == F.lit(day))
    return file_day_rows(log, day).where(in_folder).select(AD_LOG.fieldNames())


def with_empty_date(rows: DataFrame) -> DataFrame:
    """Rows of a table partitioned by ``date`` with an empty date as it was:
    a partition folder has no name for it, so it reads back as NULL."""
    return rows.withColumn("date", F.coalesce("date", F.lit("")))
