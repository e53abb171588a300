"""Reading source tables from a folder of Parquet files.

A source table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a directory of parts).
Loaders that must keep "the last row in stored order" ask for ``with_position``: the position
is the file path followed by the row index inside the file, both taken from the Parquet scan
itself, so it is deterministic however the files are split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COL = "_src_file"
ROW_COL = "_src_row"
POSITION = (FILE_COL, ROW_COL)


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The source table ``name`` from ``folder``."""
    return spark.read.parquet(source_path(folder, name))


def with_position(df: DataFrame) -> DataFrame:
    """Adds the stored position (file path, row index in file) of each row of a Parquet scan."""
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                     F.col("_metadata.row_index").alias(ROW_COL))


def read_positioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return with_position(read_source(spark, folder, name))


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(*POSITION)


def row_numbers(df: DataFrame, name: str = "row_no") -> DataFrame:
    """1-based stored position of each row.

    Counts rows per file first (one small aggregate), then offsets each file's row index by the
    rows of the files before it, so no single task has to see all rows.
    """
    counts = df.groupBy(FILE_COL).agg(F.max(ROW_COL).alias("_n"))
    from pyspark.sql import Window
    offsets = counts.select(
        FILE_COL,
        (F.coalesce(F.sum(F.col("_n") + 1).over(
            Window.orderBy(FILE_COL).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         ).alias("_offset"))
    return (df.join(F.broadcast(offsets), FILE_COL)
            .withColumn(name, F.col("_offset") + F.col(ROW_COL) + 1).drop("_offset"))
