"""Access to the Parquet tables a job reads.

Tables live in one folder as ``<name>.parquet``.  Reads are lazy, so the
columns and filters a job uses are pruned and pushed into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(folder, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of files rather than a single file."""
    try:
        spark.read.format("binaryFile").load(f"{path}/*")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None,
                      schema: StructType | None = None) -> DataFrame:
    """Streaming read of one table: new files landing for it become new micro-batches.

    A table written by Spark is a folder of part files and is watched as
    such; a table kept as one file is watched through its folder with a
    file-name filter.  ``schema`` declares the columns to read; without it
    they are taken from the table's files.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
