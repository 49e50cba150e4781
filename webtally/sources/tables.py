"""Reading the landed tables.

Each input is one Parquet table under a base folder, ``<base>/<name>.parquet``.
Readers select only the columns a job needs so that Parquet pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.session import file_system


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of one table.

    A file stream over a folder picks up files as they are renamed into it.
    ``base_dir/name.parquet`` may be a single file or a folder of part files;
    a single file is read through its folder with a name filter.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, hpath = file_system(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
