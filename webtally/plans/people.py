"""People jobs over ``name, age`` text lines and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.operators import people as O
from webtally.session import new_work_dir
from webtally.sources.loaders import Loaded, json_key_types, load_people_json, load_people_text
from webtally.sources.sinks import write_parquet_new
from webtally.sources.tables import read_table

PEOPLE_TEXT_SCHEMA = "name age"

# The name query of the text job, run on the registered ``people`` table.
PEOPLE_NAMES_SQL = """
SELECT line_id, name, age, concat('Name: ', name) AS report_line
FROM people
"""


def people_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines to a two-string-column table, names queried with SQL."""
    loaded = load_people_text(read_table(spark, base_dir, "people_lines"), PEOPLE_TEXT_SCHEMA)
    loaded.table.createOrReplaceTempView("people")
    return spark.sql(PEOPLE_NAMES_SQL)


def people_text_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_people_text(read_table(spark, base_dir, "people_lines"),
                            PEOPLE_TEXT_SCHEMA).quarantine


def load_json_people(spark: SparkSession, base_dir: str) -> Loaded:
    return load_people_json(read_table(spark, base_dir, "people_json"))


def read_people_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_json_people(spark, base_dir).table


def people_json_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_json_people(spark, base_dir).quarantine


def describe_people_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each top-level key of the JSON lines with its implied type."""
    return O.number_schema_rows(json_key_types(read_table(spark, base_dir, "people_json")))


def people_over_age(spark: SparkSession, base_dir: str, limit: int = 21) -> DataFrame:
    return O.over_age(read_people_json(spark, base_dir), limit)


def count_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.count_by_age(read_people_json(spark, base_dir))


def people_json_to_parquet(spark: SparkSession, base_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """Write name and age as Parquet, refusing an existing output path."""
    target = out_path or new_work_dir(spark, "people_json_to_parquet")
    people = read_people_json(spark, base_dir).select("name", "age")
    write_parquet_new(people, target)
    return spark.read.parquet(target)


def people_json_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON job: people, named, over 21, unknown age and age groups.

    The table is registered as ``people`` and read back with SQL, as the job
    queries it; the schema report is ``describe_people_schema``.
    """
    read_people_json(spark, base_dir).createOrReplaceTempView("people")
    return O.people_summary(spark.sql("SELECT * FROM people"))


def people_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the names, as the JSON job prints them."""
    return read_people_json(spark, base_dir).select(F.col("name"))
