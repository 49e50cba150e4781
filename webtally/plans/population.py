"""Population jobs over ``id gender height`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtally.operators import population as P
from webtally.session import new_work_dir
from webtally.sources.loaders import Loaded, load_string_table
from webtally.sources.sinks import write_text_lines
from webtally.sources.tables import read_table

POPULATION_SCHEMA = "id, gender, height"


def load_population(spark: SparkSession, base_dir: str) -> Loaded:
    """Load the population lines and register the table as ``population``."""
    loaded = load_string_table(read_table(spark, base_dir, "population_lines"),
                               POPULATION_SCHEMA)
    loaded.table.createOrReplaceTempView("population")
    return loaded


def load_population_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_population(spark, base_dir).table


def population_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines too short to fill the schema, with their line_id."""
    return load_population(spark, base_dir).quarantine


def count_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.count_by_gender(load_population_table(spark, base_dir))


def count_tall_men(spark: SparkSession, base_dir: str, limit: float = 180) -> DataFrame:
    return P.count_tall_men(load_population_table(spark, base_dir), limit)


def tall_men_list(spark: SparkSession, base_dir: str, limit: float = 210) -> DataFrame:
    return P.men_taller_than(load_population_table(spark, base_dir), limit) \
        .select("line_id", "id", "gender", "height")


def avg_male_height(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.avg_male_height(load_population_table(spark, base_dir))


def max_female_height(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.max_female_height(load_population_table(spark, base_dir))


def tallest_people(spark: SparkSession, base_dir: str, n: int = 50,
                   numeric: bool = False) -> DataFrame:
    return P.tallest(load_population_table(spark, base_dir), n, numeric)


def height_histogram_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.height_histogram(load_population_table(spark, base_dir))


def approx_height_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_height_quantiles(load_population_table(spark, base_dir))


def population_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The population job: tall men, average male and greatest female height.

    The per-gender counts, the list of men over 210 and the 50 tallest are
    the companion reports ``count_by_gender``, ``tall_men_list`` and
    ``tallest_people`` over the same registered table.
    """
    load_population(spark, base_dir)
    return P.population_summary(spark.table("population"))


def export_delimited_text(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the population table back as space-delimited text lines.

    The lines go to ``out_dir`` (a fresh folder under the checkpoint root
    when not given) and are returned as read back from there.
    """
    target = out_dir or new_work_dir(spark, "export_delimited_text")
    lines = P.delimited_lines(load_population_table(spark, base_dir), ["id", "gender", "height"])
    write_text_lines(lines, target)
    # Lines end with '\n' only; reading with that separator keeps a '\r'
    # that belongs to a field.
    return spark.read.option("lineSep", "\n").text(target).withColumnRenamed("value", "line")


# Reference SQL (DuckDB dialect).  Lines split on each space with trailing
# empty pieces dropped; heights read as decimals after trimming white space.
_POPULATION_SQL = """
WITH f AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS p
  FROM population_lines
), population AS (
  SELECT line_id, p[1] AS id, p[2] AS gender, p[3] AS height FROM f WHERE len(p) >= 3
), h AS (
  SELECT *, CASE WHEN regexp_full_match(
                   trim(height, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                 THEN CAST(trim(height, chr(32) || chr(9) || chr(10) || chr(11) || chr(12)
                                || chr(13)) AS DOUBLE) END AS hn
  FROM population
)
"""

LOAD_POPULATION_TABLE_SQL = _POPULATION_SQL + "SELECT line_id, id, gender, height FROM population"

COUNT_BY_GENDER_SQL = _POPULATION_SQL + "SELECT gender, count(*) AS n FROM population GROUP BY gender"

COUNT_TALL_MEN_SQL = _POPULATION_SQL + "SELECT count(*) AS n FROM h WHERE gender = 'M' AND hn > 180"

TALL_MEN_LIST_SQL = _POPULATION_SQL + """
SELECT line_id, id, gender, height FROM h WHERE gender = 'M' AND hn > 210
"""

AVG_MALE_HEIGHT_SQL = _POPULATION_SQL + "SELECT avg(hn) AS avg_height FROM h WHERE gender = 'M'"

MAX_FEMALE_HEIGHT_SQL = _POPULATION_SQL + """
SELECT max(height) AS max_text, max(hn) AS max_numeric FROM h WHERE gender = 'F'
"""

HEIGHT_HISTOGRAM_BY_GENDER_SQL = _POPULATION_SQL + """
SELECT gender, CAST(floor(hn / 10) * 10 AS INTEGER) AS bucket, count(*) AS n
FROM h WHERE gender IN ('F', 'M') AND hn IS NOT NULL GROUP BY ALL
"""

POPULATION_STATISTICS_SQL = _POPULATION_SQL + """
SELECT count(*) FILTER (WHERE gender = 'M' AND hn > 180) AS men_over_180,
       count(*) FILTER (WHERE gender = 'M' AND hn > 210) AS men_over_210,
       avg(hn) FILTER (WHERE gender = 'M') AS avg_male_height,
       max(height) FILTER (WHERE gender = 'F') AS max_female_height
FROM h
"""

TALLEST_PEOPLE_SQL = _POPULATION_SQL + """
SELECT CAST(row_number() OVER (ORDER BY height DESC, id, line_id) AS INTEGER) AS rank,
       line_id, id, gender, height
FROM population QUALIFY rank <= 50
"""
