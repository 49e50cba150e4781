"""The jobs as programs that print their reports.

    python -m webtally PROGRAM FOLDER [--master MASTER]

FOLDER holds the landed tables.  Set ``spark.checkpoint.dir`` for ``traffic`` and
``dashboard``, which keep their tables under it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from webtally.operators import commerce as C
from webtally.operators import population as P
from webtally.operators import weblog as W
from webtally.plans import commerce, people, population, streams
from webtally.session import build_session
from webtally.sources.sinks import preview


def traffic(spark: SparkSession, folder: str) -> None:
    """Ten rows of each page-view report for the newest 30 seconds of arrivals."""
    reports = streams.traffic_report_by_arrival(spark, folder)
    newest = reports.filter(F.col("batch_start") == reports.agg(F.max("batch_start")).scalar())
    for name in W.REPORTS:
        print(name)
        preview(newest.filter(F.col("report") == name).orderBy(F.desc("pv"), "item").select("item", "pv"), 10)


def dashboard(spark: SparkSession, folder: str) -> None:
    """The numbers of female and male shoppers in the last twenty seconds."""
    preview(streams.shop_to_dashboard(spark, folder).orderBy(F.desc("second")).select("second", "display"))


def users(spark: SparkSession, folder: str) -> None:
    """Orders of 2015 and 2014, user 1's orders and user 10's prices, from tables in memory."""
    known, deals = commerce.cached_tables(spark, folder)
    try:
        print("Order rows of 2015 with a known user:", C.year_order_buyers(known, deals, "2015").first().order_rows)
        print("Orders of 2014:", C.count_year_orders(deals, "2014").first().n)
        preview(C.user_orders(known, deals, 1), 50)
        preview(C.price_stats_lines(C.user_price_stats(known, deals, 10)))
    finally:
        known.unpersist()
        deals.unpersist()


def population_(spark: SparkSession, folder: str) -> None:
    """Counts by gender, tall men, the fifty tallest people, and heights."""
    table = population.load_population_table(spark, folder)
    preview(P.count_by_gender(table))
    print("Men over 180:", P.count_tall_men(table).first().n)
    preview(P.men_taller_than(table), 50)
    preview(P.person_lines(P.tallest(table)), 50)
    preview(population.population_statistics(spark, folder).select("avg_male_height", "max_female_height"))


def people_(spark: SparkSession, folder: str) -> None:
    """Names from text lines; schema, names, ages and age groups from JSON lines."""
    preview(people.people_text_report(spark, folder).select("report_line"))
    preview(people.describe_people_schema(spark, folder))
    preview(people.people_names(spark, folder))
    preview(people.people_over_age(spark, folder))
    preview(people.count_by_age(spark, folder))


PROGRAMS = {"traffic": traffic, "dashboard": dashboard, "users": users, "population": population_, "people": people_}


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m webtally", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("program", choices=PROGRAMS)
    parser.add_argument("folder")
    parser.add_argument("--master", help="Spark's master; by default the one that spark-submit sets")
    options = parser.parse_args()
    PROGRAMS[options.program](build_session(options.master), options.folder)


if __name__ == "__main__":
    main()
