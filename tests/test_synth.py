"""Generated tables: domains, determinism and a text round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from webtally.operators import synth
from webtally.operators.population import delimited_lines
from webtally.sources.loaders import load_deal_table, load_string_table, load_user_table


def test_generators_are_deterministic_and_in_domain(spark):
    a = synth.population(spark, 500, seed=3)
    b = synth.population(spark, 500, seed=3).repartition(7)
    assert a.exceptAll(b).count() == 0
    h = a.select(F.col("height").cast("int").alias("h"))
    r = h.agg(F.min("h"), F.max("h")).first()
    assert 152 <= r[0] and r[1] <= 233
    u = synth.users(spark, 50)
    d = synth.deals(spark, 50, 400)
    assert d.join(u, "userId", "left_anti").count() == 0
    assert d.agg(F.min("price"), F.max("price")).first() >= (10, 0)


def test_delimited_text_round_trip(spark, tmp_dir):
    pop = synth.population(spark, 200)
    path = f"{tmp_dir}/pop"
    delimited_lines(pop, ["id", "gender", "height"]).write.text(path)
    text = spark.read.text(path).withColumn("line_id", F.monotonically_increasing_id())
    back = load_string_table(text).table.select("id", "gender", "height")
    assert back.exceptAll(pop).count() == 0 and pop.exceptAll(back).count() == 0
    users = synth.users(spark, 30)
    ulines = delimited_lines(users, users.columns).withColumnRenamed("line", "value") \
        .withColumn("line_id", F.monotonically_increasing_id())
    assert load_user_table(ulines).table.drop("line_id").exceptAll(users).count() == 0
    deals = synth.deals(spark, 30, 100)
    dlines = delimited_lines(deals, deals.columns).withColumnRenamed("line", "value") \
        .withColumn("line_id", F.monotonically_increasing_id())
    assert load_deal_table(dlines).table.drop("line_id").exceptAll(deals).count() == 0
