"""The stages on documents made up for the test, one after the other."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    pick = random.Random(3)
    text = lambda n: " ".join("".join(pick.choices(["ka", "lo", "mi", "ter", "sué"], k=3)) for _ in range(n))
    passage, item = text(60), text(20)
    clean = {i: text(pick.randint(5, 300)) for i in range(40)}
    toxic = {100 + i: text(20) + " idiot moron stupid " + text(20) for i in range(10)}
    base = text(200)
    near = {200 + i: base + f" {i}" for i in range(5)}
    repeated = {300 + i: f"{text(20)} {passage} {text(20)}" for i in range(4)}
    leaked = {400: text(30) + " " + item, 401: item.title()}
    rows = [(i, t, "en", "s", len(t)) for i, t in (clean | toxic | near | repeated | leaked).items()] + [(500, None, None, None, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    made.selectExpr("*", "'own' as toxicity", "1 as score").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in (clean | toxic)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns
        assert docs.filter("toxicity <> 'own' or score <> 1").isEmpty()
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    every = {r[0] for r in rows}
    assert left["toxicity"].keys() == every - toxic.keys()
    assert left["near_duplicates"].keys() == every - toxic.keys() - {201, 202, 203, 204}
    assert all(passage not in t for t in left["repeated_passages"].values() if t)
    assert all(left["repeated_passages"][i] == t for i, t in clean.items())
    assert left["decontamination"].keys() == left["repeated_passages"].keys() - leaked.keys()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == left["decontamination"].keys()


def test_empty_tables_and_repeated_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one text", 8)] * 3 + [(2, None, None)] * 2, "doc_id long, text string, n_chars long")
    for name, rows in {"some": docs, "none": docs.filter("false")}.items():
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()} == {1, 2}
