"""The shopper gender model on shop rows built here, and on stored rows."""

from __future__ import annotations

import os

from tests.conftest import data_root
from webtally.operators import gender_model as G
from webtally.plans import shop

COLS = ("file string, row_no long, user_id long, item_id long, cat_id int, merchant_id int, "
        "brand_id int, month int, day int, action int, age_range int, gender int, "
        "province string")


def test_labels_ties_and_users_without_fields(spark):
    rows = [("f", 1, 1, 1, 1, 1, 1, 1, 1, 0, 1, 0, "p"), ("f", 2, 1, 2, 2, 1, 1, 1, 1, 0, 1, 1, "p"),
            ("f", 3, 2, None, None, None, None, None, None, None, None, None, None),
            ("f", 4, 3, 1, 1, 1, 1, 1, 1, 2, 1, 2, "p")]
    df = spark.createDataFrame(rows, COLS)
    labels = {r.user_id: r.label for r in G.user_labels(df).collect()}
    assert labels == {1: 0, 2: None, 3: 2}
    assert G.user_features(df).count() == 3


def test_held_out_accuracy_beats_majority(spark):
    pred = shop.gender_from_shopping(spark, os.path.join(data_root(), "sf0.01"))
    r = G.held_out_accuracy(pred).first()
    assert r.users > 0
    assert r.accuracy >= r.majority_share + 0.10
