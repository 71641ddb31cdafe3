"""A hand-computed example: eight training and three test ratings.

Expected values were derived by hand from the model formulas.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from halfstar.operators import biases as B
from halfstar.operators import matrix as MX

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 2.0), (3, 10, 3.0), (3, 30, 5.0), (4, 40, 2.0)]
TEST = [(2, 30, 4.5), (3, 20, 2.5), (4, 10, 3.0)]
SCHEMA = "user_id long, item_id long, rating double"


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, SCHEMA)


@pytest.fixture(scope="module")
def test_rows(spark):
    return spark.createDataFrame(TEST, SCHEMA)


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_mean_model(train, test_rows):
    mu = B.mean_value(train)
    assert mu == pytest.approx(3.5)
    row = B.score(test_rows.withColumn("prediction", F.lit(mu))).collect()[0]
    assert (row["n"], row["n_scored"]) == (3, 3)
    assert row["rmse"] == pytest.approx(0.866025, abs=1e-6)


@pytest.mark.parametrize("item_lam,user_lam,items,users,rmse_item,rmse_both", [
    (0, 0, [1 / 2, -1, 1, -3 / 2], [1 / 3, -1 / 4, -1 / 4, 0], 0.577350, 0.612372),
    (2, 0, [3 / 10, -1 / 2, 1 / 2, -1 / 2], [2 / 5, -2 / 5, 1 / 10, -1], 0.616441, 0.635085),
    (2, 2, [3 / 10, -1 / 2, 1 / 2, -1 / 2], [6 / 25, -1 / 5, 1 / 20, -1 / 3], 0.616441, 0.580310),
])
def test_biases(train, test_rows, item_lam, user_lam, items, users, rmse_item, rmse_both):
    model = B.fit_item_user_bias(train, item_lam, user_lam)
    got_items = _as_dict(model.items, "item_id", "item_bias")
    got_users = _as_dict(model.users, "user_id", "user_bias")
    assert [got_items[i] for i in (10, 20, 30, 40)] == pytest.approx(items)
    assert [got_users[u] for u in (1, 2, 3, 4)] == pytest.approx(users)
    only_item = B.score(B.predict_biases(test_rows, model, use_user=False)).collect()[0]["rmse"]
    both = B.score(B.predict_biases(test_rows, model)).collect()[0]["rmse"]
    assert only_item == pytest.approx(rmse_item, abs=1e-6)
    assert both == pytest.approx(rmse_both, abs=1e-6)


def test_leaderboard_matches_separate_models(train, test_rows):
    board = {r["step"]: r["rmse"] for r in B.bias_leaderboard(train, test_rows, 2.0, 2.0).collect()}
    assert board[1] == pytest.approx(0.866025, abs=1e-6)
    assert board[2] == pytest.approx(0.616441, abs=1e-6)
    assert board[3] == pytest.approx(0.580310, abs=1e-6)


@pytest.fixture(scope="module")
def centred(train):
    return MX.double_center(MX.min_support_filter(train, 2))


def test_support_and_centring(centred):
    values = {(r["user_id"], r["item_id"]): r["value"] for r in centred.collect()}
    expected = {(1, 10): 2 / 3, (1, 20): 1 / 6, (1, 30): -5 / 6, (2, 10): 1 / 4, (2, 20): -1 / 4,
                (3, 10): -3 / 4, (3, 30): 3 / 4}
    assert set(values) == set(expected)
    for k, v in expected.items():
        assert values[k] == pytest.approx(v)
