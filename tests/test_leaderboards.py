"""Every error of the three leaderboards, and the recommendations, against an independent calculation in pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from halfstar.plans import workflows as W
from halfstar.plans.reference_sql import CATALOG_CTE, INNER_CTES, OUTER_CTES
from tests.compare import run_duckdb

ITEM_LAMBDAS = [1.5, 1.75, 2.0, 2.25, 2.5, 2.75, 3.0]
SHARED_LAMBDAS = [4.6, 4.7, 4.8, 4.9, 5.0, 5.1, 5.2]
SUPPORT = 15


class Effects:
    def __init__(self, train: pd.DataFrame, item_lambda: float, user_lambda: float):
        self.mu = train.rating.mean()
        items = (train.rating - self.mu).groupby(train.item_id)
        self.items = items.sum() / (items.count() + item_lambda)
        users = (train.rating - self.mu - train.item_id.map(self.items)).groupby(train.user_id)
        self.users = users.sum() / (users.count() + user_lambda)

    def predict(self, rows: pd.DataFrame, use_users: bool = True) -> np.ndarray:
        out = self.mu + rows.item_id.map(self.items)
        return (out + rows.user_id.map(self.users) if use_users else out).to_numpy()


class Matrix:
    def __init__(self, train: pd.DataFrame):
        kept = train[train.groupby("item_id").item_id.transform("size") >= SUPPORT]
        kept = kept[kept.groupby("user_id").user_id.transform("size") >= SUPPORT]
        value = kept.rating - kept.rating.groupby(kept.item_id).transform("mean")
        kept = kept.assign(value=value - value.groupby(kept.user_id).transform("mean"))
        cells = kept.pivot(index="user_id", columns="item_id", values="value").fillna(0.0)
        self.users, self.items = cells.index, cells.columns
        u, d, vt = np.linalg.svd(cells.to_numpy(), full_matrices=False)
        keep = d > 1e-6 * d[0]
        self.u, self.d, self.vt = u[:, keep], d[keep], vt[keep]

    def delta(self, rows: pd.DataFrame, k: int) -> np.ndarray:
        user, item = self.users.get_indexer(rows.user_id), self.items.get_indexer(rows.item_id)
        found = np.einsum("ij,ij->i", self.u[user, :k] * self.d[:k], self.vt[:k, item].T)
        return np.where((user >= 0) & (item >= 0), found, 0.0)


def rmse(prediction, rows):
    return float(np.sqrt(np.mean((prediction - rows.rating.to_numpy()) ** 2)))


@pytest.fixture(scope="module")
def tables(sf001):
    names = {"train": INNER_CTES, "test": INNER_CTES, "dev": OUTER_CTES, "hold": OUTER_CTES}
    return {n: run_duckdb(f"WITH {ctes} SELECT user_id, item_id, rating FROM {n}", sf001) for n, ctes in names.items()}


@pytest.fixture(scope="module")
def tuned(tables):
    train, test = tables["train"], tables["test"]
    item = min((rmse(Effects(train, x, 0).predict(test, False), test), x) for x in ITEM_LAMBDAS)[1]
    shared = min((rmse(Effects(train, x, x).predict(test), test), x) for x in SHARED_LAMBDAS)[1]
    return item, shared


def test_model_selection(spark, sf001, tables, tuned):
    train, test = tables["train"], tables["test"]
    item, shared = tuned
    both, matrix = Effects(train, shared, shared), Matrix(train)
    want = [rmse(both.mu, test), rmse(Effects(train, 0, 0).predict(test, False), test), rmse(Effects(train, item, 0).predict(test, False), test),
            rmse(Effects(train, item, 0).predict(test), test), rmse(both.predict(test), test)]
    want += [rmse(both.predict(test) + matrix.delta(test, k), test) for k in (1, 2, 3, 18, 21, 24, 27, 30, 33, 36)]
    got = W.select_model(spark, sf001).orderBy("step").collect()
    assert [r.rmse for r in got] == pytest.approx(want, rel=1e-8)
    assert [r.parameter for r in got[2:5]] == [item, item, shared]
    assert not {*zip(tables["hold"].user_id, tables["hold"].item_id)} & {
        *zip(train.user_id, train.item_id), *zip(test.user_id, test.item_id)}


def test_refitted_models_and_recommendations(spark, sf001, tables, tuned):
    dev, hold = tables["dev"], tables["hold"]
    item, shared = tuned
    both, matrix = Effects(dev, shared, shared), Matrix(dev)
    for job, rows, low, high in ((W.refit_in_sample, dev, -np.inf, np.inf), (W.evaluate_holdout, hold, 0.5, 5.0)):
        want = [rmse(both.mu, rows), rmse(Effects(dev, item, 0).predict(rows, False), rows), rmse(both.predict(rows), rows)]
        want += [rmse(np.clip(both.predict(rows) + matrix.delta(rows, k), low, high), rows) for k in (20, 25, 30)]
        assert [r.rmse for r in job(spark, sf001).orderBy("step").collect()] == pytest.approx(want, rel=1e-8)

    catalog = run_duckdb(f"WITH {CATALOG_CTE} SELECT item_id, title FROM c", sf001).set_index("item_id").title
    valid = pd.concat([dev, hold])
    known = np.array(sorted(set(dev.item_id) & set(catalog.index)))
    got = W.recommend_movies(spark, sf001).toPandas().sort_values(["user_id", "rank"])
    assert set(got.user_id) == set(valid.user_id) and (got.title == got.item_id.map(catalog)).all()
    rated = valid.groupby("user_id").item_id.agg(set)
    mine = dict(list(got.groupby("user_id")))
    for user in sorted(mine)[::7]:
        free = pd.DataFrame({"user_id": user, "item_id": [i for i in known if i not in rated[user]]})
        score = both.predict(free) + matrix.delta(free, 25)
        order = np.lexsort((free.item_id, -np.round(score, 6)))[:10]
        assert mine[user].item_id.tolist() == free.item_id.to_numpy()[order].tolist()
        assert mine[user].prediction.tolist() == pytest.approx(np.clip(score[order], 0.5, 5.0).tolist())
