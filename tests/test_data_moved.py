"""How much jobs move between tasks or write, read off their plans and saved tables."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
from halfstar.operators import matrix as MX
from halfstar.operators import splitting as SP
from halfstar.operators.backtests import evaluate_genre_models
from halfstar.operators.cleaning import valid_ratings


def plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def shuffled_to_users(df, key: str = r"user_id#\d+L") -> list[str]:
    """The step below each shuffle by user, or by another key."""
    lines = plan(df)
    return [below for line, below in zip(lines, lines[1:]) if re.search(rf"Exchange hashpartitioning\({key}, \d", line)]


def cells(spark):
    return spark.range(600).selectExpr("id % 30 user_id", "id div 30 item_id", "(id * 7 % 10 + 1) / 2D rating")


def test_valid_ratings_are_merged_without_sorting(spark):
    times = [dt.datetime(2021, 3, 14, 2, 30, 0, 123457), dt.datetime(1, 1, 1, 0, 0, 0, 1), dt.datetime(9999, 12, 31, 23, 59, 59, 999999),
             dt.datetime(1969, 12, 31, 23, 59, 59, 999999), None]
    rows = [(u, 1, r, t) for u, t in enumerate(times) for r in (0.5, 5.0, 3.5)] + [(1, 1, 5.0, None)]
    valid = valid_ratings(spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp_ntz"))
    assert sorted(map(tuple, valid.collect())) == [(u, 1, 5.0, t) for u, t in enumerate(times)]
    assert not [line for line in plan(valid) if "Sort" in line]


def test_support_filter_moves_each_rating_to_its_user_once(spark):
    steps = shuffled_to_users(MX.min_support_filter(cells(spark), 2))
    assert len(steps) == 1 and "Aggregate" not in steps[0]


def test_centring_moves_each_cell_to_its_user_once(spark):
    steps = shuffled_to_users(MX.double_center(cells(spark)))
    assert len(steps) == 1 and "Aggregate" not in steps[0]


def test_genre_models_move_ratings_to_their_user_before_summing(spark):
    catalog = spark.range(20).selectExpr("id item_id", "'Drama|Comedy' genres")
    steps = shuffled_to_users(evaluate_genre_models(cells(spark), cells(spark), catalog), r"genre#\d+, user_id#\d+L")
    assert steps and not [step for step in steps if "Aggregate" in step]


def test_sample_writes_only_rows_that_can_be_in_it(spark, monkeypatch):
    written = []
    save = SP.cut_lineage
    monkeypatch.setattr(SP, "cut_lineage", lambda df, *args: written.append(save(df, *args)) or written[-1])
    rows = spark.range(20_000).selectExpr("id user_id", "id % 7 item_id")
    got = SP.hash_sample(rows, 50, 1)
    first = rows.withColumn("h", SP.seeded_hash(1, "user_id", "item_id")).orderBy("h").limit(50).drop("h")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, first.collect()))
    assert sum(table.count() for table in written) < 1000
    # Rows of one repeated pair share a hash.
    assert SP.hash_sample(rows.selectExpr("1L user_id", "1L item_id"), 50, 1).count() >= 50
