"""End-to-end analyses on the smallest data folder."""

from __future__ import annotations

from halfstar.plans import preparation as PR
from halfstar.plans import workflows as W
from halfstar.sources import snapshots


def test_leaderboard_sizes(spark, sf0001):
    select = W.select_model(spark, sf0001).collect()
    assert [r.step for r in select] == list(range(1, 16))
    assert all(r.rmse is None or r.rmse > 0 for r in select)
    refit = W.refit_in_sample(spark, sf0001).collect()
    holdout = W.evaluate_holdout(spark, sf0001).collect()
    assert len(refit) == 6 and len(holdout) == 6
    assert holdout[4].method == "SVD with 25 factor(s), out of sample"
    assert all(0.5 <= r.rmse < 5 for r in holdout)


def test_load_or_prepare_reuses_and_refreshes(spark, sf0001, tmp_path):
    root = str(tmp_path / "prepared")
    dev = PR.load_or_prepare(spark, sf0001, "development", root=root)
    first = snapshots.committed_versions(spark, root)
    again = PR.load_or_prepare(spark, sf0001, "development", root=root)
    assert snapshots.committed_versions(spark, root) == first
    PR.load_or_prepare(spark, sf0001, "holdout", refresh=True, root=root)
    assert len(snapshots.committed_versions(spark, root)) == 2
    assert sorted(map(tuple, dev.collect())) == sorted(map(tuple, again.collect()))
    refreshed = PR.load_or_prepare(spark, sf0001, "development", root=root)
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, dev.collect()))


def test_profile_report_sections(spark, sf0001):
    sections = {r.section for r in W.profile_report(spark, sf0001).select("section").distinct().collect()}
    assert {"shape", "distinct", "peak", "top_items", "top_users", "rating_histogram",
            "label_means", "label_box_stats", "label_tree"} <= sections
