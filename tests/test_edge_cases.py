"""Edge cases of the cleaning, splitting, scoring and parsing rules, on small
rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from halfstar.functions.columns import clamp, rmse_columns
from halfstar.operators import genres as G
from halfstar.operators import matrix as MX
from halfstar.operators import profiling as P
from halfstar.operators.cleaning import anti_join_rows, quarantine_ratings, valid_ratings, validate_unique_pairs
from halfstar.operators.splitting import hash_sample, holdout_drop_cold, holdout_return_cold, stratified_split
from halfstar.sources.lines import parse_catalog_lines, parse_rating_lines

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 2.0), (3, 10, 3.0), (3, 30, 5.0), (4, 40, 2.0)]


def test_cold_rows_returned_or_dropped(spark):
    rows = [(u, i, r, False) for u, i, r in TRAIN] + [(2, 30, 4.5, True), (9, 10, 3.0, True), (1, 99, 3.0, True)]
    marked = spark.createDataFrame(rows, "user_id long, item_id long, rating double, held_out boolean")
    returned = holdout_return_cold(marked)
    assert sorted((r.user_id, r.item_id) for r in returned.filter("split = 'holdout'").collect()) == [(2, 30)]
    assert returned.filter("split = 'development'").count() == 10
    dropped = holdout_drop_cold(marked)
    assert sorted((r.user_id, r.item_id) for r in dropped.filter("split = 'test'").collect()) == [(2, 30)]
    assert dropped.filter("split = 'train'").count() == 8


def test_support_filter_is_one_pass(spark):
    cells = spark.createDataFrame([(1, 10, 1.0), (1, 20, 1.0), (2, 10, 1.0), (3, 20, 1.0)], "user_id long, item_id long, rating double")
    kept = sorted((r.user_id, r.item_id) for r in MX.min_support_filter(cells, 2).collect())
    assert kept == [(1, 10), (1, 20)]


def test_unscored_row_gives_null_rmse(spark):
    df = spark.createDataFrame([(4.0, 4.0), (None, 3.0)], "prediction double, rating double")
    row = df.agg(*rmse_columns()).collect()[0]
    assert (row["n"], row["n_scored"], row["rmse"]) == (2, 1, None)


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(0.2,), (3.0,), (5.4,), (None,)], "x double")
    assert [r[0] for r in df.select(clamp("x")).collect()] == [0.5, 3.0, 5.0, None]


def test_anti_join_matches_nulls_and_removes_all_copies(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    other = spark.createDataFrame([(1, None)], "a int, b string")
    assert [tuple(r) for r in anti_join_rows(rows, other).collect()] == [(2, "x")]


def test_duplicate_cells_refuse_to_pivot(spark):
    cells = spark.createDataFrame([(1, 10, 4.0), (1, 10, 5.0)], "user_id long, item_id long, rating double")
    with pytest.raises(ValueError):
        MX.pivot_ratings(cells, [10])
    merged = MX.pivot_ratings(cells, [10], merge_duplicates=True).collect()
    assert merged[0]["10"] == 5.0


def test_thousands_of_movies_survive_the_round_trip(spark):
    rows = [(u, i, 0.5 + (u + i) % 10 / 2) for u in range(5) for i in range(u, 6000, 97)]
    wide = MX.pivot_ratings(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), range(6000))
    assert len(wide.columns) == 6001
    assert sorted(map(tuple, MX.unpivot_ratings(wide, value="rating").collect())) == rows


def test_pivot_unpivot_round_trip(spark):
    cells = spark.createDataFrame([(1, 10, 4.0), (1, 20, 5.0), (2, 20, 1.5)], "user_id long, item_id long, rating double")
    wide = MX.pivot_ratings(cells, [10, 20])
    back = MX.unpivot_ratings(wide, value="rating")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cells.collect()))


def test_absent_label_gives_null_mean(spark):
    rows = spark.createDataFrame([(1, 10, 4.0, "Drama"), (2, 10, 3.0, None)], "user_id long, item_id long, rating double, genres string")
    means = G.label_means(G.label_flags(rows)).collect()[0]
    assert means["avg_thriller"] is None
    assert means["avg_drama"] == 4.0
    assert means["avg_all"] == 3.5


def test_flags_are_case_sensitive_substrings(spark):
    rows = spark.createDataFrame([(1, 1, 1.0, "drama|Action-Thriller"), (1, 2, 1.0, None)], "user_id long, item_id long, rating double, genres string")
    flags = {r.item_id: r for r in G.label_flags(rows).collect()}
    assert (flags[1].genre_drama, flags[1].genre_action, flags[1].genre_thriller) == (0, 1, 1)
    assert flags[2].genre_action == 0


def test_catalog_quotes_and_field_counts(spark):
    # Made-up catalog lines with the odd shapes the parser must keep.
    lines = spark.createDataFrame([
        (1, '1::"Quoted" Film, The (1999)::Drama'),
        (2, "3::x::y::z"),
        (3, "4::short"),
        (4, "movieId::title::genres"),
        (5, ""),
        (6, "5::Old Title::Comedy"),
        (7, "5::New Title ::comedy|Comedy\r"),
    ], "line_id long, line string")
    parsed = parse_catalog_lines(lines)
    items = {r.item_id: (r.title, r.genres) for r in parsed.rows.collect()}
    assert items[1] == ('"Quoted" Film, The (1999)', "Drama")
    assert items[3] == ("x", "y::z")
    assert items[4] == ("short", "")
    assert items[5] == ("New Title ", "comedy|Comedy")
    rejected = {r.line_id: r.reason for r in parsed.rejected.collect()}
    assert rejected == {4: "bad_id", 5: "bad_id", 6: "superseded"}


def test_rating_lines_accept_and_reject(spark):
    # Made-up export lines covering every rejection reason.
    lines = spark.createDataFrame([
        (1, "f", 1, "7::10::4::0"),
        (2, "f", 2, " 7 :: 11 ::3.5::86400\r"),
        (3, "f", 3, ""),
        (4, "f", 4, "7::10::NA::5"),
        (5, "f", 5, "7::tt12::4::5"),
        (6, "f", 6, "7::10::4"),
        (7, "f", 7, "7::10::4::5::x"),
        (8, "f", 8, "7::10::4.25::5"),
        (9, "f", 9, "7::10::4::"),
        (10, "f", 10, "x7::10::4::5"),
    ], "line_id long, file string, line_no long, line string")
    parsed = parse_rating_lines(lines)
    good = {r.line_id: r for r in parsed.rows.collect()}
    assert set(good) == {1, 2}
    assert str(good[1].rated_at) == "1970-01-01 00:00:00"
    assert (good[2].user_id, good[2].item_id, good[2].rating, str(good[2].rated_at)) == (7, 11, 3.5, "1970-01-02 00:00:00")
    reasons = {r.line_id: r.reason for r in parsed.rejected.collect()}
    assert reasons == {3: "blank", 4: "bad_rating", 5: "bad_item", 6: "field_count", 7: "field_count",
                       8: "bad_rating", 9: "bad_time", 10: "bad_user"}


def test_ties_rank_by_key(spark):
    rows = spark.createDataFrame([(1, 20), (2, 20), (1, 30), (2, 30), (1, 10)], "user_id long, item_id long")
    top = [(r["rank"], r.item_id) for r in P.top_active(rows, "item_id", 2).collect()]
    assert top == [(1, 20), (2, 30)]


def test_constant_ratings_hold_out_ceiling(spark):
    rows = spark.createDataFrame([(u, 1, 4.0) for u in range(10)], "user_id long, item_id long, rating double")
    assert stratified_split(rows, "0.35", 123).filter("held_out").count() == 4


def test_valid_ratings_pick_latest_then_higher(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2001, 1, 1), dt.datetime(2002, 1, 1)
    rows = spark.createDataFrame([
        (1, 1, 3.0, t1), (1, 1, 2.0, t2), (1, 1, 2.0, t2),
        (2, 1, 3.0, None), (2, 1, 1.0, t1),
        (3, 1, 4.0, None), (3, 1, 4.5, None),
        (4, 1, 4.25, t2), (4, 1, None, t2), (4, 1, 1.0, t1),
    ], "user_id long, item_id long, rating double, rated_at timestamp_ntz")
    got = {r.user_id: r.rating for r in valid_ratings(rows).collect()}
    assert got == {1: 2.0, 2: 1.0, 3: 4.5, 4: 1.0}
    pairs = {r.user_id: (r.n_rows, r.n_distinct) for r in validate_unique_pairs(rows).collect()}
    assert pairs == {1: (3, 2), 2: (2, 2), 3: (2, 2), 4: (3, 3)}


def test_quarantine_counts_every_row(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2001, 1, 1), dt.datetime(2002, 1, 1)
    rows = spark.createDataFrame([
        (1, 1, 3.0, t1), (1, 1, 2.0, t2), (1, 1, 2.0, t2),
        (2, 1, None, t1), (2, 2, 4.25, t1), (2, 3, 3.0, None), (2, 99, 3.0, t1),
    ], "user_id long, item_id long, rating double, rated_at timestamp_ntz")
    catalog = spark.createDataFrame([(1, "a", "Drama"), (2, "b", ""), (3, "c", "")], "item_id long, title string, genres string")
    out = quarantine_ratings(rows, catalog)
    counts = {(r.status, r.reason): r["count"] for r in out.groupBy("status", "reason").count().collect()}
    assert counts == {("accepted", None): 1, ("rejected", "repeat"): 2, ("rejected", "null_rating"): 1,
                      ("rejected", "bad_rating"): 1, ("rejected", "null_time"): 1, ("rejected", "unknown_item"): 1}
    accepted = out.filter("status = 'accepted'").collect()[0]
    assert (accepted.rating, accepted.rated_at) == (2.0, t2)


def test_hash_sample_is_exact(spark):
    rows = spark.createDataFrame([(u, u % 7) for u in range(200)], "user_id long, item_id long")
    assert hash_sample(rows, 7, 1).count() == 7
    assert hash_sample(rows, 500, 1).count() == 200


def test_quarantine_restores_many_copies_in_chunks(spark, monkeypatch):
    import datetime as dt

    from halfstar.operators import cleaning

    monkeypatch.setattr(cleaning, "COPY_CHUNK", 3)
    t = dt.datetime(2001, 1, 1)
    rows = spark.createDataFrame([(1, 1, 4.0, t)] * 10 + [(1, 1, 3.0, t)] * 4,
                                 "user_id long, item_id long, rating double, rated_at timestamp_ntz")
    catalog = spark.createDataFrame([(1, "a", "Drama")], "item_id long, title string, genres string")
    out = cleaning.quarantine_ratings(rows, catalog)
    counts = {(r.status, r.reason, r.rating): r["count"] for r in out.groupBy("status", "reason", "rating").count().collect()}
    assert counts == {("accepted", None, 4.0): 1, ("rejected", "repeat", 4.0): 9, ("rejected", "repeat", 3.0): 4}


def test_rating_lines_at_the_edges_of_the_format(spark):
    # Made-up export lines: unusual but valid numbers, then line breaks inside a field.
    lines = spark.createDataFrame([
        (1, "f", 1, "7::10::.5::0000000000100"),
        (2, "f", 2, "7::10::4.::1112486027000"),
        (3, "f", 3, "7::10::5e-1::100\r"),
        (4, "f", 4, "7::10::4::100\r\r"),
        (5, "f", 5, "7::2\n::4::100"),
        (6, "f", 6, "7::10::4::99999999999999999999"),
    ], "line_id long, file string, line_no long, line string")
    parsed = parse_rating_lines(lines)
    good = {r.line_id: (r.rating, r.seconds) for r in parsed.rows.selectExpr(
        "line_id", "rating", "timestampdiff(SECOND, timestamp_ntz'1970-01-01', rated_at) seconds").collect()}
    assert good == {1: (0.5, 100), 2: (4.0, 1112486027000), 3: (0.5, 100)}
    assert {r.line_id: r.reason for r in parsed.rejected.collect()} == {4: "bad_time", 5: "bad_item", 6: "bad_time"}


def test_empty_and_single_ratings_give_null_errors(spark, tmp_path):
    from halfstar.plans import queries as Q

    schema = "user_id long, item_id long, rating double, rated_at timestamp_ntz"
    for name, rows in (("none", []), ("one", [(1, 10, 4.0, None)])):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/ratings.parquet")
        spark.createDataFrame([(1, "10::A (2000)::Drama")], "line_id long, line string").write.parquet(f"{folder}/movie_lines.parquet")
        assert Q.mean_model(spark, folder).first().rmse is None
        assert [r.rmse for r in Q.bias_leaderboard(spark, folder).collect()] == [None] * 3
        assert Q.quarantine_ratings(spark, folder).count() == len(rows)
