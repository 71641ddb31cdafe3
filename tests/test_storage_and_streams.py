"""Saved-table versions, the exactly-once batch sink, the streaming jobs with a
restart between deliveries, and the zip archive reader, on files the tests write."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from halfstar.operators.cleaning import valid_ratings
from halfstar.sources import snapshots
from halfstar.sources.archives import read_archive_lines
from halfstar.sources.lines import parse_rating_lines
from halfstar.streaming import ingest
from halfstar.streaming.sink import commit_batch, read_committed

LINES_SCHEMA = "line_id long, file string, line_no long, line string"
RATINGS_SCHEMA = "user_id long, item_id long, rating double, rated_at timestamp_ntz"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="halfstar-test-")


def test_versions_replace_whole_table(spark):
    root = _scratch() + "/table"
    snapshots.write_version(spark.createDataFrame([(1,), (2,)], "x int"), root)
    snapshots.write_version(spark.createDataFrame([(3,)], "x int"), root)
    assert [r.x for r in snapshots.read_latest(spark, root).collect()] == [3]
    # A version written without its commit (a stopped run) stays invisible.
    spark.createDataFrame([(9,)], "x int").write.parquet(snapshots.new_version_path(root))
    assert [r.x for r in snapshots.read_latest(spark, root).collect()] == [3]


def test_sink_reads_each_batch_once(spark):
    root = _scratch() + "/sink"
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    commit_batch(rows, root, 0)
    commit_batch(rows, root, 0)  # a replay of batch 0 after a restart
    commit_batch(spark.createDataFrame([(3,)], "x int"), root, 1)
    assert sorted(r.x for r in read_committed(spark, root, "x int").collect()) == [1, 2, 3]


def _deliver(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_stream_ingest_survives_restart(spark):
    base = _scratch()
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    # Made-up export lines, delivered in two files with a restart in between.
    first = [(1, "a", 1, "1::10::4::100"), (2, "a", 2, "1::10::4::100"), (3, "a", 3, "NA")]
    second = [(4, "b", 1, "2::11::3.5::0\r"), (5, "b", 2, "2::x::3::0"), (6, "b", 3, "")]
    _deliver(spark, first, LINES_SCHEMA, landing)
    ingest.ingest_rating_lines(spark, landing, table, ckpt)
    _deliver(spark, second, LINES_SCHEMA, landing)
    ingest.ingest_rating_lines(spark, landing, table, ckpt)
    ingest.ingest_rating_lines(spark, landing, table, ckpt)  # nothing new: writes nothing twice
    expected = parse_rating_lines(spark.createDataFrame(first + second, LINES_SCHEMA))
    got = ingest.read_ingested(spark, table)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.rows.collect()))
    assert sorted(r.line_id for r in ingest.read_ingest_rejects(spark, table).collect()) == [3, 5, 6]


def test_upserts_and_counts_equal_batch_result(spark):
    t = [dt.datetime(2000, 1, d) for d in range(1, 6)]
    first = [(1, 10, 4.0, t[1]), (1, 10, 4.0, t[1]), (2, 10, 3.0, None), (3, 11, 6.0, t[0])]
    # The second delivery re-rates pairs, including a late row that must lose.
    second = [(1, 10, 2.0, t[3]), (2, 10, 5.0, t[0]), (1, 10, 5.0, t[0]), (3, 11, 1.0, t[2]), (4, 12, 4.5, t[4])]
    for job, reader in [(ingest.upsert_ratings, ingest.read_current),
                        (ingest.stream_activity_counts, ingest.read_activity_counts)]:
        base = _scratch()
        landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
        _deliver(spark, first, RATINGS_SCHEMA, landing)
        job(spark, landing, table, ckpt)
        _deliver(spark, second, RATINGS_SCHEMA, landing)
        job(spark, landing, table, ckpt)
        got = reader(spark, table)
        v = valid_ratings(spark.createDataFrame(first + second, RATINGS_SCHEMA))
        if job is ingest.upsert_ratings:
            want = v
        else:
            want = v.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _batches(spark, root):
    return spark.read.json(f"{root}/commits").select("batch_id").distinct().count()


def test_all_arrived_files_are_merged_at_once(spark):
    base = _scratch()
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    for day in (3, 1, 2):
        _deliver(spark, [(1, 10, float(day), dt.datetime(2000, 1, day))], RATINGS_SCHEMA, landing)
    ingest.upsert_ratings(spark, landing, table, ckpt)
    assert [r.rating for r in ingest.read_current(spark, table).collect()] == [3.0]
    assert _batches(spark, f"{table}/changes") == 1


def test_all_arrived_lines_are_parsed_at_once(spark):
    base = _scratch()
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    for n in (1, 2, 3):  # made-up export lines
        _deliver(spark, [(n, f"file{n}", 1, f"{n}::10::4::100")], LINES_SCHEMA, landing)
    ingest.ingest_rating_lines(spark, landing, table, ckpt)
    assert sorted(r.user_id for r in ingest.read_ingested(spark, table).collect()) == [1, 2, 3]
    assert _batches(spark, f"{table}/good") == 1


def test_counts_survive_a_replayed_batch(spark):
    table = f"{_scratch()}/table"
    time = dt.datetime(2000, 1, 1)
    first = spark.createDataFrame([(1, 10, 4.0, time), (2, 10, 3.0, None)], RATINGS_SCHEMA)
    second = spark.createDataFrame([(1, 10, 5.0, time), (2, 10, 3.0, None), (3, 10, 1.0, time)], RATINGS_SCHEMA)
    for batch, number in [(first, 0), (second, 1), (second, 1), (first, 2)]:
        ingest.count_batch(batch, table, number)
    assert [tuple(r) for r in ingest.read_activity_counts(spark, table).collect()] == [(10, 3, 3.0)]
    # Only the new rating and the new pair of the second batch are changes.
    changes = read_committed(spark, f"{table}/changes", ingest.CHANGES_SCHEMA)
    assert sorted((r.user_id, r.dn, r.dsum) for r in changes.collect()) == [(1, 0, 1.0), (1, 1, 4.0), (2, 1, 3.0), (3, 1, 1.0)]


def test_archive_member_lines(spark):
    folder = _scratch()
    # Made-up archive members with a carriage return, an empty line and no final newline.
    with zipfile.ZipFile(os.path.join(folder, "one.zip"), "w") as z:
        z.writestr("ratings.dat", "1::2::3::4\r\n\n5::6::7::8")
        z.writestr("movies.dat", "1::A::Drama\n")
    with zipfile.ZipFile(os.path.join(folder, "two.zip"), "w") as z:
        z.writestr("movies.dat", "2::B::Comedy\n")
    got = read_archive_lines(spark, f"{folder}/*.zip", "ratings.dat")
    rows = sorted((os.path.basename(r.archive), r.line_no, r.line) for r in got.collect())
    assert rows == [("one.zip", 1, "1::2::3::4\r"), ("one.zip", 2, ""), ("one.zip", 3, "5::6::7::8")]
    movies = read_archive_lines(spark, f"{folder}/*.zip", "movies.dat")
    assert sorted(r.line for r in movies.collect()) == ["1::A::Drama", "2::B::Comedy"]
