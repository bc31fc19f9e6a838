"""Streamed checks see rows in the order they arrive."""

import datetime as dt

from pyspark.sql import functions as F

from nogood.streaming import checks

SCHEMA = "week date, arrived timestamp_ntz, bad boolean"


def test_a_week_far_ahead_makes_no_other_row_late(spark, tmp_path):
    monday = dt.date(2024, 1, 1)

    def row(weeks, delay, bad=False):
        week = monday + dt.timedelta(weeks=weeks)
        return week, dt.datetime.combine(week, dt.time()) + dt.timedelta(days=delay), bad

    # Made up: the first delivery holds a row dated 500 weeks ahead.
    deliveries = [[row(0, 3), row(500, -3490, True)], [row(1, 2, True), row(0, 35)], [row(1, 20), row(0, 36, True)]]
    source, sink = str(tmp_path / "arrivals"), str(tmp_path / "weeks")
    for delivery in deliveries:
        spark.createDataFrame(delivery, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        query = checks.start_weekly_counts(stream, "week", "arrived", F.col("bad"), 35, sink, str(tmp_path / "checkpoint"))
        query.awaitTermination()
    counts = {r.week: (r.rows, r.violating) for r in checks.latest_weekly_counts(spark, sink, "week").collect()}
    assert counts == {row(0, 0)[0]: (2, 0), row(1, 0)[0]: (2, 1), row(500, 0)[0]: (1, 1)}


def test_pairs_with_rows_of_earlier_batches(spark, tmp_path):
    # Made up: row 1 comes again, row 4 arrived before row 3 but is delivered later, row 5 has no key.
    deliveries = [[(1, 1, "a"), (2, 2, "a"), (3, 9, "b")], [(1, 1, "a"), (4, 3, "b"), (5, 4, None)], [(6, 5, "a"), (7, 6, "c")]]
    source, sink, history = (str(tmp_path / name) for name in ("arrivals", "pairs", "rows"))
    for delivery in deliveries:
        spark.createDataFrame(delivery, "id long, at int, k string").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("id long, at int, k string").parquet(source)
        checks.start_pair_check(stream, ["k"], "id", "at", sink, history, str(tmp_path / "checkpoint")).awaitTermination()
    pairs = sorted((r.earlier_id, r.later_id, r.k) for r in spark.read.parquet(sink).collect())
    assert pairs == [(1, 2, "a"), (1, 6, "a"), (2, 6, "a"), (4, 3, "b")]
    assert spark.read.parquet(history).count() == 6


def test_weekly_counts_keep_no_state(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("arrivals", "weeks", "checkpoint"))
    day = dt.datetime(2024, 1, 2)
    for bad in (True, False):
        spark.createDataFrame([(day.date(), day, bad)], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        checks.start_weekly_counts(stream, "week", "arrived", F.col("bad"), 35, sink, checkpoint).awaitTermination()
    assert [tuple(r) for r in checks.latest_weekly_counts(spark, sink, "week").collect()] == [(day.date(), 2, 1)]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_quarantine_holds_no_batch_in_memory(spark, tmp_path, monkeypatch):
    held = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda self, *_: held.append(self) or self)
    source, clean, quarantine = (str(tmp_path / name) for name in ("arrivals", "clean", "quarantine"))
    spark.range(10).selectExpr("id", "nullif(id, 3) % 2 = 1 AS bad").write.parquet(source)
    stream = spark.readStream.schema("id long, bad boolean").parquet(source)
    checks.start_row_quarantine(stream, F.col("bad"), clean, quarantine, str(tmp_path / "checkpoint")).awaitTermination()
    ids = [sorted(r.id for r in spark.read.parquet(path).collect()) for path in (clean, quarantine)]
    assert ids == [[0, 2, 3, 4, 6, 8], [1, 5, 7, 9]] and not held
