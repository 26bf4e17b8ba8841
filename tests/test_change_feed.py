"""The feed of chunk changes: runs add only what is new, and replaying it gives the chunks of any time."""

import datetime as dt

from quarry.operators.change_feed import changes_since, update_feed

DAY = dt.datetime(2026, 3, 1)
SCHEMA = "source string, ingested_at timestamp, chunk_id string, content string"


def table(spark, *rows):
    return spark.createDataFrame([(s, DAY + dt.timedelta(days=d), k, c) for s, d, k, c in rows], SCHEMA)


def feed(df):
    return {(r.source, r.chunk_id, (r.changed_at - DAY).days, r.change_type, r.content) for r in df.collect()}


def test_a_later_run_adds_only_new_changes(spark, tmp_path):
    path = str(tmp_path / "feed")
    first = [("a", 0, "a::0", "x"), ("a", 0, "a::1", "y"), ("a", 0, "a::1", "w"), ("b", 0, "b::0", "z"), ("a", 1, "a::0", "x"), ("a", 1, "a::0", "x"), ("a", 1, "a::1", "v")]
    update_feed(table(spark, *first), path)
    start = {("a", "a::0", 0, "insert", "x"), ("a", "a::1", 0, "insert", "w"), ("b", "b::0", 0, "insert", "z"), ("a", "a::1", 1, "update", "v")}
    assert feed(changes_since(spark, path)) == start
    later = [*first, ("a", 2, "a::0", "x"), ("a", 2, "a::1", "v"), ("a", 3, "a::1", "v"), ("a", 3, "a::2", ""), ("c", 1, "c::0", "new")]
    new = {("a", "a::0", 3, "delete", None), ("a", "a::2", 3, "insert", ""), ("c", "c::0", 1, "insert", "new")}
    for _ in range(2):  # the second run finds nothing new
        update_feed(table(spark, *later), path)
        got = changes_since(spark, path)
        assert feed(got) == start | new and got.count() == 7
    assert feed(changes_since(spark, path, DAY + dt.timedelta(days=1))) == {row for row in new if row[2] == 3}
    assert feed(changes_since(spark, path, "2026-03-01 12:00:00")) == {row for row in start | new if row[2] > 0}


def test_an_unwritten_and_an_empty_feed(spark, tmp_path):
    path = str(tmp_path / "feed")
    assert changes_since(spark, path).count() == 0
    update_feed(table(spark), path)
    assert changes_since(spark, path).count() == 0
