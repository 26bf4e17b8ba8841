"""JSON detection and UTC days. The bodies are made up for the test."""

import datetime as dt

import pytest

from quarry.functions import json as J
from quarry.operators.monitoring import hour_start, utc_date


@pytest.mark.parametrize("body,valid", [
    ('{"a": 1}', True), (' [1, 2] ', True), ("3", True), ("404 page not found", False), ('{"a": 1} trailing', False), ("1],[2", False), ("", False), (None, False), ("<html>", False),
])
def test_text_after_the_first_value_is_not_json(spark, body, valid):
    row = spark.createDataFrame([(body,)], "body string").select(J.parse("body").isNotNull().alias("valid")).first()
    assert row.valid == valid


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_days_and_hours_are_utc_in_any_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("select timestamp'2026-03-02 01:45:00+00:00' t").select(utc_date("t").alias("day"), hour_start("t").cast("long").alias("hour")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.day == dt.date(2026, 3, 2)
    assert row.hour == int(dt.datetime(2026, 3, 2, 1, tzinfo=dt.timezone.utc).timestamp())
