"""Request bounds: parsing, New York zone rules and validation."""

from datetime import datetime

from lmstrail.functions import times
from lmstrail.operators import scope
from tests.builders import tables


def parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.w for r in df.select(times.parse_wall("t").alias("w")).collect()]


def test_accepted_formats(spark):
    got = parse(spark, ["2025-08-26", "2025-08-26T01:02:03", "2025-8-6 1:2:3", " \t2025-10-01 \n"])
    assert got == [datetime(2025, 8, 26), datetime(2025, 8, 26, 1, 2, 3), datetime(2025, 8, 6, 1, 2, 3),
                   datetime(2025, 10, 1)]


def test_rejected_formats(spark):
    bad = ["2025", "2025-08-26 01:02", "2025-08-26T01:02:03Z", "2025-08-26 01:02:03.5", "2025-02-30",
           "2025-13-01", "2025-01-01 24:00:00", "2025-01-01 00:00:60", "", None, "20250-01-01"]
    assert parse(spark, bad) == [None] * len(bad)


def utc(spark, walls):
    df = spark.createDataFrame([(w,) for w in walls], "w timestamp_ntz")
    return [r.u for r in df.select(times.to_utc("w").alias("u")).collect()]


def test_ambiguous_takes_earlier_and_skipped_takes_offset_before(spark):
    got = utc(spark, [datetime(2025, 11, 2, 1, 30), datetime(2025, 3, 9, 2, 30), datetime(2025, 8, 26)])
    assert got == [datetime(2025, 11, 2, 5, 30), datetime(2025, 3, 9, 7, 30), datetime(2025, 8, 26, 4)]


def test_repeated_autumn_hour_prints_alike(spark):
    df = spark.createDataFrame([(datetime(2025, 11, 2, 5, 30),), (datetime(2025, 11, 2, 6, 30),)], "u timestamp_ntz")
    assert {r.l for r in df.select(times.to_local("u").alias("l")).collect()} == {datetime(2025, 11, 2, 1, 30)}


def test_validation(spark):
    t = tables(spark, requests=[
        ("ok", "a", "2025-08-26", "2025-10-31"),
        ("same", "a", "2025-08-26", "2025-08-26 00:00:00"),
        ("gap", "a", "2025-03-09 02:30:00", "2025-03-09 03:00:00"),
        ("bad", None, "2025-08-26", "soon"),
        ("none", "a", None, None),
    ])
    rows = {r.request_id: r for r in scope.validate_requests(t.requests).collect()}
    assert rows["ok"].valid and rows["ok"].error is None
    assert not rows["same"].valid and rows["same"].error
    # wall-clock order is checked before conversion, so this range is valid but empty
    assert rows["gap"].valid and rows["gap"].start_utc == datetime(2025, 3, 9, 7, 30)
    assert rows["gap"].end_utc == datetime(2025, 3, 9, 7, 0)
    assert not rows["bad"].valid and rows["bad"].end_utc is None
    assert not rows["none"].valid


def test_login_match_is_exact(spark):
    t = tables(spark, pseudonyms=[(1, "ada@example.edu"), (1, "ada2@example.edu"), (2, "ADA@example.edu")],
               requests=[("r1", "ada@example.edu", "2025-08-26", "2025-10-31"),
                         ("r2", "ada@example.edu ", "2025-08-26", "2025-10-31"),
                         ("r3", None, "2025-08-26", "2025-10-31")])
    rows = sorted(tuple(r) for r in scope.filter_subject(t.requests, t.pseudonyms).collect())
    assert rows == [("r1", 1)]
