"""Whole audits over small hand-built tables: scope, activity, exports, caches."""

import csv
import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lmstrail.operators import geo, scope
from lmstrail.plans import  forensics
from lmstrail.sources.tables import LmsTables
from tests.builders import at, base_relations, log, submission, submit, tables

PRIMARY = '{"country": "US", "region": "NY", "city": "Albany", "org": "Net"}'


def utc(*parts):
    return datetime(*parts)


def test_time_bounds_reach_the_scan(spark, small_dir):
    logs = LmsTables.from_dir(spark, small_dir).web_logs
    bounded = scope.bounded(logs, "timestamp", (0, 1_756_700_000_000_000))
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp,1970-01-01T00:00" in plan


def test_submission_rows_multiply_and_are_counted_without_a_match(spark):
    relations = base_relations() | {
        "pseudonyms": [(1, "ada@example.edu")] * 2,
        "enrollments": [(1, 10, "StudentEnrollment", "active")] * 3,
        "submissions": [submission(at(0)), submission(at(0), attempt=2), submission(at(9), state="unsubmitted")],
        "web_logs": [submit(at(1))],
    }
    t = tables(spark, **relations)
    assert forensics.forensic_rows(t).count() == 2 * 3 * 2 * 2
    placed = forensics.placed_submissions(t, scope.validated_requests(t.requests))
    assert placed.agg(F.sum(F.expr(forensics.COPIES))).first()[0] == 24


def test_text_after_a_provider_object_makes_it_unusable(spark):
    # made-up malformed bodies
    bad = [PRIMARY + " junk", PRIMARY + "}", PRIMARY + PRIMARY, PRIMARY + "] x", PRIMARY + ',"b":1', PRIMARY + "," + PRIMARY]
    fallback = '{"success": true, "country_code": "CA"}'
    rows = [(f"ip{i}", "primary", 200, body) for i, body in enumerate(bad)] + [("good", "primary", 200, f" {PRIMARY}\n")]
    rows += [(f"ip{i}", "fallback", 200, fallback) for i in range(len(bad))] + [("x", "fallback", 200, fallback + " junk")]
    t = tables(spark, geo_responses=rows)
    found = {r.ip: r.accepted for r in geo.normalize_primary(t.geo_responses).collect()}
    assert found == {f"ip{i}": False for i in range(len(bad))} | {"good": True}
    assert [r.accepted for r in geo.normalize_fallback(t.geo_responses).where("ip = 'x'").collect()] == [False]
    ips = spark.createDataFrame([("ip0",)], "ip string")
    assert geo.resolve_from_responses(ips, t.geo_responses).first().provider == "fallback"
