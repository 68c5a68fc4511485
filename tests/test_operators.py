"""Distributed helpers checked against plain-Python brute force."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lmstrail.operators import components, lookups, numbering, ranges
from lmstrail.plans import insights
from lmstrail.sources.tables import SchemaMismatch, conform
from lmstrail.sources.schemas import WEB_LOGS

BASE = datetime(2025, 11, 1)


def test_number_rows_matches_row_number(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["r1", "r2", "r3"]), BASE + timedelta(minutes=rng.randint(0, 600)), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, i int")
    got = numbering.number_rows(df, ["g"], F.date_trunc("hour", "t"), [F.col("t"), F.col("i")]).collect()
    want = {}
    for g in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), 1):
            want[(g, r[2])] = pos
    assert {(r.g, r.i): r.position for r in got} == want


def test_range_counts_match_brute_force(spark):
    rng = random.Random(2)
    events = [(BASE + timedelta(seconds=rng.randint(0, 7200), microseconds=rng.randint(0, 999999)),) for _ in range(800)]
    events += [(None,)] + events[:30]
    ev = spark.createDataFrame(events, "t timestamp_ntz")
    spans = []
    for k in range(40):
        a = BASE + timedelta(seconds=rng.randint(-100, 7300))
        spans.append((f"q{k}", a, a + timedelta(seconds=rng.randint(0, 3000))))
    spans.append(("edge", events[0][0], events[1][0]))
    rg = spark.createDataFrame(spans, "k string, s timestamp_ntz, e timestamp_ntz")
    got = {r.k: r.rows for r in ranges.count_in_ranges(ev, "t", rg, "k", "s", "e").collect()}
    want = {k: sum(1 for (t,) in events if t is not None and s <= t < e) for k, s, e in spans}
    assert got == want


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 60), f"ip{rng.randint(1, 40)}") for _ in range(90)] + [(999, "solo")]
    df = spark.createDataFrame(edges, "user_id long, ip string")
    got = {r.user_id: (r.cluster_id, r.size) for r in components.bipartite_components(df, "user_id", "ip").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, ip in edges:
        parent[find(("u", u))] = find(("i", ip))
    groups = {}
    for u, _ in edges:
        groups.setdefault(find(("u", u)), set()).add(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == want


def test_approx_distinct_ips_within_five_percent(spark, sf_dir):
    est = {r.course_id: r.ips_estimate for r in insights.approx_distinct_ips_per_course(spark, sf_dir).collect()}
    logs = spark.read.parquet(f"{sf_dir}/lms_web_logs.parquet")
    exact = {r.course_id: r.n for r in logs.where("course_id is not null").groupBy("course_id").agg(
        F.count_distinct(F.when(F.col("remote_ip") != "", F.col("remote_ip"))).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * max(n, 1)


def test_match_distance_quantiles_are_near_exact_ranks(spark, sf_dir):
    from lmstrail.plans import evidence

    rows = [r for r in evidence.best_match(spark, sf_dir).collect() if r.log_time is not None]
    got = {r.match_tier: r for r in insights.approx_match_distance_quantiles(spark, sf_dir).collect()}
    for tier, r in got.items():
        values = sorted(x.distance_us / 1e6 for x in rows if x.match_tier == tier)
        assert r.keys == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * len(values)) <= 0.01 * len(values) + 1


def test_schema_mismatch_fails_the_read(spark):
    bad = spark.createDataFrame([("x", 1)], "timestamp string, user_id int")
    with pytest.raises(SchemaMismatch):
        conform(bad, WEB_LOGS, "web_logs")
    widened = spark.createDataFrame([(1, True)], "user_id int, flag boolean")
    from lmstrail.sources.schemas import struct

    out = conform(widened, struct("user_id bigint, flag int"))
    assert out.schema == struct("user_id bigint, flag int") and out.first() == (1, 1)


def test_chain_of_many_users_forms_one_cluster(spark):
    users = list(range(1100))
    rows = [(u, f"ip-{min(u, v)}") for u, v in zip(users, users[1:])] + [(v, f"ip-{min(u, v)}") for u, v in zip(users, users[1:])]
    df = spark.createDataFrame(rows, "user_id long, ip string")
    got = components.bipartite_components(df, "user_id", "ip").groupBy("cluster_id", "size").count().collect()
    assert [tuple(r) for r in got] == [(0, 1100, 1100)]


def test_lookup_deals_rows_without_a_key_over_all_tasks(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, ""), (4, "b"), (4, "b"), (5, "z")], "i int, k string")
    labels = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C")], "name string, label string")
    found = lookups.left_lookup(rows, "k", labels, "name")
    assert found.columns == ["i", "k", "label"]
    assert sorted((r.i, r.label or "") for r in found.collect()) == [(1, "A"), (2, ""), (3, ""), (4, "B"), (4, "B"), (5, "")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(k#\d+, _dealt#\d+L?", plan)


def test_range_counts_over_years_and_far_bounds(spark):
    times = [datetime(1999, 12, 31, 23, 59, 59), datetime(2000, 1, 1), datetime(2000, 3, 1, 5), datetime(2024, 2, 29, 1, 2)]
    spans = [("all", datetime(1, 1, 1), datetime(9999, 12, 31)), ("year", datetime(2000, 1, 1), datetime(2001, 1, 1)),
             ("none", datetime(2001, 1, 1), datetime(2024, 1, 1)), ("backwards", datetime(2025, 1, 1), datetime(1990, 1, 1))]
    events = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    wanted = spark.createDataFrame(spans, "k string, s timestamp_ntz, e timestamp_ntz")
    counted = ranges.count_in_ranges(events, "t", wanted, "k", "s", "e")
    assert {r.k: r.rows for r in counted.collect()} == {"all": 4, "year": 2, "none": 0, "backwards": 0}
    before = ranges.rows_before(events.toDF("_at"), wanted.select("s").toDF("_b"))
    assert "Window" not in before._jdf.queryExecution().executedPlan().toString()
