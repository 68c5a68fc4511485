"""The tiered nearest-event match on hand-built cases and against brute force."""

import random
from datetime import timedelta

import pytest

from lmstrail.operators import matching
from lmstrail.plans import forensics
from tests.builders import T0, at, base_relations, log, submission, submit, tables


def best(spark, logs, subs=None):
    rel = base_relations()
    rel["web_logs"] = logs
    rel["submissions"] = subs or [submission(T0)]
    t = tables(spark, **rel)
    keys = matching.submission_keys(matching.real_submissions(t.submissions))
    return {(r.user_id, r.assignment_id, r.submitted_at): r for r in matching.best_match(keys, t.web_logs).collect()}


def only(result):
    assert len(result) == 1
    return next(iter(result.values()))


def test_no_log_gives_tier_3_with_null_log(spark):
    r = only(best(spark, []))
    assert r.match_tier == 3 and r.log_time is None and r.remote_ip is None


def test_tier_beats_distance_even_for_failed_post(spark):
    logs = [submit(at(19 * 60), status=500), log(at(60), participated=1, controller="assignments",
            context_type="Assignment", context_id=12), log(at(1))]
    r = only(best(spark, logs))
    assert r.match_tier == 1 and r.log_time == at(19 * 60) and r.http_status == 500


def test_participation_beats_submit_route_sent_by_get(spark):
    logs = [log(at(600), participated=1, controller="assignments", context_type="Assignment", context_id=12),
            log(at(1), method="GET", controller="submissions", action="create", assignment_id=12)]
    r = only(best(spark, logs))
    assert r.match_tier == 2 and r.log_time == at(600)


def test_equal_distance_takes_the_earlier_log(spark):
    r = only(best(spark, [log(at(5), url="/b"), log(at(-5), url="/a")]))
    assert r.log_time == at(-5)


def test_fractions_of_a_second_count(spark):
    r = only(best(spark, [log(at(-0.9)), log(at(0.2))]))
    assert r.log_time == at(0.2) and r.distance_us == 200_000


def test_band_edges_are_inclusive_to_the_microsecond(spark):
    inside = best(spark, [log(at(1200))])
    assert only(inside).log_time == at(1200)
    outside = best(spark, [log(at(1200) + timedelta(microseconds=1)), log(at(-1200) - timedelta(microseconds=1))])
    assert only(outside).log_time is None


def test_other_users_never_match(spark):
    r = only(best(spark, [submit(at(0), user_id=2)]))
    assert r.log_time is None


def test_url_prefix_matches_loosely_but_not_strictly(spark):
    rel = base_relations()
    rel["web_logs"] = [submit(at(30), assignment_id=None, url="/courses/10/assignments/123")]
    rel["submissions"] = [submission(T0)]
    t = tables(spark, **rel)
    keys = matching.submission_keys(matching.real_submissions(t.submissions))
    assert matching.best_match(keys, t.web_logs).first().match_tier == 1
    assert matching.best_match(keys, t.web_logs, strict_url=True).first().match_tier == 3


def test_attempts_sharing_a_key_share_one_match(spark):
    rel = base_relations()
    rel["web_logs"] = [submit(at(3))]
    rel["submissions"] = [submission(T0, attempt=1), submission(T0, attempt=2)]
    rows = forensics.forensic_rows(tables(spark, **rel)).collect()
    assert sorted(r.attempt for r in rows) == [1, 2]
    assert {r.log_time for r in rows} == {at(3)}


def test_fanout_follows_enrollments_and_squared_logins(spark):
    rel = base_relations()
    rel["pseudonyms"] = [(1, "ada@example.edu"), (1, "ada@example.edu")]
    rel["enrollments"] = [(1, 10, "StudentEnrollment", "active")] * 2
    rel["submissions"] = [submission(T0)]
    t = tables(spark, **rel)
    assert forensics.forensic_rows(t).count() == 8
    assert forensics.forensic_rows(t, collapse_fanout=True).count() == 1


def test_unplaced_submissions_are_dropped(spark):
    rel = base_relations()
    rel["assignments"] = [(12, "Lab 1", "Course", 10), (13, "Group work", "Group", 10)]
    rel["enrollments"] = [(1, 10, "StudentEnrollment", "completed"), (1, 10, "TeacherEnrollment", "active")]
    rel["submissions"] = [submission(T0), submission(T0, assignment_id=13), submission(T0, assignment_id=99),
                          submission(T0, state="pending_review"), submission(T0, kind=None)]
    assert forensics.forensic_rows(tables(spark, **rel)).count() == 0


def test_match_may_lie_outside_the_request_range(spark):
    rel = base_relations()
    start = at(0, base=T0.replace(month=8, day=26, hour=4))
    rel["submissions"] = [submission(start)]
    rel["web_logs"] = [submit(start - timedelta(minutes=10))]
    rows = forensics.forensic_rows(tables(spark, **rel)).collect()
    assert len(rows) == 1 and rows[0].match_tier == 1


def _brute_force(subs, logs):
    """Best match by scanning every log for every key, in plain Python."""
    out = {}
    for s in subs:
        key = (s[0], s[1], s[3])
        if not (s[4] in ("submitted", "graded") and s[5] is not None):
            continue
        cands = []
        for lg in logs:
            if lg[1] != s[0] or lg[0] is None or s[3] is None:
                continue
            d = abs((lg[0] - s[3]) / timedelta(microseconds=1))
            if d > 20 * 60 * 1e6:
                continue
            refers = lg[12] == s[1] or (lg[10] == "Assignment" and lg[11] == s[1]) or (
                lg[7] is not None and f"/assignments/{s[1]}" in lg[7])
            route = lg[8] in ("submissions", "assignment_submissions", "quiz_submissions") and lg[9] in (
                "create", "update", "submit", "finish", "complete") and lg[4] in ("POST", "PUT")
            tier = 1 if route and refers else 2 if lg[17] == 1 and refers else 3
            cands.append((tier, d))
        out[key] = min(cands) if cands else (3, None)
    return out


def test_bucketed_match_equals_brute_force(spark):
    rng = random.Random(7)
    logs, subs = [], []
    for i in range(400):
        ts = at(rng.randint(-4000, 4000) + rng.random())
        kind = rng.random()
        user = rng.choice([1, 2, 3])
        aid = rng.choice([12, 13, 123])
        if kind < 0.3:
            logs.append(submit(ts, user_id=user, assignment_id=rng.choice([aid, None]),
                               url=rng.choice(["/submit", f"/assignments/{aid}"])))
        elif kind < 0.5:
            logs.append(log(ts, user_id=user, participated=1, context_type="Assignment", context_id=aid))
        else:
            logs.append(log(ts, user_id=rng.choice([user, None])))
    for i in range(120):
        subs.append(submission(at(rng.randint(-3000, 3000)), user_id=rng.choice([1, 2, 3, 4]),
                               assignment_id=rng.choice([12, 13, 123]),
                               state=rng.choice(["submitted", "graded", "unsubmitted"]),
                               kind=rng.choice(["online_upload", None])))
    rel = base_relations()
    rel["web_logs"], rel["submissions"] = logs, subs
    t = tables(spark, **rel)
    keys = matching.submission_keys(matching.real_submissions(t.submissions))
    got = {(r.user_id, r.assignment_id, r.submitted_at): (r.match_tier, r.distance_us)
           for r in matching.best_match(keys, t.web_logs).collect()}
    want = _brute_force(subs, logs)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        if want[k][1] is None:
            assert got[k][1] is None
        else:
            assert got[k][1] == round(want[k][1])


def test_results_ignore_input_order(spark):
    logs = [submit(at(i * 37), assignment_id=12) for i in range(-20, 20)] + [log(at(i * 11)) for i in range(-50, 50)]
    subs = [submission(at(i * 61)) for i in range(-10, 10)]
    a = best(spark, logs, subs)
    b = best(spark, list(reversed(logs)), list(reversed(subs)))
    assert {k: (v.match_tier, v.log_time) for k, v in a.items()} == {k: (v.match_tier, v.log_time) for k, v in b.items()}


def test_plan_has_no_cartesian_product_or_python_udf_and_limits_windows(spark):
    rel = base_relations()
    rel["web_logs"] = [submit(at(3))]
    rel["submissions"] = [submission(T0)]
    t = tables(spark, **rel)
    plan = forensics.build_institution_forensics(t)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_submit_without_open_lookback_edges(spark):
    from lmstrail.plans import insights

    day = 24 * 3600
    cases = {
        12: [log(at(-day), controller="assignments", url="/courses/10/assignments/12")],  # exactly 24 h before
        13: [log(at(-day - 1), controller="assignments", assignment_id=13)],  # just outside
        14: [log(at(0), controller="assignments", assignment_id=14)],  # same instant as the submit
        15: [log(at(-60), method="POST", controller="assignments", assignment_id=15)],  # not a GET
    }
    rel = base_relations()
    rel["assignments"] = [(a, f"A{a}", "Course", 10) for a in cases]
    rel["submissions"] = [submission(T0, assignment_id=a) for a in cases]
    rel["web_logs"] = [submit(at(0), assignment_id=a) for a in cases] + [r for rows in cases.values() for r in rows]
    got = {r.assignment_id for r in insights.build_submit_without_open(tables(spark, **rel)).collect()}
    assert got == {13, 14, 15}


def listed_best(keys, logs, strict):
    """The best match by ranking every candidate pair."""
    pairs = matching.with_evidence(matching.band_pairs(keys, matching.log_candidates(logs)), strict)
    found = matching.top_candidate(pairs).withColumnRenamed("tier", "match_tier")
    return {tuple(r) for r in found.select(*matching.KEY, *matching.MATCH_COLUMNS).collect()}


@pytest.mark.parametrize("strict", [False, True])
def test_match_equals_ranking_every_pair(spark, strict):
    rng = random.Random(11)
    ids = [1, 12, 123, 1234, 77, 0]
    urls = ["/courses/10", None, *[f"/courses/10/assignments/{i}" for i in (12, 123, 12345, "012", 77, "-1")],
            "/assignments/12/assignments/77?a", "/assignments/" + "9" * 30]
    # made-up requests crowded into an hour, many at the same instant
    logs = [log(at(rng.choice([rng.randint(0, 4000), 600 * rng.randint(0, 6)])), user_id=rng.randint(1, 3), url=rng.choice(urls),
                method=rng.choice(["GET", "POST"]), controller=rng.choice(["submissions", "courses"]), action=rng.choice(["create", "show"]),
                assignment_id=rng.choice([None, None, *ids]), participated=rng.choice([0, 1, None]), ip=str(rng.randint(1, 9)),
                context_type=rng.choice([None, "Assignment", "Course"]), context_id=rng.choice([None, *ids])) for _ in range(700)]
    subs = [submission(at(rng.choice([rng.randint(-1500, 6000), 600 * rng.randint(0, 6)])), user_id=rng.randint(1, 4),
                       assignment_id=rng.choice(ids)) for _ in range(150)]
    t = tables(spark, web_logs=logs, submissions=subs)
    keys = matching.submission_keys(t.submissions)
    found = [tuple(r) for r in matching.best_match(keys, t.web_logs, strict_url=strict).collect()]
    assert len(found) == keys.count()
    assert {r for r in found if r[3] is not None} == listed_best(keys, t.web_logs, strict)


def test_a_crowded_band_makes_no_pairs(spark):
    """Made-up robot: 20,000 requests and 500 submissions within twenty minutes are ten million pairs."""
    logs = spark.range(20_000).selectExpr("*", "timestamp_ntz'2025-09-01 16:00:00' + make_dt_interval(0, 0, 0, id * 0.05) AS timestamp")
    t = tables(spark, web_logs=[log(T0, user_id=1)])
    logs = t.web_logs.drop("timestamp").crossJoin(logs.drop("id")).select(*t.web_logs.columns)
    keys = matching.submission_keys(tables(spark, submissions=[submission(at(i), assignment_id=i) for i in range(500)]).submissions)
    matches = matching.best_match(keys, logs)
    assert matches.where("distance_us = 0").count() == 500
