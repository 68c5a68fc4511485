"""Log gaps, omitted submissions, travel and last participation by hand-built rows, all made up."""

from datetime import datetime, timedelta

import pytest

from lmstrail.operators import geo
from lmstrail.plans import coursework, coverage, participation, travel
from tests.builders import at, base_relations, log, submission, submit, tables

MINUTE = 60


def gaps(spark, log_seconds, submission_seconds=()):
    t = tables(spark, web_logs=[log(at(s), user_id=None) for s in log_seconds],
               submissions=[submission(at(s)) for s in submission_seconds] + [submission(None), submission(at(0), state="deleted")])
    return {(r.gap_start, r.gap_end): r.submissions for r in coverage.build_log_coverage_gaps(t).collect()}


def test_gaps_lie_between_neighbours_across_slices_and_days(spark):
    two_days = 2 * 86_400
    first, last = at(0), at(two_days + 41 * MINUTE)
    found = gaps(spark, [0, 40 * MINUTE, 40 * MINUTE, two_days, two_days + 41 * MINUTE],
                 [60 * MINUTE, 60 * MINUTE + 1e-6, 3 * 3600, two_days - 20 * MINUTE, two_days - 21 * MINUTE])
    # exactly 40 minutes are no gap, and the limits of the tolerance still see a log
    assert found == {(None, first): 0, (at(40 * MINUTE), at(two_days)): 3, (at(two_days), last): 0, (last, None): 0}


def test_an_empty_log_is_one_gap(spark):
    assert gaps(spark, [], [0, 5]) == {(None, None): 2}


@pytest.mark.parametrize("seconds", [range(0, 86_400, 1200), range(7, 90_000, 2399)])
def test_a_steady_log_has_no_inner_gap(spark, seconds):
    assert set(gaps(spark, seconds)) == {(None, at(seconds[0])), (at(seconds[-1]), None)}


def test_each_rule_of_omission(spark):
    relations = base_relations()
    relations["assignments"] = [(12, "Lab", "Course", 10), (13, "Group work", "Group", 10), (14, "Lost", "Course", 99)]
    relations["enrollments"] += [(1, 10, "StudentEnrollment", "active"), (2, 10, "StudentEnrollment", "active"),
                                 (3, 10, "StudentEnrollment", "completed")]
    cases = {
        "not_handed_in": submission(at(0), state="unsubmitted"), "no_time": submission(None),
        "no_assignment": submission(at(1), assignment_id=77), "not_in_course": submission(at(2), assignment_id=13),
        "no_course": submission(at(3), assignment_id=14), "not_active_student": submission(at(4), user_id=3),
        "no_login": submission(at(5), user_id=2),
    }
    rows = [*cases.values(), cases["no_login"], submission(at(6))]
    found = coverage.build_omitted_submissions(tables(spark, **relations, submissions=rows)).collect()
    assert sorted(r.reason for r in found) == sorted([*cases, "no_login"])
    assert {r.reason: r.submitted_at for r in found} == {reason: row[3] for reason, row in cases.items()}


def primary(ip, loc):
    return (ip, "primary", 200, '{"loc": %s}' % loc)


def test_travel_compares_neighbours_only(spark):
    responses = [
        primary("york", '"40.7,-74.0"'), primary("paris", '"48.9, 2.4"'), primary("newark", '"40.7,-74.2"'),
        primary("nowhere", '"91,0"'), primary("word", '"here"'), primary("list", "[1, 2]"),
        ("rome", "primary", 429, "{}"), ("rome", "fallback", 200, '{"success": true, "latitude": 41.9, "longitude": 12.5}'),
        ("text", "fallback", 200, '{"success": true, "latitude": "41.9", "longitude": 12.5}'),
    ]
    logs = [log(at(s), user_id=u, ip=ip) for u, s, ip in [
        (1, 0, "york"), (1, 0, "york"), (1, 10, "nowhere"), (1, 20, "word"), (1, 3600, "paris"), (1, 3600, "rome"),
        (1, 3610, "text"), (1, 90_000, "york"), (2, 0, "york"), (2, 1, "newark"), (None, 0, "york"), (None, 1, "paris")]]
    t = tables(spark, web_logs=logs, geo_responses=responses)
    positions = geo.positions(t.geo_responses)
    assert {r.ip for r in positions.collect()} == {"york", "paris", "newark", "rome"}
    found = {(r.from_ip, r.to_ip): r for r in travel.impossible_moves(t.web_logs, positions).collect()}
    assert set(found) == {("york", "paris"), ("paris", "rome")}
    assert found["york", "paris"].distance_km == pytest.approx(5849, rel=0.01)
    assert found["paris", "rome"].to_time == found["paris", "rome"].from_time == at(3600)


def test_last_participation(spark):
    relations = base_relations()
    relations["enrollments"] = [(u, 10, "StudentEnrollment", "deleted") for u in (1, 1, 2, 3)] + [(4, 10, "TeacherEnrollment", "active")]
    night = datetime(2025, 9, 3, 3, 0)
    t = tables(spark, **relations, submissions=[
        submission(at(0)), submission(night + timedelta(days=9), kind="external_tool"), submission(None, user_id=2)],
        web_logs=[log(night, participated=1), log(night + timedelta(hours=5), participated=0), log(night, user_id=4, participated=1)])
    found = {r.user_id: (r.last_at, r.last_date) for r in participation.build_last_academic_activity(t).collect()}
    assert found == {1: (night, (night - timedelta(days=1)).date()), 2: (None, None), 3: (None, None)}


def test_lost_submissions_and_what_was_recorded(spark):
    """Made-up submit requests: explained, too early, deleted later, to another assignment, and naming none."""
    logs = [submit(at(0)), submit(at(0)), submit(at(-1300), status=500), submit(at(9000), assignment_id=None, url="/assignments/x/assignments/013"),
            submit(at(9000), assignment_id=None, context_type="Assignment", context_id=14, url="/assignments/12"),
            submit(at(9000), assignment_id=None), submit(at(0), user_id=None), log(at(9000), assignment_id=12)]
    subs = [submission(at(1200)), submission(at(-1300), state="unsubmitted", assignment_id=99),
            submission(at(9000), assignment_id=13, state="deleted"), submission(at(9001), assignment_id=13, state="pending_review")]
    found = coursework.build_lost_submissions(tables(spark, web_logs=logs, submissions=subs)).collect()
    assert {(r.timestamp, r.assignment_id, r.http_status, tuple(r.states)) for r in found} == {
        (at(-1300), 12, 500, ()), (at(9000), 13, 200, ("deleted", "pending_review")), (at(9000), 14, 200, ())}
    assert len(found) == 3


def test_coursework_shows_missing_work(spark):
    relations = base_relations()
    relations["assignments"] = [(i, "Lab", "Course", 10) for i in (12, 13, 14)] + [(15, "Lab", "Group", 10), (16, "Lab", "Course", 77)]
    relations["enrollments"] = [(1, 10, "StudentEnrollment", "active")] * 2 + [(1, 77, "StudentEnrollment", "active"), (2, 10, "StudentEnrollment", "invited")]
    t = tables(spark, **relations, submissions=[submission(None), submission(at(5)), submission(at(3), assignment_id=13, state="deleted")],
               web_logs=[log(at(9), url="/assignments/13"), log(at(7), assignment_id=13, status=404), submit(at(1), assignment_id=13)])
    found = {r.assignment_id: tuple(r)[3:] for r in coursework.build_coursework_status(t).collect()}
    assert found == {12: (None, True, at(5)), 13: (at(7), False, None), 14: (None, False, None)}


def test_study_time_belongs_to_the_request_before(spark):
    """Made-up requests around a New York midnight between two weeks, one instant shared by two courses."""
    sunday_night = datetime(2025, 9, 8, 3, 59, 50)
    seconds = [(0, 10), (20, None), (20, 11), (1220, 10), (2421, 10)]
    logs = [log(sunday_night + timedelta(seconds=s), course_id=c) for s, c in seconds] * 2
    found = {(r.course_id, r.week_start.day): r.active_us for r in participation.build_study_time(tables(spark, web_logs=logs)).collect()}
    assert found == {(10, 1): 20_000_000, (11, 8): 1_200_000_000, (10, 8): 0}
