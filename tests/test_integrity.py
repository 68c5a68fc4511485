"""Quiz attempts and unusual sessions by hand-built rows, all made up."""

from lmstrail.plans import integrity
from tests.builders import at, log, tables

DAY = 86_400


def answer(seconds, **kw):
    return log(at(seconds), method="PUT", action="record_answer", **{"quiz_id": 5, **kw})


def finish(seconds, **kw):
    return log(at(seconds), method="POST", controller="quiz_submissions", action="complete", **{"quiz_id": 5, **kw})


def attempts(spark, logs):
    found = integrity.build_quiz_attempts(tables(spark, web_logs=logs)).collect()
    return {(r.user_id, r.quiz_id, r.started_at): tuple(r)[3:] for r in found}


def test_an_attempt_ends_at_a_finish_or_after_a_day_without_events(spark):
    found = attempts(spark, [
        answer(0, ip="b"), answer(0, ip="b"), answer(0, ip="a"), answer(60, ip=None), finish(60, ip=""),
        answer(61), answer(61 + DAY), answer(62 + 2 * DAY), answer(0, user_id=None), answer(0, quiz_id=None),
    ])
    assert found == {
        (1, 5, at(0)): (at(60), True, 3, ["a", "b"], 0),
        (1, 5, at(61)): (at(61 + DAY), False, 2, ["198.51.100.7"], 0),
        (1, 5, at(62 + 2 * DAY)): (at(62 + 2 * DAY), False, 1, ["198.51.100.7"], 0),
    }


def test_pages_opened_elsewhere_during_an_attempt(spark):
    pages = [log(at(s), url=f"/{s}", quiz_id=q, user_id=u) for s, q, u in [
        (-1, None, 1), (0, None, 1), (50, 5, 1), (50, 6, 1), (4000, None, 1), (4001, None, 1), (10, None, 2)]]
    found = attempts(spark, [answer(0), finish(4000), *pages, pages[1], log(at(9), method="get")])
    assert found == {(1, 5, at(0)): (at(4000), True, 1, ["198.51.100.7"], 3)}


def test_no_quizzes(spark):
    assert attempts(spark, [log(at(0))]) == attempts(spark, []) == {}


def test_a_session_from_elsewhere_stands_out(spark):
    def session(user, number, ip, agent):
        return log(at(number * DAY), user_id=user, session_id=f"{user}-{number}", ip=ip, agent=agent)

    logs = [session(user, n, f"10.0.{user}.1", f"agent-{user}") for user in (1, 2, 3) for n in range(8)]
    logs += [session(1, 8, "10.0.2.1", "agent-2"), session(4, 0, None, None), log(at(0), session_id=None)]
    scores = {r.session_id: r.score for r in integrity.score_sessions(tables(spark, web_logs=logs).web_logs).collect()}
    assert len(scores) == 26 and all(0 <= score <= 1 for score in scores.values())
    assert max(scores, key=scores.get) == "1-8"
    assert scores["4-0"] == 0.5
