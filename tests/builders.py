"""Small in-memory tables for hand-built cases.

Every relation not given is an empty table with its declared schema, so a
test only spells out the rows that matter.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from lmstrail.sources.schemas import RELATIONS
from lmstrail.sources.tables import LmsTables

T0 = datetime(2025, 9, 1, 16, 0, 0)


def at(seconds: float = 0, base: datetime = T0) -> datetime:
    return base + timedelta(seconds=seconds)


def log(ts, user_id=1, method="GET", controller="courses", action="show", url="/courses/10", status=200,
        ip="198.51.100.7", assignment_id=None, participated=0, context_type=None, context_id=None, course_id=10,
        session_id="s1", agent="agent-0", quiz_id=None, conversation_id=None, discussion_id=None):
    return (ts, user_id, ip, agent, method, status, session_id, url, controller, action, context_type, context_id,
            assignment_id, quiz_id, conversation_id, discussion_id, course_id, participated)


def submit(ts, assignment_id=12, **kw):
    kw.setdefault("url", "/submit")
    return log(ts, method="POST", controller="submissions", action="create", assignment_id=assignment_id, **kw)


def submission(ts, user_id=1, assignment_id=12, attempt=1, state="submitted", kind="online_upload", score=None,
               graded_at=None):
    return (user_id, assignment_id, attempt, ts, state, kind, score, graded_at)


def base_relations():
    """Ada (user 1) actively enrolled in Biology (course 10), assignment 12."""
    return {
        "pseudonyms": [(1, "ada@example.edu")],
        "courses": [(10, "SIS-10", "Biology")],
        "assignments": [(12, "Lab 1", "Course", 10)],
        "enrollments": [(1, 10, "StudentEnrollment", "active")],
        "requests": [("r1", "ada@example.edu", "2025-08-26", "2025-10-31")],
    }


def tables(spark, **relations) -> LmsTables:
    frames = {}
    for name, schema in RELATIONS.items():
        rows = relations.get(name, [])
        frames[name] = spark.createDataFrame(rows, schema)
    return LmsTables(spark, "in-memory", frames)
