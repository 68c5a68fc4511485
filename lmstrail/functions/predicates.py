"""Row predicates of submission forensics.

Every predicate returns true or false, never null: a null input makes that
test false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web routes that hand in work: controller, action and HTTP method values.
SUBMIT_CONTROLLERS = ["submissions", "assignment_submissions", "quiz_submissions"]
SUBMIT_ACTIONS = ["create", "update", "submit", "finish", "complete"]
SUBMIT_METHODS = ["POST", "PUT"]

# Submission states that mean the work was handed in.
REAL_STATES = ["submitted", "graded"]

# Submission types whose work happens in a third-party tool (compared lower-cased).
EXTERNAL_TOOL_TYPES = ["external_tool", "basic_lti_launch"]

ASSIGNMENT_URL_MARK = "/assignments/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_real_submission(state: Column | str = "workflow_state", kind: Column | str = "submission_type") -> Column:
    """Submitted or graded, with a known submission type."""
    return _false_if_null(_col(state).isin(REAL_STATES) & _col(kind).isNotNull())


def is_submit_route(
    controller: Column | str = "web_application_controller",
    action: Column | str = "web_application_action",
    method: Column | str = "http_method",
) -> Column:
    """A submit-type controller and action sent by POST or PUT (exact text)."""
    return _false_if_null(
        _col(controller).isin(SUBMIT_CONTROLLERS)
        & _col(action).isin(SUBMIT_ACTIONS)
        & _col(method).isin(SUBMIT_METHODS)
    )


def url_mentions_assignment(url: Column | str, assignment_id: Column | str, strict: bool = False) -> Column:
    """The url contains ``/assignments/<id>``.

    The loose form needs nothing after the id, so assignment 12 is mentioned
    by ``/assignments/123``. The strict form needs a non-digit or the end of
    the url after the id, at any of the places the mark occurs.
    """
    url_c, id_c = _col(url), _col(assignment_id)
    needle = F.concat(F.lit(ASSIGNMENT_URL_MARK), id_c.cast("string"))
    loose = _false_if_null(url_c.contains(needle))
    if not strict:
        return loose
    pattern = F.concat(F.lit(ASSIGNMENT_URL_MARK), id_c.cast("string"), F.lit("(?![0-9])"))
    return F.when(loose, _false_if_null(F.regexp_like(url_c, pattern))).otherwise(F.lit(False))


def refers_to_assignment(
    assignment_id: Column | str,
    log_assignment_id: Column | str = "log_assignment_id",
    context_type: Column | str = "context_type",
    context_id: Column | str = "context_id",
    url: Column | str = "url",
    strict_url: bool = False,
) -> Column:
    """The web request names the assignment by id, by context, or by url."""
    aid = _col(assignment_id)
    by_id = _false_if_null(_col(log_assignment_id) == aid)
    by_context = _false_if_null((_col(context_type) == "Assignment") & (_col(context_id) == aid))
    by_url = url_mentions_assignment(url, aid, strict=strict_url)
    return by_id | by_context | by_url


def named_assignments(
    id_lengths: list[int],
    log_assignment_id: Column | str = "log_assignment_id",
    context_type: Column | str = "context_type",
    context_id: Column | str = "context_id",
    url: Column | str = "url",
    strict_url: bool = False,
) -> Column:
    """The ids for which :func:`refers_to_assignment` holds, as an array.

    A url loosely mentions every id that the digits after ``/assignments/``
    start with; only ids of the given lengths in characters are looked for.
    """
    after_mark = F.regexp_extract_all(_col(url), F.lit(f"{ASSIGNMENT_URL_MARK}(-?[0-9]+)"), F.lit(1))
    if not strict_url:
        starts = F.array(*[F.lit(n) for n in sorted(id_lengths)]) if id_lengths else F.array().cast("array<int>")
        after_mark = F.flatten(F.transform(after_mark, lambda digits: F.transform(
            F.filter(starts, lambda n: n <= F.length(digits)), lambda n: F.substring(digits, F.lit(1), n))))
    written_ids = F.filter(after_mark, lambda text: text.rlike("^(0|-?[1-9][0-9]*)$"))
    in_url = F.coalesce(F.transform(written_ids, lambda text: text.try_cast("long")), F.array().cast("array<long>"))
    in_context = F.when(_col(context_type) == "Assignment", _col(context_id))
    return F.array_distinct(F.array_compact(F.concat(in_url, F.array(_col(log_assignment_id), in_context))))


def named_assignment(
    assignment_id: Column | str = "assignment_id",
    context_type: Column | str = "web_application_context_type",
    context_id: Column | str = "web_application_context_id",
    url: Column | str = "url",
) -> Column:
    """The one assignment that a web request is about: by id, else by context, else the first in its url."""
    in_url = F.regexp_extract(_col(url), f"{ASSIGNMENT_URL_MARK}([0-9]+)", 1).try_cast("long")
    return F.coalesce(_col(assignment_id), F.when(_col(context_type) == "Assignment", _col(context_id)), in_url)


def evidence_tier(submit_route: Column, refers: Column, participated: Column | str = "participated") -> Column:
    """1 for a submit route that refers to the assignment, 2 for a
    participation that refers to it, 3 otherwise (including no log)."""
    took_part = _false_if_null(_col(participated) == 1)
    return (
        F.when(submit_route & refers, F.lit(1))
        .when(took_part & refers, F.lit(2))
        .otherwise(F.lit(3))
    )


def is_external_tool(kind: Column | str = "submission_type") -> Column:
    """The submission ran in a third-party tool; false for a null type."""
    return _false_if_null(F.lower(_col(kind)).isin(EXTERNAL_TOOL_TYPES))
