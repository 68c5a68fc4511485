"""Summary report lines: the golden report, ordering rules and sinks."""

from datetime import datetime

from lmstrail.operators import scope
from tests.builders import T0, at, base_relations, submission, submit, tables


def golden_tables(spark):
    rel = base_relations()
    rel["courses"] = [(10, "SIS-10", "Biology"), (20, "SIS-20", "algebra")]
    rel["assignments"] = [(12, "Lab 1", "Course", 10), (30, "Quiz A", "Course", 20)]
    rel["enrollments"] = [(1, 10, "StudentEnrollment", "active"), (1, 20, "StudentEnrollment", "active")]
    rel["submissions"] = [
        submission(T0),
        submission(datetime(2025, 9, 2, 4, 5), assignment_id=30, kind="external_tool", state="graded", score=9.0),
    ]
    rel["web_logs"] = [submit(at(30), ip="198.51.100.7")]
    rel["geo_cache"] = [("198.51.100.7", "US", "", "Albany", "Example Net", "primary")]
    return tables(spark, **rel)


def test_strict_validation_fails_the_job(spark):
    import pytest
    from pyspark.errors import PySparkException

    t = tables(spark, requests=[("bad", "a", "2025-08-26", "2025-08-01")])
    with pytest.raises(PySparkException, match="invalid request bad: end is not after start"):
        scope.strict_check(scope.validate_requests(t.requests)).collect()
