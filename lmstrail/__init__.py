"""Spark-native auditing of learning-platform web logs and submissions.

The package turns raw platform extracts (web requests, submissions, logins,
courses, enrollments, landed IP-location responses) into audit results:
per-subject activity timelines, submission forensics that match each
submission to the web request that best explains it, IP geolocation, and
course-grouped summary reports. Every job is a lazy Spark DataFrame plan, so
one run can audit one person or a whole institution.

Layout:

- ``sources``   declared schemas, table readers, JDBC reader, file sinks and
                atomic batch stores
- ``functions`` column expressions (time zones, predicates, JSON, text)
- ``operators`` DataFrame -> DataFrame building blocks (scoping, band join,
                ranking, geolocation, report lines, distributed numbering)
- ``plans``     end-to-end jobs that read a folder of tables
- ``streaming`` Structured Streaming versions of the dedup, match, geo and
                count jobs
"""

from lmstrail.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
