"""Institution-wide analytics built on the forensic match and the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.functions import predicates, times
from lmstrail.operators import components, context, geo, matching
from lmstrail.plans import forensics
from lmstrail.sources.tables import LmsTables


def _institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forensics.build_institution_forensics(LmsTables.from_dir(spark, tables_dir))


def match_tier_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: submissions by evidence (submit route, participation,
    nearby request, no request)."""
    rows = _institution(spark, tables_dir)
    has_log = F.col("log_time").isNotNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return rows.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        count_if(F.col("match_tier") == 1).alias("tier1"),
        count_if(F.col("match_tier") == 2).alias("tier2"),
        count_if((F.col("match_tier") == 3) & has_log).alias("tier3_nearby"),
        count_if(~has_log).alias("no_log"),
    )


def unmatched_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placed real submissions with no web request in their band."""
    rows = _institution(spark, tables_dir).where(F.col("log_time").isNull())
    return rows.groupBy("user_id", "assignment_id", "submitted_at", "attempt", "course_id").agg(
        F.min("submission_type").alias("submission_type")
    )


def tier1_ips(rows: DataFrame) -> DataFrame:
    """Submit-route matches that carry a usable IP."""
    return rows.where((F.col("match_tier") == 1) & geo.usable_ip("ip_at_submit"))


def shared_ip_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments submitted by two or more students from the same IP."""
    rows = tier1_ips(_institution(spark, tables_dir))
    # one row per (assignment, ip, user) before collecting user lists
    per_user = rows.groupBy("assignment_id", "ip_at_submit", "user_id").agg(
        F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at")
    )
    grouped = per_user.groupBy("assignment_id", "ip_at_submit").agg(
        F.count(F.lit(1)).alias("users"),
        F.array_sort(F.collect_list("user_id")).alias("user_ids"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    return grouped.where(F.col("users") >= 2)


def shared_ip_user_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users linked, directly or through others, by a shared submit IP."""
    rows = tier1_ips(_institution(spark, tables_dir))
    edges = rows.select("user_id", F.col("ip_at_submit").alias("ip")).distinct()
    return components.bipartite_components(edges, "user_id", "ip")


def submission_ip_switch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submit-route matches from an IP that no other request of the same user
    and browser session used, while that session used other IPs.

    One row per real, placed submission key whose best match is tier 1 with a
    usable IP and a session. ``session_requests`` and ``session_ips`` describe
    the whole session. The check is an anti-join on (session, user, ip) with
    the matched request's time excluded, plus per-session aggregates, so no
    session is ever collected into one row.
    """
    t = LmsTables.from_dir(spark, tables_dir)
    real = matching.real_submissions(t.submissions)
    placed = context.join_active_enrollment(
        context.course_context(real, t.assignments, t.courses), t.enrollments, one_row=True
    )
    matches = matching.best_match(matching.submission_keys(placed), t.web_logs).where(
        (F.col("match_tier") == 1) & geo.usable_ip("remote_ip") & F.col("session_id").isNotNull()
    )
    logs = t.web_logs.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
    others = logs.select(
        F.col("session_id").alias("_s"), F.col("user_id").alias("_u"), F.col("remote_ip").alias("_ip"),
        F.col("timestamp").alias("_t"),
    )
    cond = [
        matches["session_id"] == others["_s"],
        matches["user_id"] == others["_u"],
        matches["remote_ip"] == others["_ip"],
        matches["log_time"] != others["_t"],
    ]
    lone = matches.join(others, cond, "left_anti")
    sessions = logs.groupBy("session_id", "user_id").agg(
        F.count(F.lit(1)).alias("session_requests"),
        F.count_distinct(F.when(geo.usable_ip("remote_ip"), F.col("remote_ip"))).alias("session_ips"),
    )
    return (
        lone.join(sessions, ["session_id", "user_id"], "inner")
        .where(F.col("session_ips") >= 2)
        .select(
            "user_id", "assignment_id", "submitted_at", "session_id", F.col("remote_ip").alias("ip_at_submit"),
            "log_time", "session_requests", "session_ips",
        )
    )


OPEN_LOOKBACK_SECONDS = 24 * 3600


def submit_without_open(spark: SparkSession, tables_dir: str, lookback_s: int = OPEN_LOOKBACK_SECONDS) -> DataFrame:
    """Submit-route matches with no earlier request opening the assignment."""
    return build_submit_without_open(LmsTables.from_dir(spark, tables_dir), lookback_s)


def build_submit_without_open(t: LmsTables, lookback_s: int = OPEN_LOOKBACK_SECONDS) -> DataFrame:
    """Submit-route matches with no earlier request opening the assignment.

    For each placed real submission key whose best match is tier 1, looks
    for a GET request of the same user in the ``lookback_s`` seconds before
    the matched submit request (strictly before it) that refers to the
    assignment by id, by context or by url. Keys with none are returned.
    The look-back is the same bucketed band join as the match (centred on
    the middle of the look-back), followed by an anti-join on the key.
    """
    real = matching.real_submissions(t.submissions)
    placed = context.join_active_enrollment(
        context.course_context(real, t.assignments, t.courses), t.enrollments, one_row=True
    )
    tier1 = matching.best_match(matching.submission_keys(placed), t.web_logs).where(F.col("match_tier") == 1)
    half = lookback_s // 2
    anchors = tier1.select(
        *matching.KEY,
        F.col("log_time").alias("submit_time"),
        times.shift_seconds("log_time", -half).alias("_middle"),
    )
    opens = matching.log_candidates(t.web_logs).where(F.col("http_method") == "GET")
    pairs = matching.band_pairs(anchors, opens, anchor_time="_middle", event_time="log_time", tolerance_s=half)
    opened = pairs.where(
        (F.col("log_time") < F.col("submit_time")) & predicates.refers_to_assignment("assignment_id")
    ).select(*matching.KEY).distinct()
    return tier1.join(opened, matching.KEY, "left_anti").select(
        *matching.KEY, "log_time", F.col("remote_ip").alias("ip_at_submit"), F.col("url").alias("url_at_submit")
    )


def session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (session, user): requests, distinct IPs, first and last time."""
    logs = LmsTables.from_dir(spark, tables_dir).web_logs.where(F.col("session_id").isNotNull())
    return logs.groupBy("session_id", "user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(F.when(geo.usable_ip("remote_ip"), F.col("remote_ip"))).alias("ips"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def course_activity_daily(spark: SparkSession, tables_dir: str, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Per course and local calendar day: requests, users, participations."""
    logs = LmsTables.from_dir(spark, tables_dir).web_logs.where(F.col("course_id").isNotNull())
    return logs.groupBy(
        "course_id", F.to_date(times.to_local("timestamp", zone)).alias("local_date")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_id").alias("users"),
        F.sum(F.when(F.col("participated") == 1, 1).otherwise(0)).cast("long").alias("participations"),
    )


def approx_distinct_ips_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched number of distinct usable IPs per course, exact for small courses."""
    logs = LmsTables.from_dir(spark, tables_dir).web_logs.where(F.col("course_id").isNotNull())
    return logs.groupBy("course_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(geo.usable_ip("remote_ip"), F.col("remote_ip")), F.lit(14))).alias(
            "ips_estimate"
        )
    )


def approx_match_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of best-match distance per tier."""
    t = LmsTables.from_dir(spark, tables_dir)
    keys = matching.submission_keys(matching.real_submissions(t.submissions))
    m = matching.best_match(keys, t.web_logs).where(F.col("log_time").isNotNull())
    q = F.percentile_approx(F.col("distance_us") / F.lit(1e6), [0.5, 0.9, 0.99], 10000)
    return m.groupBy("match_tier").agg(F.count(F.lit(1)).alias("keys"), q.alias("_q")).select(
        "match_tier", "keys", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
