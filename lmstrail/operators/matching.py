"""Band join and the tiered nearest-event match.

A submission is explained by the web requests of the same user within a
tolerance band (20 minutes either side by default, both ends inclusive).
Candidates are graded by evidence tier and then by time distance; tier beats
distance, so this is not an as-of join.

Scaling. The match never lists the candidates of a submission. For each tier
it finds the nearest log before and after by merging submissions and logs in
order of time (see :mod:`lmstrail.operators.nearest`). Tiers 1 and 2 need logs
that name the assignment, so these are merged by user and named assignment.

Where every candidate is wanted, the band join buckets time: with bucket width
equal to the band length, every log falls in exactly one bucket and every band
touches exactly two, so anchors are exploded to their two buckets and joined on
``(user_id, bucket)`` with the exact band test as a residual. No pair is
produced twice, and a busy user is spread over many join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmstrail.functions import predicates, times
from lmstrail.operators.nearest import anchor_buckets, bucket, nearest_events
from lmstrail.session import broadcast_like, is_broadcast, materialize_small

KEY = ["user_id", "assignment_id", "submitted_at"]

# Log columns carried into matching, renamed to the names used by the match.
LOG_FIELDS = {
    "timestamp": "log_time",
    "remote_ip": "remote_ip",
    "url": "url",
    "session_id": "session_id",
    "http_method": "http_method",
    "http_status": "http_status",
    "user_agent": "user_agent",
    "web_application_controller": "controller",
    "web_application_action": "action",
    "web_application_context_type": "context_type",
    "web_application_context_id": "context_id",
    "assignment_id": "log_assignment_id",
    "participated": "participated",
}

# Deterministic order among candidates equal in tier and distance: earlier log
# first, then the printed log fields.
TIE_BREAK = ["log_time", "remote_ip", "url", "http_method", "http_status", "controller", "action", "user_agent", "session_id"]


def real_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions actually handed in: submitted or graded, with a type."""
    return submissions.where(predicates.is_real_submission())


def submission_keys(real: DataFrame) -> DataFrame:
    """Distinct (user_id, assignment_id, submitted_at) of real submissions."""
    return real.select(*KEY).distinct()


def log_candidates(logs: DataFrame) -> DataFrame:
    """Logs with a user, projected and renamed for matching."""
    return logs.where(F.col("user_id").isNotNull()).select(
        "user_id", *[F.col(src).alias(dst) for src, dst in LOG_FIELDS.items()]
    )


def window_bounds(keys: DataFrame, tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Earliest and latest log time that can explain each key (inclusive)."""
    return keys.select(
        *KEY,
        times.shift_seconds("submitted_at", -tolerance_s).alias("low"),
        times.shift_seconds("submitted_at", tolerance_s).alias("high"),
    )


def band_pairs(
    anchors: DataFrame,
    events: DataFrame,
    by: str = "user_id",
    anchor_time: str = "submitted_at",
    event_time: str = "log_time",
    tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS,
) -> DataFrame:
    """Inner band join: every (anchor, event) with equal ``by`` and
    ``|event_time - anchor_time| <= tolerance``, microseconds counted.

    Implemented as an equi-join on ``(by, bucket)`` where the bucket width is
    the band length, so each pair is found exactly once.
    """
    low = times.shift_seconds(anchor_time, -tolerance_s)
    high = times.shift_seconds(anchor_time, tolerance_s)
    exploded = anchors.where(F.col(anchor_time).isNotNull() & F.col(by).isNotNull()).withColumn(
        "_bucket", anchor_buckets(anchor_time, tolerance_s)
    )
    bucketed = events.where(F.col(event_time).isNotNull()).withColumn("_bucket", bucket(event_time, tolerance_s))
    return (
        exploded.join(bucketed, [by, "_bucket"], "inner")
        .where((F.col(event_time) >= low) & (F.col(event_time) <= high))
        .drop("_bucket")
    )


def with_evidence(pairs: DataFrame, strict_url: bool = False) -> DataFrame:
    """Add ``refers``, ``submit_route`` (unless there), ``tier`` and ``distance_us`` to pairs."""
    refers = predicates.refers_to_assignment("assignment_id", strict_url=strict_url)
    known = "submit_route" in pairs.columns
    route = F.coalesce("submit_route", F.lit(False)) if known else predicates.is_submit_route("controller", "action", "http_method")
    return (
        pairs.withColumn("submit_route", route)
        .withColumn("refers", refers)
        .withColumn("tier", predicates.evidence_tier(F.col("submit_route"), F.col("refers")))
        .withColumn("distance_us", times.distance_us("log_time", "submitted_at"))
    )


def candidate_order(tie_break: list[str] = TIE_BREAK) -> list[Column]:
    return [F.col("tier").asc(), F.col("distance_us").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in tie_break
    ]


def rank_candidates(scored: DataFrame, key: list[str] = KEY, tie_break: list[str] = TIE_BREAK) -> DataFrame:
    """Number each key's candidates from best to worst evidence."""
    w = Window.partitionBy(*key).orderBy(*candidate_order(tie_break))
    return scored.withColumn("rn", F.row_number().over(w))


def top_candidate(scored: DataFrame, key: list[str] = KEY) -> DataFrame:
    """The single best candidate of each key that has one."""
    return rank_candidates(scored, key).where(F.col("rn") == 1).drop("rn")


MATCH_COLUMNS = [
    "log_time", "remote_ip", "url", "session_id", "http_method", "http_status",
    "controller", "action", "user_agent", "distance_us", "match_tier",
]


def graded_logs(candidates: DataFrame, id_lengths: list[int], strict_url: bool = False) -> DataFrame:
    """Candidate logs by what they are evidence for, as columns ``named`` and ``tier``.

    A submit route or participation has one row of tier 1 or 2 for every
    assignment it names, and every log has one of tier 3 with ``named`` null,
    since it is evidence for any submission nearby.
    """
    route = predicates.is_submit_route("controller", "action", "http_method")
    strong = F.when(route, 1).when(F.col("participated") == 1, 2)
    nearby = F.array(F.struct(F.lit(None).cast("long").alias("named"), F.lit(3).alias("tier")))
    naming = F.transform(
        predicates.named_assignments(id_lengths, strict_url=strict_url),
        lambda id_: F.struct(id_.alias("named"), strong.alias("tier")),
    )
    # most logs are neither, and skip the search of their url
    return candidates.select("*", F.inline(F.when(strong.isNull(), nearby).otherwise(F.concat(nearby, naming))))


def best_match(
    keys: DataFrame,
    logs: DataFrame,
    tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS,
    strict_url: bool = False,
) -> DataFrame:
    """:func:`best_candidates` among raw web-log rows."""
    return best_candidates(keys, log_candidates(logs), tolerance_s, strict_url)


def best_candidates(
    keys: DataFrame,
    candidates: DataFrame,
    tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS,
    strict_url: bool = False,
) -> DataFrame:
    """The tiered nearest-event match for each distinct submission key.

    ``keys`` holds (user_id, assignment_id, submitted_at); ``candidates`` come
    from :func:`log_candidates`. A key without any log in its band keeps null log columns and
    tier 3.

    The nearest log of each tier is found from times and ids alone. Only the
    logs at the winning instants are then read with all their columns.
    """
    keys = materialize_small(keys.select(*KEY), "submission_keys")
    lengths = [r[0] for r in keys.select(F.length(F.col("assignment_id").cast("string"))).distinct().collect()]
    candidates = candidates.where(F.col("log_time").isNotNull())
    named = F.col("assignment_id").alias("named")
    wanted = keys.where("submitted_at is not null and user_id is not null").select(
        *KEY,
        F.inline(F.array(
            F.struct(named, F.lit(1).alias("tier")), F.struct(named, F.lit(2).alias("tier")),
            F.struct(F.lit(None).cast("long").alias("named"), F.lit(3).alias("tier")),
        )),
    )
    near = candidates
    if is_broadcast(keys):
        slices = keys.select("user_id", anchor_buckets("submitted_at", tolerance_s).alias("_bucket"))
        near = candidates.withColumn("_bucket", bucket("log_time", tolerance_s)).join(
            F.broadcast(slices), ["user_id", "_bucket"], "left_semi"
        )
    found = nearest_events(
        wanted, graded_logs(near, lengths, strict_url), ["user_id", "named", "tier"], ["assignment_id"], tolerance_s=tolerance_s
    )
    evidence = F.struct("tier", "named").alias("evidence")
    nearest = F.min(F.struct("tier", times.distance_us("log_time", "submitted_at").alias("distance_us"), "log_time", "named"))
    best = found.groupBy(*KEY).agg(nearest.alias("best")).select(*KEY, "best.*").select(*KEY, "log_time", "distance_us", evidence)
    winners = materialize_small(keys.join(best, KEY, "left"), "winners")

    # All that follows goes by the same columns, so the logs are shuffled with their texts once.
    by = ["user_id", "log_time", "evidence"]
    details = MATCH_COLUMNS[1:-2]
    graded = graded_logs(candidates, lengths, strict_url).select("user_id", "log_time", evidence, *details)
    winning = graded.join(broadcast_like(winners.select(*by), winners), by, "left_semi")
    same_evidence = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_last() for c in TIE_BREAK])
    chosen = winning.withColumn("_rn", F.row_number().over(same_evidence)).where("_rn = 1").drop("_rn")
    return winners.join(chosen, by, "left").select(
        *KEY, "log_time", *details, "distance_us", F.coalesce("evidence.tier", F.lit(3)).alias("match_tier")
    )


def attach_best_match(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Give every row the match of its key; rows sharing a key share a match.

    The join is null-safe on the key so a row whose time is null still gets
    tier 3 instead of a null tier.
    """
    m = matches.select(*[F.col(c).alias(f"_m_{c}") for c in KEY], *MATCH_COLUMNS)
    cond = [rows[c].eqNullSafe(m[f"_m_{c}"]) for c in KEY]
    joined = rows.join(m, cond, "left").drop(*[f"_m_{c}" for c in KEY])
    return joined.withColumn("match_tier", F.coalesce(F.col("match_tier"), F.lit(3)))


def band_join_all(keys: DataFrame, logs: DataFrame, tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """All candidate pairs per key, plus one all-null row for a key with none.

    Here each log is put in the two buckets that its band touches, and each key
    in the one that holds it (``_bucket``). All pairs of a key then arise in one
    task, so that neither finding lonely keys nor ranking shuffles the pairs.
    Whether a log is a submit route (``submit_route``) is settled before the shuffle.
    """
    placed = keys.select(*KEY, bucket("submitted_at", tolerance_s).alias("_bucket"))
    route = predicates.is_submit_route("controller", "action", "http_method")
    spread = log_candidates(logs).select(
        "*", route.alias("submit_route"), F.col("user_id").alias("_user"), anchor_buckets("log_time", tolerance_s).alias("_slice")
    ).drop("user_id")
    near = times.distance_us("log_time", "submitted_at") <= tolerance_s * 1_000_000
    same = (F.col("user_id") == F.col("_user")) & (F.col("_bucket") == F.col("_slice"))
    return placed.join(spread, same & near, "left").drop("_user", "_slice")
