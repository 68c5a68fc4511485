"""Audit requests: parsing, validation and subject scoping.

An audit request names a login and a half-open New York wall-clock range. A
batch of requests is an ordinary table, so one job can audit a single person
or every student of an institution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmstrail.functions import times
from lmstrail.session import is_broadcast, materialize_small


def parse_requests(requests: DataFrame) -> DataFrame:
    """request_id, username and both bounds parsed to wall-clock time."""
    return requests.select(
        "request_id",
        "username",
        times.parse_wall("start_local").alias("start_wall"),
        times.parse_wall("end_local").alias("end_wall"),
    )


def validate_requests(requests: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Label each request valid or not and give its bounds in UTC.

    Valid means both bounds parse and the end wall time is strictly after the
    start wall time (the check compares wall-clock values, before any zone
    conversion). ``error`` explains an invalid request and is null otherwise.
    """
    parsed = parse_requests(requests)
    error = (
        F.when(F.col("start_wall").isNull() & F.col("end_wall").isNull(), F.lit("start and end do not parse"))
        .when(F.col("start_wall").isNull(), F.lit("start does not parse"))
        .when(F.col("end_wall").isNull(), F.lit("end does not parse"))
        .when(F.col("end_wall") <= F.col("start_wall"), F.lit("end is not after start"))
    )
    return parsed.select(
        "request_id",
        "username",
        "start_wall",
        "end_wall",
        times.to_utc("start_wall", zone).alias("start_utc"),
        times.to_utc("end_wall", zone).alias("end_utc"),
        error.alias("error"),
    ).withColumn("valid", F.col("error").isNull())


def validated_requests(requests: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """:func:`validate_requests`, checkpointed to the shared checkpoint folder.

    The request table is small and feeds several consumers (scoping, time
    bounds, report titles); checkpointing parses the bounds once and keeps
    the large parsing expression out of every downstream filter and join.
    """
    from lmstrail.session import materialize

    return materialize(validate_requests(requests, zone), "requests")


def strict_check(validated: DataFrame) -> DataFrame:
    """Fail the job on the first invalid request instead of skipping it."""
    return validated.withColumn(
        "error",
        F.when(
            F.col("valid"),
            F.col("error"),
        ).otherwise(F.raise_error(F.concat(F.lit("invalid request "), F.col("request_id"), F.lit(": "), F.col("error")))),
    )


def filter_subject(requests: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Distinct (request_id, user_id) whose login equals the username exactly."""
    logins = pseudonyms.select("user_id", F.col("unique_id").alias("username")).distinct()
    return requests.select("request_id", "username").join(logins, "username", "inner").select(
        "request_id", "user_id"
    ).distinct()


def subject_scope(validated: DataFrame, pseudonyms: DataFrame, materialized: bool = True) -> DataFrame:
    """Valid requests with each subject user and the number of login rows.

    ``login_rows`` counts the pseudonym rows of that user equal to the
    username; repeated login rows multiply submission results. The result has
    one row per (request, user), is written once, and is broadcast into the
    joins with the large fact tables when its files are small, so those
    tables are filtered in place instead of shuffled.
    """
    logins = pseudonyms.groupBy("user_id", F.col("unique_id").alias("username")).agg(
        F.count(F.lit(1)).alias("login_rows")
    )
    subjects = (
        validated.where("valid")
        .select("request_id", "username", "start_wall", "end_wall", "start_utc", "end_utc")
        .join(logins, "username", "inner")
    )
    if not materialized:
        return subjects
    return materialize_small(subjects, "subjects")


def scope_bounds(scope: DataFrame, pad_seconds: int = 0):
    """Overall UTC range covered by a set of requests, padded on both sides.

    One aggregate row is brought to the driver so the range becomes a literal
    filter that Parquet row groups and date partitions can be pruned with.
    Bounds are microseconds since 1970, so any date a request names is safe.
    Returns ``None`` when the scope is empty.
    """
    low, high = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("start_utc", "end_utc"))
    row = scope.agg(F.min(low).alias("lo"), F.max(high).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"] - pad_seconds * 1_000_000, row["hi"] + pad_seconds * 1_000_000


def ntz_literal(micros: int):
    """A zone-free timestamp literal from microseconds since 1970."""
    return F.timestamp_add("MICROSECOND", F.lit(micros).cast("long"), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))


def bounded(df: DataFrame, ts: str, bounds) -> DataFrame:
    """Keep rows whose ``ts`` lies in an inclusive literal range."""
    if bounds is None:
        return df.where(F.lit(False))
    lo, hi = bounds
    return df.where((F.col(ts) >= ntz_literal(lo)) & (F.col(ts) <= ntz_literal(hi)))


def request_scope(scope: DataFrame, logs: DataFrame, bounds=None) -> DataFrame:
    """Each subject's log rows inside the request's half-open UTC range.

    ``bounds`` (from :func:`scope_bounds`) adds a literal pre-filter that can be
    pushed into the scan. A user found through two logins of one request
    appears once per log row.
    """
    users = scope.select("request_id", "username", "user_id", "start_utc", "end_utc")
    if bounds is not None:
        logs = bounded(logs, "timestamp", bounds)
    joined = logs.join(users, "user_id", "inner").where(
        (F.col("timestamp") >= F.col("start_utc")) & (F.col("timestamp") < F.col("end_utc"))
    )
    return joined


def ranges_by_login(validated: DataFrame) -> DataFrame:
    """Each login that valid requests name, with their ranges and the whole span of these.

    Many requests may name one login, for example a busy test account. Its logs
    are then prepared once, and :func:`for_requests` deals them out at the end.
    The table is written once, and marked for broadcast when its files are small.
    """
    ranges = validated.where("valid and username is not null").groupBy("username").agg(
        F.collect_list(F.struct("request_id", "start_utc", "end_utc")).alias("ranges"),
        F.min("start_utc").alias("first_utc"),
        F.max("end_utc").alias("last_utc"),
    )
    return materialize_small(ranges, "ranges")


def login_logs(ranges: DataFrame, pseudonyms: DataFrame, logs: DataFrame, bounds=None) -> DataFrame:
    """The log rows of each login's users within the span of its ranges, once per login."""
    logins = pseudonyms.select("user_id", F.col("unique_id").alias("username")).distinct()
    users = materialize_small(ranges.drop("ranges").join(logins, "username"), "subjects")
    spans = users.withColumnsRenamed({"first_utc": "start_utc", "last_utc": "end_utc"}).withColumn("request_id", F.lit(None))
    return request_scope(spans, logs, bounds).drop("request_id", "start_utc", "end_utc")


def for_requests(rows: DataFrame, ranges: DataFrame, time: str, once: bool = True) -> DataFrame:
    """``rows`` of logins, repeated as ``request_id`` for each request whose range holds their ``time``.

    With ``once``, a request that is listed twice gets each row once.
    """
    held = F.filter("ranges", lambda r: (F.col(time) >= r["start_utc"]) & (F.col(time) < r["end_utc"]))
    ids = F.transform(held, lambda r: r["request_id"])
    joined = rows.join(ranges.select("username", "ranges"), "username")
    return joined.select(F.explode(F.array_distinct(ids) if once else ids).alias("request_id"), *rows.columns)


def for_requests_in_order(rows: DataFrame, ranges: DataFrame, time: str) -> DataFrame:
    """:func:`for_requests` with the rows of each request in order of ``time``.

    Only the rows of the logins are shuffled and sorted. A partition holds a slice
    of a login's time for all its requests, whose rows alternate, and later
    partitions hold later slices.
    """
    if not is_broadcast(ranges):
        return for_requests(rows, ranges, time).orderBy("request_id", time)
    sliced = rows.repartitionByRange("username", time).sortWithinPartitions("username", time)
    return for_requests(sliced, ranges, time)
