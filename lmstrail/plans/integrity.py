"""Signs of cheating and of shared accounts: quiz attempts and unusual browser sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.functions import predicates, times
from lmstrail.operators.lookups import distinct_rows
from lmstrail.operators.neighbours import with_previous
from lmstrail.operators.numbering import count_within, prefix_sums
from lmstrail.session import materialize, materialize_small
from lmstrail.sources.tables import LmsTables

ANSWER_ACTION = "record_answer"
LONGEST_PAUSE_S = 24 * 3600
QUIZ = ["user_id", "quiz_id"]

#: Sessions that an account is taken to have had like everybody else's, before its own are counted.
PRIOR_SESSIONS = 1.0


def quiz_events(logs: DataFrame) -> DataFrame:
    """Answers and finishes per user, quiz and time, with the addresses they came from."""
    answer = F.coalesce(F.col("web_application_action") == ANSWER_ACTION, F.lit(False))
    events = logs.where("quiz_id is not null").withColumns({"answer": answer, "finish": predicates.is_submit_route()})
    return distinct_rows(events.where("answer or finish"), *QUIZ, "timestamp").groupBy(*QUIZ, "timestamp").agg(
        F.max("finish").alias("finish"),
        F.count_if("answer").alias("answers"),
        F.collect_set(F.when(F.col("remote_ip") != "", F.col("remote_ip"))).alias("ips"),
    )


def build_quiz_attempts(tables: LmsTables, longest_pause_s: int = LONGEST_PAUSE_S) -> DataFrame:
    """One row per attempt at a quiz.

    An attempt ends when it is finished, or when nothing follows for longer
    than ``longest_pause_s``. ``elsewhere`` counts the pages outside the quiz
    that the user opened from its first event to its last.
    """
    logs = tables.web_logs.where("user_id is not null")
    events = materialize(quiz_events(logs), "quiz_events")
    day = F.date_trunc("day", "timestamp")
    steps = with_previous(events, QUIZ, day, ["timestamp"], ["timestamp", "finish"])
    pause = times.distance_us("previous.timestamp", "timestamp")
    begins = F.coalesce(F.col("previous.finish") | (pause > longest_pause_s * 1_000_000), F.lit(True)).cast("int")
    numbered = prefix_sums(steps.withColumn("begins", begins), QUIZ, day, [F.col("timestamp")], {"begun": F.col("begins")})
    by_address = numbered.withColumn("attempt", F.col("begun") + F.col("begins")).select(
        *QUIZ, "attempt", "timestamp", "finish", "answers", F.posexplode_outer("ips").alias("place", "ip")
    )
    attempts = materialize(
        by_address.groupBy(*QUIZ, "attempt").agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.max("finish").alias("finished"),
            F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("answers")).otherwise(0)).alias("answers"),
            F.array_sort(F.collect_set("ip")).alias("ips"),
        ).drop("attempt"),
        "quiz_attempts",
    )
    opened = logs.where("http_method = 'GET'").join(attempts.select("user_id").distinct(), "user_id", "left_semi")
    pages = materialize(distinct_rows(opened, "user_id", "timestamp").select(*QUIZ, "timestamp"), "pages_opened")
    spans = attempts.select(*QUIZ, "started_at", "ended_at")
    bounds = ["timestamp", "started_at", "ended_at"]
    everywhere = count_within(pages, spans, ["user_id"], *bounds, "everywhere").select("span.*", "everywhere")
    inside = count_within(pages.where("quiz_id is not null"), spans, QUIZ, *bounds, "inside").select("span.*", "inside")
    return attempts.join(everywhere, spans.columns).join(inside, spans.columns).select(
        *attempts.columns, (F.col("everywhere") - F.col("inside")).alias("elsewhere")
    )


def quiz_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each quiz attempt ran, from where, and what else was opened meanwhile."""
    return build_quiz_attempts(LmsTables.from_dir(spark, tables_dir))


def session_traits() -> Column:
    """What a request tells about who sits at the browser, as (trait, value)."""
    values = {
        "address": F.when(F.col("remote_ip") != "", F.col("remote_ip")),
        "network": F.nullif(F.regexp_extract("remote_ip", r"^(\d+\.\d+\.\d+\.|(?:[0-9A-Fa-f]*:){3})", 1), F.lit("")),
        "browser": F.xxhash64("user_agent").cast("string"),
        "hour": F.hour("timestamp").cast("string"),
    }
    traits = [F.struct(F.lit(name).alias("trait"), value.alias("value")) for name, value in values.items()]
    return F.inline(F.filter(F.array(*traits), lambda t: t["value"].isNotNull()))


def score_sessions(logs: DataFrame, account: str = "user_id", session: tuple[str, ...] = ("user_id", "session_id")) -> DataFrame:
    """Each session with a ``score`` from 0 to 1, higher the less it resembles the account's others.

    Addresses, networks, browsers and hours of a session are compared with the
    other sessions of its ``account`` and with those of everybody. A trait that
    is common for the account but rare elsewhere speaks for its owner, one that
    the account never had speaks against. ``session`` names the columns that
    tell sessions apart. An account's only session scores one half.
    """
    keys = list(dict.fromkeys([*session, account]))
    known = logs.where(" and ".join(f"{key} is not null" for key in keys))
    # every request has a browser and an hour, so no session is without traits
    requests = known.select(*keys, "remote_ip", "user_agent", "timestamp").repartition(*keys)
    traits = materialize(requests.select(*keys, session_traits()).distinct(), "session_traits")
    sessions = materialize(traits.where("trait = 'browser'").select(*keys).distinct(), "sessions")
    per_account = materialize_small(sessions.groupBy(account).agg(F.count(F.lit(1)).alias("sessions")), "per_account")
    usual = materialize(traits.groupBy(account, "trait", "value").agg(F.count(F.lit(1)).alias("had")), "usual")
    common = materialize_small(usual.groupBy("trait", "value").agg(F.sum("had").alias("had_by_all")), "common")
    share = F.col("had_by_all") / F.lit(max(sessions.count(), 1))
    expected = (F.col("had") - 1 + PRIOR_SESSIONS * share) / (F.col("sessions") - 1 + PRIOR_SESSIONS)
    weighed = materialize_small(
        usual.join(common, ["trait", "value"]).join(per_account, account).select(
            account, "trait", "value", F.ln(expected / share).alias("weight")
        ),
        "weighed",
    )
    per_trait = traits.join(weighed, [account, "trait", "value"]).groupBy(*keys, "trait").agg(F.avg("weight").alias("weight"))
    evidence = per_trait.groupBy(*keys).agg(F.sum("weight").alias("evidence"))
    return sessions.join(evidence, keys, "left").select(
        *keys, (1 / (1 + F.exp(F.coalesce("evidence", F.lit(0.0))))).alias("score")
    )
