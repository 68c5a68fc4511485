"""Physical plan properties that matter at scale."""

import pytest

from pyspark.sql import functions as F

from lmstrail.operators.lookups import distinct_rows
from lmstrail.operators.numbering import number_rows
from lmstrail.plans import evidence, forensics


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_logs_of_winning_instants_are_shuffled_whole(spark, sf_dir):
    plan = physical(forensics.institution_forensics(spark, sf_dir))
    lines = plan.split("\n")
    for scan in [i for i, line in enumerate(lines) if "lms_web_logs" in line]:
        above = [line for line in reversed(lines[:scan]) if "Exchange" in line or "LeftSemi" in line]
        assert "LeftSemi" in above[0]
    assert plan.count("WindowGroupLimit") >= 2  # partial before and final after the shuffle
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [evidence.band_join, evidence.rank_candidates])
def test_candidate_pairs_are_not_shuffled(spark, small_dir, job):
    lines = physical(job(spark, small_dir)).split("\n")
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert not [line for line in lines[:join] if "Exchange" in line]


def test_ranking_reads_no_log_texts_that_its_result_does_not_need(spark, small_dir):
    plan = physical(evidence.rank_candidates(spark, small_dir))
    assert "url" in plan and "user_agent" not in plan and "session_id" not in plan


def test_repeats_are_dropped_after_the_shuffle_only(spark):
    lines = physical(distinct_rows(spark.range(9).selectExpr("id % 3 AS a", "id % 2 AS b"), "a")).split("\n")
    shuffle = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert not [line for line in lines[shuffle:] if "Aggregate" in line]


def test_numbering_shuffles_the_rows_once(spark):
    rows = spark.range(20).selectExpr("nullif(id % 3, 0) AS g", "nullif(id, 7) AS at", "'text' || id AS text")
    numbered = number_rows(rows, ["g"], F.floor(F.col("at") / 5), [F.col("at")])
    assert len([line for line in physical(numbered).split("\n") if "Exchange" in line]) == 4  # rows, and three for totals
    assert sorted(r.position for r in numbered.collect()) == sorted([*range(1, 8), *range(1, 8), *range(1, 7)])
