"""Streams and incremental merges: results equal the batch answer after
restarts, whatever the cut of the input."""

import random

from lmstrail.operators import matching
from lmstrail.operators.incremental import IncrementalMatcher
from lmstrail.plans.incremental import IncrementalForensics
from lmstrail.session import work_dir
from lmstrail.sources.schemas import SUBMISSIONS, WEB_LOGS
from lmstrail.streaming import counts, match
from tests.builders import T0, at, base_relations, log, submission, submit, tables


def random_logs(n=300, seed=3):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        ts = at(rng.randint(-7200, 7200))
        if rng.random() < 0.3:
            rows.append(submit(ts, user_id=rng.choice([1, 2]), assignment_id=rng.choice([12, 13]),
                               ip=rng.choice(["a", "b", "", None])))
        else:
            rows.append(log(ts, user_id=rng.choice([1, 2, None]), course_id=rng.choice([10, 11, None]),
                            ip=rng.choice(["a", "b", "c", None])))
    rows += rows[:40]  # late exact copies
    rng.shuffle(rows)
    return rows


def write_files(spark, rows, schema, folder, start, parts):
    """Land rows as several Parquet files, as an upstream writer would."""
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/part-{start + i:03d}")


def test_match_stream_equals_batch_best_match(spark):
    logs = random_logs(seed=5)
    subs = [submission(at(i * 300), user_id=1 + i % 2, assignment_id=12 + i % 2) for i in range(-20, 20)]
    src_s, src_l, root = work_dir(spark, "t_s"), work_dir(spark, "t_l"), work_dir(spark, "t_match")
    write_files(spark, subs, SUBMISSIONS, src_s, 0, 2)
    write_files(spark, logs[:100], WEB_LOGS, src_l, 0, 2)
    match.match_stream(spark, src_s + "/*", src_l + "/*", root, files_per_batch=1)
    write_files(spark, logs[100:], WEB_LOGS, src_l, 2, 3)  # logs arriving after their submissions
    matcher = match.match_stream(spark, src_s + "/*", src_l + "/*", root, files_per_batch=1)
    t = tables(spark, web_logs=logs, submissions=subs)
    keys = matching.submission_keys(matching.real_submissions(t.submissions))
    want = {(r.user_id, r.assignment_id, r.submitted_at): (r.match_tier, r.distance_us)
            for r in matching.best_match(keys, t.web_logs).collect()}
    got = {(r.user_id, r.assignment_id, r.submitted_at): (r.match_tier, r.distance_us)
           for r in matcher.current().collect()}
    assert got == want


def test_incremental_forensics_is_cut_and_restart_independent(spark):
    rel = base_relations()
    rel["enrollments"] = [(1, 10, "StudentEnrollment", "active"), (2, 10, "StudentEnrollment", "active")]
    logs = random_logs(seed=11)
    subs = [submission(at(i * 250), user_id=1 + i % 2, attempt=1 + i % 3) for i in range(-25, 25)]
    subs += subs[:5]
    rel["web_logs"], rel["submissions"] = logs, subs
    t = tables(spark, **rel)
    targets = []
    for cut in (1, 4):
        root = work_dir(spark, "t_incr")
        batches = []
        for b in range(cut):
            s = spark.createDataFrame(subs[b::cut], SUBMISSIONS)
            lg = spark.createDataFrame(logs[b::cut], WEB_LOGS)
            batches.append((b, s, lg))
        IncrementalForensics(spark, root, t).apply(*batches[0])
        job = IncrementalForensics(spark, root, t)  # a restarted process
        for batch in batches:
            job.apply(*batch)
        targets.append(sorted(map(tuple, job.target().collect()), key=repr))
    assert targets[0] == targets[1]
    assert len(targets[0]) == len({(s[0], s[1], s[3], s[2]) for s in subs})


def test_replayed_batch_is_a_no_op(spark):
    root = work_dir(spark, "t_replay")
    t = tables(spark, web_logs=[submit(at(5))], submissions=[submission(T0)])
    m = IncrementalMatcher(spark, root)
    keys = matching.submission_keys(t.submissions)
    m.apply(0, keys, t.web_logs)
    m.apply(0, keys, t.web_logs)
    assert m.best.read().count() == 1 and m.current().first().match_tier == 1


def test_count_stream_counts_late_rows_in_their_hour(spark):
    rows = random_logs(seed=9)
    src, root = work_dir(spark, "t_csrc"), work_dir(spark, "t_counts")
    write_files(spark, rows, WEB_LOGS, src, 0, 4)
    c, u = counts.count_stream(spark, src + "/*", root, files_per_batch=1)
    got = {(r.course_id, r.hour_start): (r.requests, r.users) for r in counts.hourly_counts(c, u).collect()}
    want = {}
    for r in rows:
        if r[16] is None:
            continue
        key = (r[16], r[0].replace(minute=0, second=0, microsecond=0))
        n, users = want.get(key, (0, set()))
        want[key] = (n + 1, users | ({r[1]} if r[1] is not None else set()))
    assert got == {k: (n, len(users)) for k, (n, users) in want.items()}


def test_incremental_matching_lists_no_pairs(spark, monkeypatch):
    monkeypatch.setattr(matching, "band_pairs", None)
    t = tables(spark, submissions=[submission(at(0))], web_logs=[submit(at(5)), log(at(1))])
    matcher = IncrementalMatcher(spark, work_dir(spark, "test_no_pairs"))
    matcher.apply(0, matching.submission_keys(t.submissions), t.web_logs.where("http_method = 'GET'"))
    matcher.apply(1, matching.submission_keys(t.submissions).limit(0), t.web_logs.where("http_method = 'POST'"))
    assert [(r.match_tier, r.log_time) for r in matcher.current().collect()] == [(1, at(5))]


def test_first_batch_is_matched_once(spark, monkeypatch):
    calls, match_once = [], matching.best_candidates
    monkeypatch.setattr(matching, "best_candidates", lambda *args: calls.append(args) or match_once(*args))
    t = tables(spark, submissions=[submission(at(0))], web_logs=[log(at(1))])
    matcher = IncrementalMatcher(spark, work_dir(spark, "test_once"))
    matcher.apply(0, matching.submission_keys(t.submissions), t.web_logs)
    assert len(calls) == 1 and matcher.current().first().log_time == at(1)
