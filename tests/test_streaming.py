"""Streaming jobs: fed in several files, stopped and restarted, they end where a batch run
over the whole table ends."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from compare import duckdb_connection, mismatches
from deliverlens.streaming import duckdb_sql, jobs


def _chunks(source: str, table: str, folder: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files, in file order; return their paths."""
    data = pq.read_table(f"{source}/{table}.parquet")
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


def _arrive(paths: list[str], landing: str) -> None:
    for path in paths:
        os.rename(path, os.path.join(landing, os.path.basename(path)))


def _folders(scratch: str) -> tuple[str, str]:
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    return staging, landing


CASES = {
    "streaming_payment_summary": (["order_payments"], jobs.streaming_payment_summary),
    "streaming_review_alerts": (["order_reviews"], jobs.streaming_review_alerts),
    "streaming_daily_delivery_kpis": (["market_orders"], jobs.streaming_daily_delivery_kpis),
    "streaming_review_dedup": (["order_reviews"], jobs.streaming_review_dedup),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_with_restart_equals_batch(spark, data_dir, scratch, name):
    source = f"{data_dir}/odd"
    tables, job = CASES[name]
    staging, landing = _folders(scratch)
    files = _chunks(source, tables[0], staging, 4)
    work = os.path.join(scratch, "work")
    pattern = f"{tables[0]}-*.parquet"
    # Two files arrive and are consumed one per micro-batch; the job then stops ...
    _arrive(files[:2], landing)
    job(spark, landing, work, pattern=pattern, files_per_trigger=1)
    # ... the rest arrive, and the restarted job continues from its checkpoint.
    _arrive(files[2:], landing)
    got = job(spark, landing, work, pattern=pattern, files_per_trigger=1)
    # A run with nothing new changes nothing.
    again = job(spark, landing, work, pattern=pattern, files_per_trigger=1)
    want = duckdb_connection(source).execute(getattr(duckdb_sql, f"{name.upper()}_SQL")).fetchall()
    for result in (got, again):
        problems = mismatches([tuple(r) for r in result.collect()], want)
        assert not problems, "\n".join(problems)


def test_order_mart_stream_with_children_first(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    staging, landing = _folders(scratch)
    children = ["order_items", "order_payments", "order_reviews"]
    child_files = [p for t in children for p in _chunks(source, t, staging, 3)]
    order_files = _chunks(source, "market_orders", staging, 3)
    patterns = {t: f"{t}-*.parquet" for t in children + ["market_orders"]}
    work = os.path.join(scratch, "work")
    # Child rows arrive before their orders; the orders come in a later run.
    _arrive(child_files + order_files[:1], landing)
    jobs.streaming_order_mart(spark, landing, work, patterns, files_per_trigger=1)
    _arrive(order_files[1:], landing)
    got = jobs.streaming_order_mart(spark, landing, work, patterns, files_per_trigger=1)
    want = duckdb_connection(source).execute(duckdb_sql.STREAMING_ORDER_MART_SQL).fetchall()
    problems = mismatches([tuple(r) for r in got.collect()], want)
    assert not problems, "\n".join(problems)


def test_replayed_batch_after_a_crash_is_not_counted_twice(spark, data_dir, scratch, monkeypatch):
    source = f"{data_dir}/odd"
    staging, landing = _folders(scratch)
    _arrive(_chunks(source, "order_reviews", staging, 3), landing)
    work = os.path.join(scratch, "work")
    real_writer = jobs._log_writer
    crashed = []

    def crashing_writer(sink):
        write = real_writer(sink)

        def once(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 1 and not crashed:
                crashed.append(batch_id)
                # The batch's rows are committed, but the job dies before Spark records it.
                raise RuntimeError("made-up failure after the sink write")
        return once

    monkeypatch.setattr(jobs, "_log_writer", crashing_writer)
    with pytest.raises(Exception):
        jobs.streaming_review_dedup(spark, landing, work, pattern="order_reviews-*.parquet",
                                    files_per_trigger=1)
    got = jobs.streaming_review_dedup(spark, landing, work, pattern="order_reviews-*.parquet",
                                      files_per_trigger=1)
    assert crashed == [1]
    replayed = [d for d in os.listdir(os.path.join(work, "sink", "batch=1"))
                if d.startswith("attempt=")]
    assert len(replayed) == 2
    want = duckdb_connection(source).execute(duckdb_sql.STREAMING_REVIEW_DEDUP_SQL).fetchall()
    problems = mismatches([tuple(r) for r in got.collect()], want)
    assert not problems, "\n".join(problems)


def test_compaction_keeps_the_current_result(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    staging, landing = _folders(scratch)
    files = _chunks(source, "order_reviews", staging, 4)
    work = os.path.join(scratch, "work")
    pattern = "order_reviews-*.parquet"
    _arrive(files[:2], landing)
    jobs.streaming_review_alerts(spark, landing, work, pattern=pattern, files_per_trigger=1)
    first = jobs.compact(spark, work, ["order_id"])
    assert jobs.compact(spark, work, ["order_id"]) == first
    _arrive(files[2:], landing)
    jobs.streaming_review_alerts(spark, landing, work, pattern=pattern, files_per_trigger=1)
    assert jobs.compact(spark, work, ["order_id"]) > first
    got = jobs.streaming_review_alerts(spark, landing, work, pattern=pattern, files_per_trigger=1)
    want = duckdb_connection(source).execute(duckdb_sql.STREAMING_REVIEW_ALERTS_SQL).fetchall()
    problems = mismatches([tuple(r) for r in got.collect()], want)
    assert not problems, "\n".join(problems)
