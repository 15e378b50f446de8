"""Streaming attribution and traffic: late files, stops and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from clickcredit.operators.attribution import last_paid_click
from clickcredit.plans.reports import daily_visits
from clickcredit.sources import MarketingTables
from clickcredit.streaming import (
    StreamFolders,
    add_visits,
    current_daily_visits,
    last_paid_click_stream,
    read_attribution,
    read_visit_stream,
    start_daily_visits,
    start_last_paid_click,
)
from clickcredit.streaming.keyed_log import latest_snapshot, snapshot_root


def _arrivals(odd_dir, folder, pieces=5):
    """Cut the visit file into ``pieces`` files in file order; its tail holds late visits."""
    table = pq.read_table(os.path.join(odd_dir, "sessions.parquet"))
    os.makedirs(folder)
    step = -(-table.num_rows // pieces)
    for i in range(pieces):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _files(folder):
    return sorted(os.path.join(folder, f) for f in os.listdir(folder))


def _arrive(files, arrivals):
    for f in files:
        os.link(f, os.path.join(arrivals, os.path.basename(f)))


def _staged(odd_dir, tmp_path):
    """The visits cut into files, and an empty folder for them to arrive in."""
    arrivals, staged = (os.path.join(tmp_path, name) for name in ("arrivals", "staged"))
    os.makedirs(arrivals)
    _arrivals(odd_dir, staged)
    return _files(staged), arrivals


def test_attribution_table_survives_a_restart(spark, odd_dir, tmp_path):
    files, arrivals = _staged(odd_dir, tmp_path)
    t = MarketingTables.load(spark, odd_dir)
    folders = StreamFolders.below(os.path.join(tmp_path, "state"))

    def run():
        visits = read_visit_stream(spark, arrivals, files_per_batch=1)
        start_last_paid_click(visits, t.leads, folders, buckets=4)

    # the first run sees three files; the rest, with the late visits, arrives while it is stopped
    _arrive(files[:3], arrivals)
    run()
    _arrive(files[3:], arrivals)
    run()
    expected = _sorted(last_paid_click(t.sessions, t.leads))
    assert _sorted(read_attribution(spark, folders.table)) == expected
    # the folder itself is the table: one row per visitor, leads included
    plain = spark.read.parquet(folders.table).drop("visitor_bucket")
    assert _sorted(plain) == expected
    run()
    assert _sorted(read_attribution(spark, folders.table)) == expected


def test_a_batch_stopped_while_its_rows_were_put_in_place(spark, odd_dir, tmp_path):
    t = MarketingTables.load(spark, odd_dir)
    paid = t.sessions.where("medium IS NOT NULL AND medium != 'organic'")
    first, second = paid.where("visit_date < '2024-10-01'"), paid.where("visit_date >= '2024-10-01' OR visit_date IS NULL")
    table = os.path.join(tmp_path, "table")
    add_visits(first, 0, t.leads, table, buckets=2)
    add_visits(second, 1, t.leads, table, buckets=2)
    # as if the run had ended after the old bucket was taken away
    os.rename(os.path.join(table, "visitor_bucket=1"), os.path.join(tmp_path, "gone"))
    add_visits(second, 1, t.leads, table, buckets=2)
    assert _sorted(read_attribution(spark, table)) == _sorted(last_paid_click(t.sessions, t.leads))


def test_a_second_call_of_the_job_resumes(spark, odd_dir, tmp_path):
    first = _sorted(last_paid_click_stream(spark, odd_dir, str(tmp_path)))
    progress = os.path.join(tmp_path, "checkpoint", "commits")
    done = sorted(os.listdir(progress))
    assert _sorted(last_paid_click_stream(spark, odd_dir, str(tmp_path))) == first
    assert sorted(os.listdir(progress)) == done


def test_daily_visit_stream_counts_each_visit_once(spark, odd_dir, tmp_path):
    arrivals = os.path.join(tmp_path, "arrivals")
    os.makedirs(arrivals)
    staged = os.path.join(tmp_path, "staged")
    _arrivals(odd_dir, staged)
    t = MarketingTables.load(spark, odd_dir)
    files = _files(staged)
    folders = StreamFolders.below(os.path.join(tmp_path, "state"))
    _arrive(files[:2], arrivals)
    start_daily_visits(read_visit_stream(spark, arrivals, files_per_batch=2), folders)
    # a restart with nothing new changes nothing
    start_daily_visits(read_visit_stream(spark, arrivals, files_per_batch=2), folders)
    _arrive(files[2:], arrivals)
    start_daily_visits(read_visit_stream(spark, arrivals, files_per_batch=2), folders)
    assert _sorted(current_daily_visits(spark, folders)) == _sorted(daily_visits(t.sessions))


def test_snapshots_keep_the_result_and_bound_the_read(spark, odd_dir, tmp_path):
    files, arrivals = _staged(odd_dir, tmp_path)
    t = MarketingTables.load(spark, odd_dir)
    folders = StreamFolders.below(os.path.join(tmp_path, "state"))
    _arrive(files[:3], arrivals)
    start_daily_visits(read_visit_stream(spark, arrivals, files_per_batch=1), folders, compact_every=2)
    assert latest_snapshot(spark, folders.table) == 1
    _arrive(files[3:], arrivals)
    start_daily_visits(read_visit_stream(spark, arrivals, files_per_batch=1), folders, compact_every=2)
    # batches 0 to 4: snapshots after batches 1 and 3, batch 4 read from its own folder
    assert sorted(os.listdir(snapshot_root(folders.table))) == ["upto_batch=1", "upto_batch=3"]
    assert latest_snapshot(spark, folders.table) == 3
    assert _sorted(current_daily_visits(spark, folders)) == _sorted(daily_visits(t.sessions))


def test_daily_visits_with_snapshots(spark, odd_dir, tmp_path):
    arrivals = os.path.join(tmp_path, "arrivals")
    os.makedirs(arrivals)
    staged = os.path.join(tmp_path, "staged")
    _arrivals(odd_dir, staged)
    t = MarketingTables.load(spark, odd_dir)
    _arrive(_files(staged), arrivals)
    folders = StreamFolders.below(os.path.join(tmp_path, "state"))
    start_daily_visits(read_visit_stream(spark, arrivals, files_per_batch=1), folders, compact_every=1)
    assert _sorted(current_daily_visits(spark, folders)) == _sorted(daily_visits(t.sessions))
