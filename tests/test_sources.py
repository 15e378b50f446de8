"""Readers check stored types; CSV exports give back what they were given."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clickcredit.plans import jobs
from clickcredit.sources import tables
from clickcredit.sources import LEADS, SchemaMismatch, read_csv, scan_leads, scan_vk_ads, write_csv
from clickcredit.sources.schemas import AD_SPEND


def test_reader_rejects_a_column_of_another_type(spark, tmp_path):
    bad = spark.createDataFrame([(12345678, "v", dt.datetime(2024, 1, 1), 1, None, 142, None)],
                                "lead_id long, visitor_id string, created_at timestamp_ntz, amount long, "
                                "closing_reason string, status_id int, learning_format string")
    bad.write.parquet(os.path.join(tmp_path, "leads.parquet"))
    with pytest.raises(SchemaMismatch, match="lead_id"):
        scan_leads(spark, str(tmp_path))


def test_reader_rejects_one_odd_file_and_a_later_change_of_type(spark, tmp_path):
    path = os.path.join(tmp_path, "vk_ads.parquet")
    line = (dt.datetime(2024, 9, 2), "vk", "cpc", "c1", 100)
    spark.createDataFrame([line], AD_SPEND).write.parquet(path)
    assert scan_vk_ads(spark, str(tmp_path)).count() == 1
    changed = AD_SPEND.simpleString()[7:-1].replace("daily_spent:bigint", "daily_spent:int")
    odd = spark.createDataFrame([line], changed)
    odd.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_vk_ads(spark, str(tmp_path))
    odd.write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="daily_spent"):
        scan_vk_ads(spark, str(tmp_path))


def test_an_unchanged_table_is_checked_once(spark, tmp_path, monkeypatch):
    path = os.path.join(tmp_path, "vk_ads.parquet")
    line = (dt.datetime(2024, 9, 2), "vk", "cpc", "c1", 100)
    checked = []
    monkeypatch.setattr(tables, "check_stored_schema", lambda *args: checked.append(args[2]))
    spark.createDataFrame([line], AD_SPEND).write.parquet(path)
    for _ in range(3):
        scan_vk_ads(spark, str(tmp_path))
    assert checked == [path]
    spark.createDataFrame([line], AD_SPEND).write.mode("append").parquet(path)
    assert scan_vk_ads(spark, str(tmp_path)).count() == 2
    assert checked == [path, path]


def test_reader_keeps_rows_as_stored(spark, odd_dir):
    import duckdb

    stored = duckdb.connect().execute(
        f"select count(*) from read_parquet('{os.path.join(odd_dir, 'sessions.parquet')}')"
    ).fetchall()[0][0]
    assert jobs.scan_sessions(spark, odd_dir).count() == stored


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up leads with text that CSV files often damage.
    rows = [
        ("0012345678", "v1", dt.datetime(2024, 1, 2, 3, 4, 5, 678000), 10, "  Дорого  ", 142, "group"),
        ("123456789", None, dt.datetime(2024, 1, 2), None, 'said "call later",\nthen left', None, None),
        ("223456789", "v3", dt.datetime(2024, 1, 3), 0, "", 143, " mini-group"),
    ]
    df = spark.createDataFrame(rows, LEADS)
    path = os.path.join(tmp_path, "out")
    write_csv(df, path)
    back = {r.lead_id: tuple(r) for r in read_csv(spark, path, LEADS).collect()}
    for row in rows:
        got = back[row[0]]
        expected = tuple(v if v != "" else got[i] for i, v in enumerate(row))
        assert got == expected
    assert back["223456789"][4] in ("", None)


def test_leads_round_trip_job(spark, odd_dir):
    back = jobs.leads_csv_round_trip(spark, odd_dir)
    assert back.count() == jobs.scan_leads(spark, odd_dir).count()
    assert back.schema == LEADS


def test_export_is_one_file_in_report_order(spark, odd_dir, tmp_path):
    out = os.path.join(tmp_path, "report")
    back = jobs.daily_channel_performance_export(spark, odd_dir, output_dir=out)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    assert [tuple(r) for r in back.collect()] == [
        tuple(r) for r in jobs.daily_channel_performance(spark, odd_dir).collect()
    ]
