"""Streaming jobs equal their batch results for any order and batch split, and survive restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from stressline import jobs
from stressline.plans import revisions as C
from stressline.streaming import jobs as S
from tests.conftest import data_dir


def _split_copy(table: str, parts: int, seed: int = 7) -> str:
    """Copies a landed table as ``parts`` files with rows shuffled, in a fresh folder."""
    src = pq.read_table(os.path.join(data_dir("sf0.01"), f"{table}.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(out, f"{table}.parquet")
    os.makedirs(folder)
    df = src.to_pandas().sample(frac=1.0, random_state=seed)
    size = -(-len(df) // parts)
    for i in range(parts):
        chunk = df.iloc[i * size : (i + 1) * size]
        pq.write_table(src.schema.empty_table().from_pandas(chunk, schema=src.schema, preserve_index=False), os.path.join(folder, f"part-{i:03d}.parquet"))
    return out


def _same(a, b):
    a = a.select(*[f"`{c}`" for c in b.columns])
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_price_upsert_stream_equals_batch_for_shuffled_batches(spark):
    landed = _split_copy("price_index_obs", 3)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = S.stream_upsert(spark, landed, "price_index_obs", state, max_files_per_trigger=1)
    _same(streamed, jobs.price_index_upsert(spark, landed))


def test_a_first_batch_is_stored_without_combining_it_again(spark, monkeypatch):
    def unexpected(*args):
        raise AssertionError("nothing is stored yet that the batch could be combined with")

    monkeypatch.setattr(S, "combine_versions", unexpected)
    for table in ("labour_force_obs", "market_daily_obs"):
        streamed = S.stream_upsert(spark, data_dir("sf0.001"), table, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        _same(streamed, C.current_table(table, spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))))


def test_price_upsert_stream_resumes_after_a_failed_batch(spark):
    landed = _split_copy("price_index_obs", 3, seed=11)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    original = S.merge_current_versions
    calls = {"n": 0}

    def failing(batch, table, table_path, staging_path):
        calls["n"] += 1
        original(batch, table, table_path, staging_path)
        if calls["n"] == 2:
            raise RuntimeError("stopped after applying the second batch, before its commit")

    S.merge_current_versions = failing
    try:
        with pytest.raises(Exception):
            S.stream_upsert(spark, landed, "price_index_obs", state, max_files_per_trigger=1)
    finally:
        S.merge_current_versions = original
    resumed = S.stream_upsert(spark, landed, "price_index_obs", state, max_files_per_trigger=1)
    _same(resumed, jobs.price_index_upsert(spark, landed))
    again = S.stream_upsert(spark, landed, "price_index_obs", state, max_files_per_trigger=1)
    _same(again, jobs.price_index_upsert(spark, landed))


def test_market_monthly_stream_equals_batch_with_late_rows(spark):
    landed = _split_copy("market_daily_obs", 3, seed=3)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = S.stream_market_monthly(spark, landed, state, max_files_per_trigger=1)
    _same(streamed, jobs.daily_to_monthly_last(spark, landed))


def test_payload_ingest_stream_equals_batch_when_links_arrive_later(spark):
    landed = _split_copy("landed_payloads", 3, seed=5)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = S.stream_payload_ingest(spark, landed, state, max_files_per_trigger=1)
    batch_out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _same(streamed, jobs.ingest_landed_payloads(spark, landed, batch_out))
    for feed in os.listdir(os.path.join(batch_out, "parsed")):
        _same(spark.read.parquet(os.path.join(state, "tables", "parsed", feed)), spark.read.parquet(os.path.join(batch_out, "parsed", feed)))


def test_a_folder_named_by_uri_streams_every_row_and_reruns_change_nothing(spark, tmp_path):
    landed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "market_daily_obs.parquet"))
    landed.repartition(3).write.parquet(str(tmp_path / "in" / "market_daily_obs.parquet"))
    expected = sorted(map(tuple, C.current_table("market_daily_obs", landed).collect()), key=str)
    for _ in range(2):
        found = S.stream_upsert(spark, f"file://{tmp_path}/in", "market_daily_obs", str(tmp_path / "state"), max_files_per_trigger=1)
        assert found.columns == C.current_table("market_daily_obs", landed).columns
        assert sorted(map(tuple, found.collect()), key=str) == expected


def _market_rows(spark, path, days, value, loaded, mode="append"):
    rows = [("M", day, "VIXCLS", value, loaded) for day in days]
    table = spark.createDataFrame(rows, "market string, obs_date string, series_id string, value string, loaded string")
    table.selectExpr("market", "obs_date", "series_id", "value", "cast(loaded as timestamp) as loaded_at").coalesce(1).write.mode(mode).parquet(path)


def test_a_file_with_an_old_date_is_still_merged(spark, tmp_path):
    path = tmp_path / "market_daily_obs.parquet"
    _market_rows(spark, str(path), ["2024-01-02", "2024-01-03"], "1", "2024-01-04")
    first = set(path.glob("*.parquet"))
    state = str(tmp_path / "state")
    assert S.stream_upsert(spark, str(tmp_path), "market_daily_obs", state).count() == 2
    _market_rows(spark, str(path), ["2024-01-03", "2024-01-05"], "2", "2024-01-06")
    for late in set(path.glob("*.parquet")) - first:
        os.utime(late, (0, late.stat().st_mtime - 40 * 86400))
    merged = S.stream_upsert(spark, str(tmp_path), "market_daily_obs", state).collect()
    assert sorted((r.obs_date, r.number, r.versions) for r in merged) == [("2024-01-02", 1.0, 1), ("2024-01-03", 2.0, 2), ("2024-01-05", 2.0, 1)]


def test_a_table_file_that_has_grown_is_merged_anew(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    for days in (["2024-01-02"], ["2024-01-02", "2024-01-03", "2024-01-04"]):
        _market_rows(spark, str(tmp_path / "written"), days, "1", "2024-01-04", "overwrite")
        part = next((tmp_path / "written").glob("*.parquet"))
        (tmp_path / "landed" / "market_daily_obs.parquet").write_bytes(part.read_bytes())
        merged = S.stream_upsert(spark, str(tmp_path / "landed"), "market_daily_obs", str(tmp_path / "state"))
        assert merged.count() == len(days)


def test_merged_batches_leave_no_placeholder_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "market string, obs_date string, series_id string, value string, loaded_at timestamp"
    for day, value in ((1, "1.0"), (2, "2.0")):
        rows = [("a", "2020-01-01", "s", value, datetime(2020, 3, day)), ("a", f"2020-0{day}-05", "s", "5", datetime(2020, 3, day))]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/market_daily_obs.parquet")
    current = S.stream_upsert(spark, folder, "market_daily_obs", os.path.join(folder, "state"), max_files_per_trigger=1)
    found = sorted((r["obs_date"], r["value"], r["versions"], r["corrected"]) for r in current.collect())
    assert found == [("2020-01-01", "2.0", 2, True), ("2020-01-05", "5", 1, False), ("2020-02-05", "5", 1, False)]
