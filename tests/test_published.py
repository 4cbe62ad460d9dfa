"""The published lake: runs appear whole, survive stops, and are replaced as one."""

import json

import pytest

from brewlake import jobs
from brewlake.plans.medallion import publish_runs, published_totals
from brewlake.sources.published import PublishedLake
from tests.rows import LINES_DDL


def _lines(spark, runs):
    """Lines of made-up breweries; ``runs`` maps run ids to breweries' ids and countries."""
    return spark.createDataFrame([
        (run, "20260101", "part-0.json", n, json.dumps({"id": i, "country": c}))
        for run, breweries in runs.items() for n, (i, c) in enumerate(breweries, 1)
    ], LINES_DDL)


def _seen(published):
    return {r.run_id: tuple(r)[1:] for r in published_totals(published).collect()}


def test_runs_appear_and_change_as_one(spark, scratch, monkeypatch):
    published = PublishedLake(spark, scratch)
    assert _seen(published) == {} and published.unused_folders().collect() == []
    publish_runs(_lines(spark, {"a": [("1", "x"), ("2", "x"), ("2", "y")], "b": [("1", "x"), ("3", "z")], "c": [(None, "x")]}), published)
    before = {"a": ("SUCCESS", 2, 1, 2), "b": ("SUCCESS", 2, 2, 2), "c": ("FAILED", 0, 0, 0)}
    assert _seen(published) == before
    changed = _lines(spark, {"a": [("7", "q")], "b": [(" ", "x")], "c": [("5", "x"), ("6", "y")]})

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):  # all data is written, the commit is not
        patch.setattr(PublishedLake, "commit", stop)
        publish_runs(changed, published)
    assert _seen(published) == before
    assert {(r.layer, r.run_id) for r in published.unused_folders().collect()} == {(x, r) for x in ("silver", "gold") for r in "ac"}
    for _ in range(2):
        publish_runs(changed, published)
        assert _seen(published) == {"a": ("SUCCESS", 1, 1, 1), "b": ("FAILED", 0, 0, 0), "c": ("SUCCESS", 2, 2, 2)}
    assert {r.run_id: r.id for r in published.read("silver", as_of=1).where("country = 'z'").collect()} == {"b": "3"}
    record = {r.run_id: r for r in published.records().collect()}["a"]
    assert spark.read.parquet(record.artifacts.gold_path).collect()[0].country == "q"


def test_published_totals_agree_with_reprocessed_runs(spark, data_dir):
    folder = f"{data_dir}/odd"
    want = {
        r.run_id: (r.status, *((r.silver_row_count, r.gold_row_count, r.silver_row_count) if r.status == "SUCCESS" else (0, 0, 0)))
        for r in jobs.bronze_reprocess_runs(spark, folder).collect()
    }
    assert {r.run_id: tuple(r)[1:] for r in jobs.atomic_run_publish(spark, folder).collect()} == want
