"""Jobs over a folder of tables, on the nine-record edge table and against the operators they join."""

import pytest

from brewlake import jobs
from brewlake.operators import quality
from brewlake.schema import CURATED_FIELDS, LINE_KEY, RAW_FIELDS
from brewlake.sources import api
from tests.rows import edge_lines


@pytest.fixture()
def folder(spark, scratch) -> str:
    edge_lines(spark).write.parquet(f"{scratch}/bronze_lines.parquet")
    return scratch


def test_curated_records_drop_the_address(spark, folder):
    found = jobs.project_curated(spark, folder)
    assert found.columns == [*LINE_KEY, *CURATED_FIELDS] and not {"street", "phone", "postal_code"} & set(found.columns)
    rows = {r.line_no: r for r in found.collect()}
    assert len(rows) == 9 and (rows[1].name, rows[1].city, rows[3].state) == ("Alpha", "  Sao Paulo ", None)


def test_first_record_of_an_id_stays_whole(spark, folder):
    found = jobs.dedup_by_key(spark, folder)
    assert found.columns == [*LINE_KEY, *RAW_FIELDS]
    assert sorted((r.line_no, r.id) for r in found.collect()) == [
        (1, "a"), (3, "b"), (4, "c"), (5, "d"), (6, "e"), (7, "f"), (8, "g"), (9, "A"),
    ]


def test_one_silver_directory(spark, folder):
    found = jobs.scan_silver_partition(spark, folder, "r1", "brazil", "sp")
    assert sorted(r.id for r in found.collect()) == ["A", "a", "b"]
    assert jobs.scan_silver_partition(spark, folder, "r1", "brazil", "rj").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_check_counts_what_paging_keeps(spark, data_dir, scale):
    log = spark.read.parquet(f"{data_dir}/{scale}/api_pages.parquet")
    paged = api.paginate(api.resolve_pages(log))
    ok = api.run_fetch_status(paged).where("fetch_ok").select("run_id")
    want = quality.check_payload(api.paged_records(paged).join(ok, "run_id", "left_semi"), ok)
    got = jobs.check_payload(spark, f"{data_dir}/{scale}")
    assert got.schema.names == want.schema.names and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
