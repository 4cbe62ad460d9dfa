"""Small input tables built by the tests (all values made up for the tests)."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from brewlake.schema import RAW_FIELDS

LINES_DDL = "run_id string, ingestion_date string, file_name string, line_no int, payload string"

# The nine-record edge table: (arrival, id, name, brewery_type, city, state, state_province, country).
EDGE_RECORDS = [
    (1, "a", "Alpha", " Micro ", "  Sao Paulo ", "SP", "SP", "Brazil"),
    (2, "a", "Alpha 2", "large", "Rio", "RJ", "RJ", "Brazil"),
    (3, "b", "Beta", "MICRO", "sao paulo", None, "SP", " brazil"),
    (4, "c", None, "brewpub", "New  York", "", "New York", "United States"),
    (5, "d", "Delta", None, None, None, None, None),
    (6, "e", "  ", "", "Cork", None, None, "Ireland"),
    (7, "f", "Phi", "micro", None, "Cork", None, "Ireland"),
    (8, "g", "Gamma", "unknown", "\t", "A/B", None, ""),
    (9, "A", "Upper", "micro", "Sao Paulo", "sp", None, "BRAZIL"),
]


def edge_payloads() -> list[tuple]:
    out = []
    for seq, rid, name, typ, city, state, prov, country in EDGE_RECORDS:
        rec = {f: None for f in RAW_FIELDS}
        rec.update(id=rid, name=name, brewery_type=typ, city=city, state=state, state_province=prov, country=country)
        out.append(("r1", "20260101", "part-0.json", seq, json.dumps(rec)))
    return out


def edge_lines(spark: SparkSession):
    return spark.createDataFrame(edge_payloads(), LINES_DDL)


def lines(spark: SparkSession, payloads: list[str], run_id: str = "r1"):
    rows = [(run_id, "20260101", "part-0.json", i + 1, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, LINES_DDL)
