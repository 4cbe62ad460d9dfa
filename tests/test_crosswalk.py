"""The id crosswalk against a union-find over the same silver rows, and components of made-up graphs."""

from collections import Counter, defaultdict

import pytest

from brewlake import jobs
from brewlake.operators.components import connected_components
from brewlake.plans.crosswalk import brewery_id_crosswalk

SILVER = "run_id string, id string, name string, city string, state string, country string"


def _by_hand(rows) -> set[tuple]:
    parent, runs, first = {}, Counter(), {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in rows:
        if r.id is None or not r.id.strip():
            continue
        parent.setdefault(r.id, r.id)
        runs[r.id] += 1
        place = (r.name, r.city, r.state, r.country)
        traits = [r.id.lower()]
        if all(v is not None and v.strip(" ") for v in place):
            traits.append((r.name.strip(" ").lower(), *place[1:]))
        for trait in traits:
            parent[root(r.id)] = root(first.setdefault(trait, r.id))
    groups = defaultdict(list)
    for x in parent:
        groups[root(x)].append(x)
    return {(x, min(g, key=lambda i: (-runs[i], i)), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_crosswalk_of_whole_tables(spark, data_dir, scale):
    want = _by_hand(jobs.silver_transform(spark, f"{data_dir}/{scale}").select("id", "name", "city", "state", "country").collect())
    got = [tuple(r) for r in jobs.brewery_id_crosswalk(spark, f"{data_dir}/{scale}").collect()]
    assert len(got) == len(want) and set(got) == want


def test_ids_link_by_case_and_place_and_along_chains(spark):
    rows = [
        ("r1", "a", "Alpha", "cork", "cork", "ireland"), ("r2", "b", " ALPHA ", "cork", "cork", "ireland"),
        ("r3", "B", "Other", "rome", "lazio", "italy"), ("r1", "B", "Beta", "rome", "lazio", "italy"),
        ("r1", "c", "Gamma", None, "lazio", "italy"), ("r1", "d", "Gamma", None, "lazio", "italy"),
        ("r1", " ", "Alpha", "cork", "cork", "ireland"), ("r1", None, "Alpha", "cork", "cork", "ireland"),
    ]
    got = {tuple(r) for r in brewery_id_crosswalk(spark.createDataFrame(rows, SILVER)).collect()}
    assert got == {("a", "B", 3), ("b", "B", 3), ("B", "B", 3), ("c", "c", 1), ("d", "d", 1)}
    assert brewery_id_crosswalk(spark.createDataFrame([], SILVER)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (100, 102), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
