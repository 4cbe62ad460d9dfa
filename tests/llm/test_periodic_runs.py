"""Repeated words against a search of all periods, on sequences made up for the tests."""

import random

import numpy as np
import pytest

from brewlake.llm.periodic_runs import find_periodic_runs, periodic_runs, runs_of
from brewlake.llm.suffix_tree import CommonExtensions, SuffixTree

SCHEMA = "doc_id long, text string, runs string, id int"


def all_runs(words, exponent, least):
    """Every stretch that keeps a period as long as it can, by trying all periods from the smallest."""
    found, n = [], len(words)
    for q in range(1, n // exponent + 1):
        begin = 0
        while begin + q < n:
            end = begin
            while end + q < n and words[end] == words[end + q]:
                end += 1
            run = (begin, end - begin + q, q)
            inside = any(q % p == 0 and s <= run[0] and s + k >= run[0] + run[1] for s, k, p in found)
            if run[1] >= max(least, exponent * q) and not inside:
                found.append(run)
            begin = max(end, begin) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequences(count):
    rng = random.Random(11)
    for _ in range(count):
        letters = rng.randint(1, 4)
        word = [rng.randint(1, letters) for _ in range(rng.randint(1, 30))]
        for _ in range(rng.randint(0, 2)):
            at, period = rng.randrange(len(word)), rng.randint(1, 6)
            word += [word[at + i % min(period, len(word) - at)] for i in range(rng.randint(0, 30))]
        yield word


def test_all_runs_of_two_periods():
    for word in sequences(400):
        assert sorted(map(tuple, runs_of(np.array(word)).tolist())) == sorted(all_runs(word, 2, 0)), word


def test_long_runs_are_found_wherever_they_stand():
    for word in sequences(1500):
        words = [b"%d" % w for w in word]
        assert list(map(tuple, periodic_runs(words).tolist())) == all_runs(word, 4, 6), word


def test_common_extensions():
    for word in sequences(50):
        common = CommonExtensions(*SuffixTree(word).tour())
        for a in range(len(word)):
            for b in range(a + 1, len(word)):
                want = next((k for k in range(len(word) - b) if word[a + k] != word[b + k]), len(word) - b)
                assert common.of(np.array([a]), np.array([b]))[0] == want


def test_documents(spark):
    long = " ".join(f"w{i % 900}" for i in range(20_000))
    rows = [
        (1, "a b c " * 5 + "d"), (2, None), (3, ""), (4, "one two three"), (5, "x\t\n" * 7), (5, "x\t\n" * 7), (None, "y y y y y"), (6, long),
        (7, "Ab aB " * 4),
    ]
    found = find_periodic_runs(spark.createDataFrame([(*r, "no", 3) for r in rows], SCHEMA).repartition(3)).collect()
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in found), key=str)
    assert got == sorted([
        (1, 16, [(0, 15, 3)], "a b c d"), (2, 0, [], ""), (3, 0, [], ""), (4, 3, [], "one two three"), (5, 7, [(0, 7, 1)], "x"),
        (5, 7, [(0, 7, 1)], "x"), (None, 5, [], "y y y y y"), (6, 20_000, [(0, 20_000, 900)], " ".join(f"w{i}" for i in range(900))),
        (7, 8, [(0, 8, 2)], "Ab aB"),
    ], key=str)


@pytest.mark.parametrize("columns", ["doc_id long, text string"])
def test_no_documents(spark, columns):
    assert find_periodic_runs(spark.createDataFrame([], columns)).collect() == []
