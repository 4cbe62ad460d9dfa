"""Licence notices and texts, in documents made up for the tests."""

import random

from brewlake.llm.licences import TEXTS, LicenceScanner, SuffixAutomaton, find_licences


def test_matching_statistics_and_their_places():
    rng = random.Random(2)
    for _ in range(400):
        letters = rng.randint(1, 4)
        known = [[rng.randint(1, letters) for _ in range(rng.randint(1, 8))] for _ in range(rng.randint(1, 4))]
        stream = [rng.randint(1, letters + 1) for _ in range(25)]
        pieces = {tuple(s[i:j]) for s in known for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
        automaton = SuffixAutomaton(known)
        for end, (state, length) in enumerate(automaton.matches(stream), 1):
            assert length == next((k for k in range(end, 0, -1) if tuple(stream[end - k : end]) in pieces), 0)
            if length:
                piece = stream[end - length : end]
                assert automaton.places[state] == sorted(
                    (n, j) for n, s in enumerate(known) for j in range(length, len(s) + 1) if s[j - length : j] == piece)


def test_notices_stand_whole():
    rng = random.Random(4)
    for _ in range(400):
        notices = [("x", " ".join(rng.choice("abc") for _ in range(rng.randint(1, 4)))) for _ in range(3)]
        words = [rng.choice("abcd") for _ in range(30)]
        want = sorted(
            (label, i, len(n.split())) for label, n in notices for i in range(31 - len(n.split())) if words[i : i + len(n.split())] == n.split())
        assert sorted(LicenceScanner(notices, []).scan([w.encode() for w in words])[0]) == want


def test_texts_with_lost_and_changed_words(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("aeioulmnrst") for _ in range(5)) for _ in range(n))
    rows, want = [], {}
    for i, (label, text) in enumerate(TEXTS):
        words = text.split()
        edited = [w if k % 12 else "acme" for k, w in enumerate(words, 1)]
        rows += [(3 * i, f"{prose(50)} {text}\n{prose(20)}"), (3 * i + 1, " ".join(edited)), (3 * i + 2, " ".join(words[: len(words) // 4]) + prose(30))]
        want |= {3 * i: [label], 3 * i + 1: [label], 3 * i + 2: []}
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: [s.label for s in r.spans] for r in found} == want
    whole = next(r for r in found if r.doc_id == 0)
    assert whole.spans[0].start == 50 and whole.spans[0].covered == 1


def test_odd_documents(spark):
    rows = [(1, "The MIT-license, the mit\nLICENSE."), (1, "The MIT-license, the mit\nLICENSE."), (2, None), (None, ""), (3, "mitlicense émit license"),
            (4, "w " * 100_000 + "Apache License"), (5, "CC BY-NC-SA 4.0, not CC BY 9.0")]
    found = find_licences(spark.createDataFrame([(*r, "no", 1) for r in rows], "doc_id long, text string, spans string, n_words int")).collect()
    got = sorted(((r.doc_id, r.n_words, [tuple(n) for n in r.notices], r.spans) for r in found), key=str)
    assert got == sorted([
        (1, 6, [("mit", 1, 2), ("mit", 4, 2)], []), (1, 6, [("mit", 1, 2), ("mit", 4, 2)], []), (2, 0, [], []), (None, 0, [], []),
        (3, 3, [], []), (4, 100_002, [("apache", 100_000, 2)], []), (5, 11, [("cc-by-nc-sa", 0, 6)], []),
    ], key=str)
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
