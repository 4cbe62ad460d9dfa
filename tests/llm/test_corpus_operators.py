"""The corpus operators against plain-Python versions of what they compute, on small made-up tables.

The rows hold nulls, empty and very long texts, repeated rows, ties, and extra columns named like results.
"""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from brewlake.llm.decontamination import find_leaks
from brewlake.llm.exact_dedup import find_copies
from brewlake.llm.jobs import URL_RULES, tokenizer_definition
from brewlake.llm.language import LanguageModel, fit_language_model, language_of
from brewlake.llm.packing import pack_documents
from brewlake.llm.quality import score_quality
from brewlake.llm.repeated_text import remove_repeats
from brewlake.llm.sharding import shard_documents
from brewlake.llm.simhash import find_near_copies, spanning_links
from brewlake.llm.toxicity import score_toxicity
from brewlake.llm.urls import BLOCKED_NAMES, ORDINARY_NAMES, judge_urls

SCHEMA = "doc_id long, text string, lang string, score string, kept string, node int, size string, id string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so", "na") for b in ("b", "d", "n", "r", "st", "l", "m", "p", "ck")]


def _documents() -> list[tuple]:
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    texts = [prose(rng.randint(1, 120)) for _ in range(60)]
    passage = prose(30)
    texts += [f"{prose(20)} {passage} {prose(15)}" for _ in range(8)] + [texts[3]] * 5 + [texts[7] + " end"] * 2
    texts += ["end <|endoftext|> of text", "ka<|startoftext|>lo", "KA<|EndOfText|>lo"]
    texts += [None, "", "", " \n\t ", "...", "Ünï cödé " * 20, prose(30_000), passage, prose(13), "a"]
    ids = [-4, 10**12, *range(100, 98 + len(texts))]
    rng.shuffle(texts)
    return [(i, t, "xx", "1", "no", 7, "9", "z") for i, t in zip(ids, texts, strict=True)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_copies(docs, rows, keep):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    pick = max if keep == "largest" else min
    found = {r.doc_id: r for r in find_copies(docs, keep=keep).collect()}
    assert len(found) == len(rows)
    for i, t, *_ in rows:
        group, r = groups[t or ""], found[i]
        assert (r.keep_id, r.group_size, r.kept) == (pick(group), len(group), i == pick(group))
        assert r.text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def test_exact_copies_of_repeated_rows_and_null_identifiers(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.kept, r.group_size) for r in find_copies(df).collect()), key=str)
    assert found == sorted([(1, True, 3), (1, True, 3), (None, False, 3), (None, True, 1)], key=str)


def _without_repeats(rows: list[tuple]) -> dict[int, tuple[int, int, str]]:
    first, want = {}, {}
    for i, t, *_ in sorted(rows):
        words = (t or "").encode().split()
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) != i:
                gone[k : k + 13] = True
        want[i] = (len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode())
    return want


def test_repeated_passages(docs, rows):
    want = _without_repeats(rows)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 200


def test_a_passage_that_recurs_within_and_across_documents(spark):
    line = " ".join(WORDS[:9])
    texts = [f"{line} " * n + " ".join(WORDS[n : n + 20]) + f" {line}" * 3 for n in range(12)] + ["la " * 50, "la " * 40 + "end"]
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(df).collect()}
    assert got == _without_repeats(rows)


def test_shards_are_even_and_whole(docs, rows):
    placed = shard_documents(docs, shards=4).collect()
    assert sorted((r.doc_id, r.text or "") for r in placed) == sorted((i, t or "") for i, t, *_ in rows)
    slots = defaultdict(list)
    for r in placed:
        assert r.size == len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_larger_than_a_shard_are_cut(spark):
    df = spark.createDataFrame([(i, "same text" if i % 3 else f"text {i:04}") for i in range(900)], "doc_id long, text string")
    sizes = defaultdict(int)
    for r in shard_documents(df, shards=8).collect():
        sizes[r.shard] += r.size
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 30


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, rows):
    marks = {i: _fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in marks}
    changed = True
    while changed:  # spread the smallest identifier over all links
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3 and group[a] < group[b]:
                    group[b], changed = group[a], True
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in find_near_copies(docs).collect()}
    assert got == {i: (marks[i], group[i]) for i in marks}


def test_links_span_a_dense_bucket():
    rng = random.Random(2)
    values = np.array([sum(1 << b for b in rng.sample(range(20), 4)) for _ in range(300)], np.uint64)
    links, seen = list(spanning_links(values, 3)), {int(values.min())}
    assert len(links) <= len(set(values.tolist())) - 1
    assert all((a ^ b).bit_count() <= 3 for a, b in links) and seen


def test_benchmark_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(9)
    prose = lambda n: [rng.choice(WORDS) + str(rng.randint(0, 9)) for _ in range(n)]
    items = [prose(30), prose(45), prose(3)]
    edited = [items[1][0], "changed", *items[1][2:]]
    texts = [prose(50) + items[0] + prose(9), prose(5) + edited, prose(200), items[2], prose(8) + items[0][:9], [], [w.upper() + "," for w in items[0]]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start_word, r.similarity) for r in find_leaks(df, bench).collect()}
    assert found.keys() == {(0, 0), (1, 1), (3, 2), (6, 0)}
    assert found[0, 0] == (50, 1.0) and 0.8 <= found[1, 1][1] < 1
    assert find_leaks(df, bench.limit(0)).count() == 0


def test_a_text_shorter_than_the_benchmark_item_is_compared_as_a_whole(spark):
    item = [f"{w}{i}" for i, w in enumerate(WORDS[:36])]
    texts = [item[:-1], item[1:], item[3:-3], item[:20], item[:4]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(WORDS[40:43]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.similarity, r.start_word, r.n_words) for r in find_leaks(df, bench).collect()}
    assert found == {(0, 1): (31 / 32, 0, 35), (1, 1): (31 / 32, 0, 35), (2, 1): (26 / 32, 0, 30)}


def test_packing_keeps_every_token(docs, rows):
    definition = tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in rows}
    pieces = pack_documents(docs, definition, capacity=512).collect()
    tokens, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert len(part) == p.length and p.doc_tokens == len(ids[p.doc_id])
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == p.ids_crc32
        tokens[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert tokens == {i: len(t) for i, t in ids.items()} and sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert sum(tokens.values()) > 0.97 * 512 * (len(sequences) - 1)


def test_url_rules_and_classifier(spark):
    urls = [
        ("https://A.example.COM/en/1?x", "example.com/en/", "block"), ("http://www.example.com/en/", "www.example.com/en/", "allow"),
        ("http://example.com/de/1#a", "com/", "allow"), ("http://a.net/es/x", "net/es/", "block"), ("http://therin.notnet/es/", None, None),
        ("http://therin.example.net/frx", None, "allow"), ("http://m.casino-win.example.org/de/5", None, "block"), (None, None, "allow"), ("no scheme", None, "allow"),
    ]
    df = spark.createDataFrame([(i, u, "x") for i, (u, _, _) in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(df, URL_RULES).collect()}
    assert [got[i].rule for i in range(len(urls))] == [r for _, r, _ in urls]
    assert all(v in (None, got[i].verdict) for i, (_, _, v) in enumerate(urls))
    assert (got[0].host, got[0].path) == ("a.example.com", "/en/1") and (got[7].host, got[8].path) == ("", "")


def test_urls_of_names_outside_the_training_table(spark):
    # Made-up hosts.
    blocked = """grandcasino-monte casino-bonus-club slot-machines-free betting-tips24 porntube-hd sexchat-free xxxclips adultfriends
        viagra-discount cheap-cialis pills-express adserving-media clicktracking warez-portal keygen-download escort-service""".split()
    ordinary = """townlibrary state-university kunsthalle-seestadt village-school gardening-tips morning-post hospital-trust recetas-del-sur
        chess-circle railway-museum statistics-course sailing-school pottery-studio dairy-farm essexcricket translation-office""".split()
    assert not {*blocked, *ordinary} & {*BLOCKED_NAMES, *ORDINARY_NAMES}
    df = spark.createDataFrame([(i, f"https://www.{n}.net/page/3") for i, n in enumerate(blocked + ordinary)], "page_id long, url string")
    found = {r.page_id: r.verdict == "block" for r in judge_urls(df, []).collect()}
    assert sum(found[i] for i in range(16)) >= 13
    assert sum(found[i] for i in range(16, 32)) <= 1


def test_language_held_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = fit_language_model(docs.where("doc_id % 2 = 0"))
    test = docs.where("doc_id % 2 = 1 and lang is not null")
    right = test.select((language_of(test, model)["lang_pred"] == test["lang"]).cast("int").alias("right"))
    assert right.selectExpr("avg(right)").first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",), ("½ ² ٣ Ⅷ",)], "text string")
    assert {tuple(r[0]) for r in odd.select(language_of(odd, model)).collect()} == {("und", 0.0)}


def test_single_unknown_letter_has_a_language():
    counts = pd.DataFrame({"lang": ["de", "en"], "word": ["haus", "xenon"], "count": [1, 1]})
    assert LanguageModel.of_counts(counts).predict("x")[0] == "en"
    assert LanguageModel.of_counts(counts.assign(word="a")[:1]).predict("a") == ("de", 1.0)


def test_every_word_of_every_language_counts(spark):
    rows = [("common", " ".join(WORDS[:20]))] * 50 + [("rare", " ".join(WORDS[30:40] + WORDS[30:34]))]
    model = fit_language_model(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["common", "rare"]
    assert set(model.rows) == {*WORDS[:20], *WORDS[30:40]}
    assert model.predict(" ".join(WORDS[30:34]))[0] == "rare"


@pytest.mark.parametrize(("score", "column"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_classifiers_held_out(spark, data_dir, score, column):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, labels.where("doc_id % 5 <> 0")).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    high = [r.score for r in scored if r[column] == 1]
    low = [r.score for r in scored if r[column] == 0]
    assert np.mean([h > x for h in high for x in low]) > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score(odd, labels.limit(0)).collect())


@pytest.fixture(scope="module")
def rare_insults(spark):
    """Made-up documents: a fifth are toxic, each by one of 60 made-up insults, which are in 10 documents each."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=12)) + (f" {WORDS[i % 60]}qo" if i < 600 else "") for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs, docs.selectExpr("doc_id", "int(doc_id < 600) as toxic")


def test_rare_insults_make_a_document_toxic(spark, rare_insults):
    docs, labels = rare_insults
    scored = score_toxicity(docs, labels.where("doc_id % 600 >= 60 or doc_id >= 600")).where("doc_id < 60 or doc_id >= 2400").collect()
    assert np.mean([r.score >= 0.5 for r in scored if r.doc_id < 60]) > 0.9
    assert np.mean([r.score >= 0.5 for r in scored if r.doc_id >= 2400]) < 0.05


def test_a_listed_insult_weighs_what_the_labels_teach(spark, rare_insults):
    docs, labels = rare_insults
    asked = spark.createDataFrame([(9000, "kab idiot lod"), (9001, "kab kabqo lod")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_toxicity(docs.union(asked), labels).where("doc_id >= 9000").collect()}
    assert score[9000] < 0.5 < score[9001]  # the labels never show a listed word


def test_empty_tables_give_empty_results(empty):
    definition = tokenizer_definition(os.environ["TOKENIZER_DIR"])
    for result in (find_copies(empty), remove_repeats(empty), shard_documents(empty), find_near_copies(empty), pack_documents(empty, definition)):
        assert result.count() == 0
