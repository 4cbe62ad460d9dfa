"""Corpus jobs over whole tables: each takes the session and the folder holding the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.common import hash_remainder
from brewlake.llm.decontamination import find_leaks
from brewlake.llm.exact_dedup import find_copies
from brewlake.llm.language import fit_language_model, language_of
from brewlake.llm.licences import find_licences
from brewlake.llm.packing import pack_documents
from brewlake.llm.periodic_runs import find_periodic_runs
from brewlake.llm.quality import score_quality
from brewlake.llm.ranked_search import search_documents
from brewlake.llm.repeated_text import remove_repeats
from brewlake.llm.sharding import shard_documents
from brewlake.llm.simhash import find_near_copies
from brewlake.llm.toxicity import score_toxicity
from brewlake.llm.urls import ALLOW, BLOCK, judge_urls
from brewlake.sources.tables import read_table

URL_RULES = (
    (ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"), (BLOCK, "net/es/"), (BLOCK, "net/fr/"),
)

#: Notices that are counted; others only add labels.
COUNTED_LICENCES = ("apache", "gpl", "mit")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the largest identifier among its exact copies."""
    return find_copies(read_table(spark, folder, "documents"), keep="largest")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one has, as a checksum."""
    cut = remove_repeats(read_table(spark, folder, "documents"), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, each with its place and checksum."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = hash_remainder("doc_id", 4) == 2
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    held_out = hash_remainder("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_quality(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    held_out = hash_remainder("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and where it stands."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_definition(), capacity=4096, end_id=2)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest identifier of its group of near-copies."""
    found = find_near_copies(read_table(spark, folder, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself word for word, its most repetitive passage, and checksums of the rest.

    The most repetitive passage holds its period most often; of equal ones the first, then that of the shortest period.
    """
    found = find_periodic_runs(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"),
    )))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    found = found.withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"), F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document names or quotes, and where it names the three most usual ones."""
    found = find_licences(read_table(spark, folder, "documents"))
    counted = F.filter("notices", lambda n: n["label"].isin(*COUNTED_LICENCES))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.withColumn("counted", counted).select(
        "doc_id", "n_words", F.size("counted").cast("long").alias("n_base"),
        F.array_min("counted.start").alias("first_word"), F.array_max("counted.start").alias("last_word"),
        joined(F.col("counted.label")).alias("base_labels"), joined(F.concat("notices.label", "spans.label")).alias("labels"),
        F.when(F.size("notices") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)
