"""From raw documents to packed training sequences.

Five stages, each working on all that the one before it kept: documents whose language can't be
told go, exact copies go, one document of each group of near-copies stays, documents that hold
a benchmark item go, and the rest is packed into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.decontamination import leaks_in
from brewlake.llm.exact_dedup import find_copies
from brewlake.llm.jobs import tokenizer_definition
from brewlake.llm.language import UNDETERMINED, fit_language_model, language_of
from brewlake.llm.packing import pack_documents
from brewlake.llm.simhash import find_near_copies
from brewlake.sources.lake import fresh_folder
from brewlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those in which no language is likelier than all others together."""
    found = language_of(docs, fit_language_model(docs))
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= 0.5))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of those with equal text."""
    copies = find_copies(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of each group of near-copies."""
    copies = find_near_copies(docs, shingle=3, distance=3).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return docs.where(F.size(leaks_in(F.col("text"), read_table(spark, sf_dir, "benchmark"))) == 0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences; one row per piece of a document."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``, writing each result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
