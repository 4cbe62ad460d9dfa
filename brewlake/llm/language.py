"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training counts by its log frequency in each language.  An unseen word is
scored letter by letter: each letter by the longest n-gram ending there that training has
seen, which makes the method work for endings and stems of words it never met.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"\p{L}+")
UNDETERMINED = "und"
LONGEST = 4
#: Slots for hashed n-grams of each length.
SLOTS = 2**16


def _grams(text: str) -> list[np.ndarray]:
    """For n from 1 to LONGEST, the slot of the n-gram that ends at each letter of ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    found, total = [], np.zeros(len(codes), np.uint64)
    for n in range(LONGEST):
        total = total * np.uint64(0x100000001B3) + np.concatenate([np.zeros(n, np.uint64), codes])[: len(codes)]
        mixed = total * np.uint64(0x9E3779B97F4A7C15)
        found.append((mixed >> np.uint64(48)).astype(np.int32) % SLOTS)
    return found


def _evidence(counts: np.ndarray) -> np.ndarray:
    """Log frequency in each language (columns), less the mean over languages."""
    logs = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts)))
    return (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


@dataclass
class LanguageModel:
    """Word and n-gram evidence for each of ``languages``."""

    languages: list[str]
    rows: dict[str, int] = field(default_factory=dict)
    words: np.ndarray | None = None
    grams: list[np.ndarray] = field(default_factory=list)
    seen: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def of_counts(cls, counts: pd.DataFrame) -> LanguageModel:
        """Build from rows of ``lang``, ``word`` and ``count``."""
        languages = sorted(counts["lang"].unique())
        if not languages:
            return cls([])
        column = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
        rows, words = pd.factorize(counts["word"])
        table = np.zeros((len(words), len(languages)))
        np.add.at(table, (rows, column), counts["count"])
        text = " " + " ".join(words)
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        owner = np.cumsum(letters == 32) - 1
        grams, seen = [], []
        for slots in _grams(text):
            use = letters != 32
            totals = np.column_stack([np.bincount(slots[use], t[owner[use]], SLOTS) for t in table.T])
            grams.append(_evidence(totals))
            seen.append(totals.sum(axis=1) > 0)
        return cls(languages, {w: i for i, w in enumerate(words)}, _evidence(table), grams, seen)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        words = WORD.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        rows = np.fromiter((self.rows.get(w, -1) for w in words), np.int64, len(words))
        total = self.words[rows[rows >= 0]].sum(axis=0, dtype=np.float64)
        if (unseen := np.flatnonzero(rows < 0)).size:
            slots = _grams(" " + " ".join([words[i] for i in unseen]))
            open_at = np.ones(len(slots[0]), bool)
            for n in reversed(range(LONGEST)):  # from the longest n-gram to the single letter
                use = open_at & self.seen[n][slots[n]]
                total += self.grams[n][slots[n][use]].sum(axis=0, dtype=np.float64) / LONGEST
                open_at &= ~use
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_language_model(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", rows: int = 2000,
) -> LanguageModel:
    """Learn from every word of about ``rows`` documents of each language.

    Rows with a null language or text teach nothing.  Without any usable row the model knows no
    language and calls every text undetermined.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    sample = known.sampleBy("lang", {k: min(1.0, rows / n) for k, n in sizes.items()}, seed=17)
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    # Arrow columns take a fraction of the memory that collected rows would.
    return LanguageModel.of_counts(words.groupBy("lang", "word").count().toArrow().to_pandas())


def language_of(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct column ``lang_pred``, ``score`` for the whole text of each row of ``docs``.

    ``lang_pred`` is a learned language and ``score`` its probability; a text that is null or has
    no letter is ``und`` with score 0.  Of languages that tie, the first in order is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(F.col(text_col))
