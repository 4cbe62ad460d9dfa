"""Quality classifier: a regularised quadratic discriminant on statistics of the text.

Each class of labelled documents gets a mean and a covariance, shrunk towards its diagonal
and the covariance of all.  A text's score compares the two Gaussian log densities, which
are Mahalanobis distances through Cholesky factors computed once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.common import settled

STATISTICS = (
    "log_bytes", "word_length", "capitals", "digits", "marks", "symbols", "spaces", "line_breaks", "distinct_words",
    "commonest_word", "bare_words", "distinct_lines",
)


def _bytes_in(chars: str) -> np.ndarray:
    kind = np.zeros(256)
    kind[list(chars.encode())] = 1
    return kind


#: Which of the 256 byte values belong to each kind of character.
BYTE_KINDS = np.array([
    _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_in("0123456789"), _bytes_in(".,;:!?'\"()-"),
    _bytes_in("#$%&*+/<=>@[\\]^_`{|}~"), _bytes_in(" \t"), _bytes_in("\n"),
]).T


def text_statistics(text: bytes) -> list[float]:
    """The values of ``STATISTICS``: shares go through an arcsine root, so that small ones differ."""
    size = max(1, len(text))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ BYTE_KINDS / size
    words, lines = text.split(), text.split(b"\n")
    count, n = Counter(words), max(1, len(words))
    more = [
        len(count) / n, max(count.values(), default=0) / n,
        sum(k for w, k in count.items() if w.isalpha() or w[0] > 127) / n, len(set(lines)) / len(lines),
    ]
    roots = np.arcsin(np.sqrt(np.clip([*shares, *more], 0, 1)))
    return [float(np.log1p(len(text))), float(np.log1p(len(text) / n)), *roots.tolist()]


@dataclass
class Discriminant:
    """Per class: prior, mean, inverse Cholesky factor and log determinant."""

    prior: float
    means: np.ndarray | None = None
    factors: np.ndarray | None = None
    logs: np.ndarray | None = None

    @classmethod
    def of_moments(cls, moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrink: float) -> Discriminant:
        """From each class's count, sums and sums of products."""
        total = sum(n for n, _, _ in moments.values())
        prior = (moments[1][0] if 1 in moments else 0) / total if total else 0.5
        if len(moments) < 2:
            return cls(prior)
        means = np.array([moments[k][1] / moments[k][0] for k in (0, 1)])
        own = [moments[k][2] / moments[k][0] - np.outer(m, m) for k, m in zip((0, 1), means, strict=True)]
        pooled = (1 - prior) * own[0] + prior * own[1]
        shrunk = [(1 - shrink) * c + shrink * np.diag(np.diag(pooled)) + 1e-4 * np.eye(len(c)) for c in own]
        lower = [np.linalg.cholesky(c) for c in shrunk]
        return cls(prior, means, np.array([np.linalg.inv(x) for x in lower]), np.array([2 * np.log(np.diag(x)).sum() for x in lower]))

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row; the prior if training saw one class or none."""
        if self.means is None:
            return np.full(len(values), self.prior)
        far = [(((values - m) @ f.T) ** 2).sum(axis=1) + d for m, f, d in zip(self.means, self.factors, self.logs, strict=True)]
        odds = (far[0] - far[1]) / 2 + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_discriminant(labelled: DataFrame, shrink: float = 0.1) -> Discriminant:
    """Fit to all rows of ``values`` (the statistics) and ``label`` (0 or 1; null rows are left out).

    Only sums come to the driver: one row for each class, whatever the size of the table.
    """
    k = range(len(STATISTICS))
    pairs = [(i, j) for i in k for j in k if i <= j]
    x = lambda i: F.col("values")[i]
    rows = labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), *[F.sum(x(i)).alias(f"s{i}") for i in k], *[F.sum(x(i) * x(j)).alias(f"p{i}_{j}") for i, j in pairs],
    ).collect()
    moments = {}
    for r in rows:
        products = np.zeros((len(k), len(k)))
        for i, j in pairs:
            products[i, j] = products[j, i] = r[f"p{i}_{j}"]
        moments[r["label"]] = (r["n"], np.array([r[f"s{i}"] for i in k]), products)
    return Discriminant.of_moments(moments, shrink)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> DataFrame:
    """The probability that each document is of good quality, from its whole text alone.

    ``labels`` holds ``id_col`` and ``label_col`` (1 good, 0 bad, null unknown) for the documents to
    learn from.  Returns ``id_col`` and ``score``, one row per document.  A null text counts as
    empty and has a score too.  Repeated rows each get one.  If the labels name one class or none,
    every score is that class's share, or one half.
    """
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    measured = settled(docs.select(F.col(id_col), statistics(text).alias("values")))
    marks = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
    model = fit_discriminant(measured.join(marks, id_col))

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(values.to_list())) if len(values) else [], dtype=float)

    return measured.select(id_col, score("values").alias("score"))
