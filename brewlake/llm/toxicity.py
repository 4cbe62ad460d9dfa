"""Toxicity by weak supervision.

Many weak voters, each a word of a lexicon or a pattern for the beginnings of words, look at
every document.  A generative label model estimates how often each voter speaks up on toxic and
on other documents, and how strongly voters repeat each other, without trusting any one of them.
Its posterior labels then train a linear classifier on the votes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that serve as patterns.
STEMS = (4, 5, 6, 7, 8)
#: Distinct toxic texts that a term must occur in, so that a few copies of one text make no voter.
FEWEST = 5
#: Standard deviations by which a term must be commoner in toxic texts than by chance.
ABOVE_CHANCE = 4
#: Common insults in four languages.  Together they are one voter, so that what the labels teach about
#: some of them holds for all.
INSULTS = frozenset("""
arsehole asshole bastard bigot bitch blockhead bonehead brat buffoon coward creep cretin crook degenerate dickhead dimwit dipshit
dolt douchebag dullard dumb dumbass dunce fool freak fucker halfwit hypocrite idiot idiots ignoramus imbecile jackass jerk liar loser
losers lowlife lunatic maggot moron morons motherfucker nitwit numbskull parasite pervert pig prick psycho rat retard scoundrel scum
scumbag shithead simpleton slob slut snake sucker stupid swine thug twat twit vermin wanker weasel weirdo whore wimp
abschaum arschloch blödmann depp dummkopf dreckskerl drecksau hurensohn idioten miststück penner schlampe schwachkopf schweinehund
trottel vollidiot volltrottel wichser
abruti abrutie bouffon connard connasse crétin débile enculé enfoiré imbécile ordure pourriture salaud salope
baboso bastardo cabrón capullo desgraciado estúpido estúpida gilipollas idiota imbécil malparido pendejo puta tarado zorra
""".split())


def terms_of(text: str | None) -> set[str]:
    """The distinct words of a text and, marked by ``*``, their beginnings."""
    words = set(WORD.findall(text.lower())) if text else set()
    return words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}


@dataclass
class Voters:
    """Terms with the voter each belongs to, and the classifier's weight for each voter; ``bias`` without any vote.

    Voter 0 speaks up for any word of the built-in lexicon.
    """

    terms: dict[str, int]
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.stems = {n: {t[:-1]: i for t, i in self.terms.items() if t[-1] == "*" and len(t) == n + 1} for n in STEMS}

    def votes(self, text: str | None) -> set[int]:
        words = set(WORD.findall(text.lower())) if text else set()
        found = {self.terms[w] for w in words & self.terms.keys()} | ({0} if words & INSULTS else set())
        for n, stems in self.stems.items():
            found |= {stems[w] for w in {w[:n] for w in words} & stems.keys()}
        return found

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[i] for i in self.votes(text))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def posterior_labels(votes: np.ndarray, by_hand: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """How likely each row of 0/1 ``votes`` is toxic, by a generative model of the voters.

    Also returned: how likely a document is toxic on which one voter alone speaks up, for each voter.
    Expectation-maximisation over a hidden label.  The labels given ``by_hand`` are one more voter,
    right in 19 of 20 cases; a voter that says nothing abstains.  Voters are not independent: the
    correlation of two voters within a class tells how much one repeats the other, and a vote's
    evidence is divided by the number of voters it repeats.
    """
    given = np.log(19) * np.where(by_hand > 0, 1, -1)
    label = np.where(by_hand > 0, 0.95, 0.05)
    sigmoid = lambda odds: 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    for _ in range(rounds):
        before = label
        speak = [((w @ votes) + 0.1) / (w.sum() + 1) for w in (1 - label, label)]
        centred = votes - np.outer(1 - label, speak[0]) - np.outer(label, speak[1])
        spread = np.sqrt((centred**2).mean(axis=0)) + 1e-6
        repeats = np.clip(centred.T @ centred / len(votes) / np.outer(spread, spread), 0, 1).sum(axis=0)
        said = np.log(speak[1] / speak[0])
        prior = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        prior = np.log(prior / (1 - prior))
        label = sigmoid(given + prior + votes @ (said / np.maximum(repeats, 1)))
        if np.abs(label - before).max() < 1e-4:
            break
    return label, sigmoid(prior + said)


def fit_linear(votes: np.ndarray, label: np.ndarray, penalty: float = 0.05, steps: int = 25) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on soft labels, by Newton steps.

    A vote never speaks against toxicity, so weights below 0 count as 0.
    """
    x = np.column_stack([votes, np.ones(len(votes))])
    ridge = np.diag(np.append(np.full(votes.shape[1], penalty), 1e-6))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - label) + ridge @ weights
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
        weights -= move / max(1.0, np.abs(move).max() / 2)
        weights[:-1] = np.maximum(0, weights[:-1])
    return weights[:-1], float(weights[-1])


def fit_voters(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int = 4000,
) -> Voters:
    """Learn from about ``rows`` labelled documents of each class.

    All terms vote that are commoner in toxic texts than chance explains, however rare they are.
    Terms of exactly the same documents, such as a word and its beginnings, are one voter.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    # The sample has a bounded number of rows, so it can be sent to every task.
    sample = marks.sampleBy("label", {k: min(1.0, rows / n) for k, n in sizes.items()}, seed=17)
    seen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    seen = seen.dropDuplicates(["label", "text"])

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(terms_of(t)) for t in texts], dtype=object)

    each = seen.select("id", "label", F.explode(terms("text")).alias("term"))
    toxic, clean = (min(rows, sizes.get(k, 0)) for k in (1, 0))
    chance = toxic / max(1, toxic + clean)
    expected = F.col("documents") * chance
    counts = each.groupBy("term").agg(
        F.sum("label").alias("in_toxic"), F.count("*").alias("documents"), F.bit_xor(F.xxhash64("id")).alias("holders"),
    ).where((F.col("in_toxic") >= FEWEST) & (F.col("in_toxic") > expected + ABOVE_CHANCE * F.sqrt(expected * (1 - chance))))
    chosen = counts.select("term", "holders").toPandas().sort_values("term")
    index = dict(zip(chosen["term"], (pd.factorize(chosen["holders"])[0] + 1).tolist(), strict=True))
    size = len(set(index.values())) + 1
    voters = Voters(index, np.full(size, 8.0), -4.0)  # without labels, any vote is enough

    @F.pandas_udf("array<int>")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(voters.votes(t)) for t in texts], dtype=object)

    cast = seen.select("label", vote("text").alias("votes")).toPandas()
    if cast["label"].nunique() < 2:
        return voters
    votes = np.zeros((len(cast), size))
    for row, found in enumerate(cast["votes"]):
        votes[row, list(found)] = 1
    label, alone = posterior_labels(votes, cast["label"].to_numpy())
    weights, bias = fit_linear(np.vstack([votes, np.eye(size)]), np.concatenate([label, alone]))
    # Without a word of the lexicon in the sample, nothing is known of its vote.
    weights[votes.sum(axis=0) == 0] = 0
    return Voters(index, weights, bias)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> DataFrame:
    """The probability that each document is toxic, from its whole text alone.

    ``labels`` holds ``id_col`` and ``label_col`` (1 toxic, 0 not, null unknown) for the documents to
    learn from.  Returns ``id_col`` and ``score``, one row per document, repeated rows included.  A
    null or empty text gets no vote and so the lowest score.  Without labels of both classes, any
    insult of the built-in lexicon makes a document toxic.
    """
    voters = fit_voters(docs, labels, id_col, text_col, label_col)
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.select(F.col(id_col), score(F.col(text_col)).alias("score"))
