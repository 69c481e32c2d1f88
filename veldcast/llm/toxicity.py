"""Toxicity scores from weak supervision.

Words and word beginnings that mark toxic texts become voters.  A generative
model of the votes estimates how accurate each voter is and which voters
repeat each other, and gives every training text a probability of being
toxic.  A linear classifier is trained on these probabilities and scores
whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.llm import corpus

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that can vote, besides whole words.
STEMS = (4, 5, 6)
#: Bound of the sample of labelled texts that the models are fitted on, and of the voters.
MAX_TRAINING_TEXTS = 20_000
MAX_VOTERS = 300
#: A voter's texts must be toxic at least to this share.
VOTER_PRECISION = 0.8
#: Share of the voters with equally many texts that chance may explain.
CHANCE_SHARE = 0.1
#: How far a given label is trusted by the generative model.
LABEL_ACCURACY = 0.95
THRESHOLD = 0.3


def terms(text: str) -> set[str]:
    """A text's lower-case words, and their beginnings marked with an asterisk."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({word[:n] + "*" for word in words if len(word) > n} for n in STEMS))


def near_copy_key(text: str) -> int:
    """The same number for most edits of one text: the smallest hash of its word triples."""
    words = pd.util.hash_array(np.array(WORD.findall(text.lower()) or [""], object))
    triples = words if len(words) < 3 else words[:-2] * np.uint64(3) ^ words[1:-1] * np.uint64(5) ^ words[2:] * np.uint64(7)
    return int((triples * np.uint64(0x9E3779B97F4A7C15)).min() >> np.uint64(1))


def training_texts(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """At most about ``limit`` labelled texts (``doc_id``, ``text``, ``toxic``), drawn by a hash of their id."""
    known = labels.filter("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, limit / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return corpus.texts(docs).join(drawn, "doc_id")


def find_voters(training: DataFrame) -> list[str]:
    """Terms whose texts are toxic far more often than chance explains.

    Near copies count once.  All ``n`` texts of a term are toxic by chance
    with the base rate to the power ``n``; terms of ``n`` texts can vote if
    that explains few of the toxic ones among them.
    """

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(copy=[near_copy_key(t) for t in batch["text"]])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                found = terms(text)
                seen.update(found)
                if label:
                    toxic.update(found)
        if seen:
            yield pd.DataFrame({"term": list(seen), "n": list(seen.values()), "n_toxic": [toxic[t] for t in seen]})

    single = training.mapInPandas(key, "doc_id long, text string, toxic int, copy long").dropDuplicates(["copy"]).persist()
    base = single.agg(F.avg("toxic")).first()[0] or 0.0
    counts = (
        single.mapInPandas(count, "term string, n long, n_toxic long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter("n >= 3")
        .persist()
    )
    precise = F.col("n_toxic") >= VOTER_PRECISION * F.col("n")
    sizes = counts.filter("n < 64").groupBy("n").agg(F.count("*").alias("terms"), F.count_if(precise).alias("toxic_terms"))
    enough = min((n for n, all_, toxic in sizes.collect() if all_ * base**n < CHANCE_SHARE * toxic), default=64)
    chosen = (
        counts.filter(precise & (F.col("n_toxic") >= enough))
        .orderBy(F.desc("n_toxic"), "term")
        .limit(MAX_VOTERS)
        .collect()
    )
    single.unpersist()
    counts.unpersist()
    return [row["term"] for row in chosen]


def voting(frame: DataFrame, voters: list[str]) -> DataFrame:
    """All columns but ``text``, and the numbers of the voters that fire in the whole text."""
    number = {term: i for i, term in enumerate(voters)}
    words = {t for t in voters if not t.endswith("*")}
    stems = {n: {t[:-1] for t in voters if t.endswith("*") and len(t) == n + 1} for n in STEMS}

    def vote(text: str) -> list[int]:
        found = set(WORD.findall(text.lower()))
        fired = [number[w] for w in found & words]
        for n, known in stems.items():
            if known:
                fired += [number[s + "*"] for s in {w[:n] for w in found if len(w) > n} & known]
        return sorted(fired)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(votes=[vote(t) for t in batch.pop("text")])

    kept = ", ".join(f"{name} {kind}" for name, kind in frame.dtypes if name != "text")
    return frame.mapInPandas(run, f"{kept}, votes array<int>")


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 15) -> np.ndarray:
    """The probability that each text is toxic, from its votes and its given label.

    Expectation maximisation over the voters' firing rates in toxic and
    other texts.  Voters whose votes go together beyond what the class
    explains share one vote: each is weighted by the inverse of its summed
    correlation with all others.
    """
    toxic = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    trust = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * np.where(labels == 1, 1, -1)
    for _ in range(rounds):
        rate = [(weight @ votes + 0.1) / (weight.sum() + 1) for weight in (1 - toxic, toxic)]
        residual = votes - np.outer(1 - toxic, rate[0]) - np.outer(toxic, rate[1])
        spread = np.sqrt((residual**2).mean(axis=0)) + 1e-9
        correlation = (residual.T @ residual) / len(votes) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 0)
        share = 1 / (1 + np.clip(correlation, 0, 1).sum(axis=1))
        fired, silent = np.log(rate[1] / rate[0]) * share, np.log((1 - rate[1]) / (1 - rate[0])) * share
        prior = np.log((toxic.mean() + 1e-6) / (1 - toxic.mean() + 1e-6))
        toxic = 1 / (1 + np.exp(-np.clip(prior + trust + votes @ (fired - silent) + silent.sum(), -30, 30)))
    return toxic


def fit_linear(votes: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic regression on probabilities, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    weights = np.zeros(x.shape[1])
    penalty = np.r_[np.full(votes.shape[1], ridge), 1e-3]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + penalty * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        weights -= np.linalg.solve(curve, slope)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Voters and their weights."""

    voters: list[str]
    weights: list[float]
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``score`` from 0 to 1 and ``predicted`` for every row; a null text counts as empty."""
        weights = F.array(*[F.lit(w) for w in self.weights]) if self.weights else F.array(F.lit(0.0))
        voted = voting(corpus.texts(docs), self.voters)
        total = F.aggregate("votes", F.lit(self.intercept), lambda sum_, i: sum_ + F.get(weights, i))
        scored = voted.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on labelled texts; without toxic ones among them every score is 0."""
    training = training_texts(docs, labels).persist()
    voters = find_voters(training)
    rows = voting(training, voters).toPandas()
    training.unpersist()
    if not len(rows) or not rows["toxic"].any() or not voters:
        share = float(rows["toxic"].mean()) if len(rows) else 0.0
        return ToxicityModel([], [], float(np.log(share / (1 - share))) if 0 < share < 1 else -30.0)
    votes = np.zeros((len(rows), len(voters)))
    for i, fired in enumerate(rows["votes"]):
        votes[i, fired] = 1
    weights = fit_linear(votes, label_model(votes, rows["toxic"].to_numpy()))
    return ToxicityModel(voters, [float(w) for w in weights[:-1]], float(weights[-1]))


def held_out(doc_id: str = "doc_id"):
    """The quarter of documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def score_with_holdout(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores for every document from a model that has seen no label of the held-out quarter."""
    model = train(docs, labels.filter(~held_out()))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the ``documents`` table, learnt from ``labels``."""
    return score_with_holdout(corpus.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
