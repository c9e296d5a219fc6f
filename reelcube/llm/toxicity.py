"""Toxicity scores from a classifier that treats groups of people alike.

Trained on labels alone, a classifier learns that mentions of often attacked groups
are toxic, and rejects neutral texts about them. Here every labelled sentence that
names a group is also read with each other group in its place, and training penalises
the difference between the two scores along with the usual loss.

The model is a logistic regression over the presence of telling words and word
beginnings, so that it also knows the inflected forms of an insult. Both come, with
their weights, from a bounded sample of the labelled documents; every document is
scored on its whole text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that name groups of people; within a tuple they can stand for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("black", "white", "asian", "latino", "african", "arab"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
)
SAMPLE_ROWS = 20_000
MIN_CHI_SQUARE = 30.0  # chance alone hardly reaches it among millions of words
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 6)  # letters
THRESHOLD = 0.3  # score from which a text counts as toxic


def features_of(text: str | None) -> set[str]:
    """The distinct words of a text and their beginnings, which end in a star."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        weight = self.weights.get
        logit = self.bias + sum(weight(w, 0.0) for w in sorted(features_of(text) & self.weights.keys()))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, logit))))


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept from training: a fixed quarter by id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_weights(
    features: Sequence[np.ndarray], toxic: np.ndarray, swaps: np.ndarray, fairness: float = 1.0, ridge: float = 0.1, steps: int = 100
) -> np.ndarray:
    """Weights, bias last, by Newton's method with conjugate gradients.

    ``features`` has the columns of the features present in each text, and ``swaps`` a
    column per feature. A row of ``swaps`` is what a change of groups adds to and takes
    from a sentence's words; its squared score change counts ``fairness`` times. Time and
    memory grow with the features present, not with the square of their number.
    """
    size = swaps.shape[1]
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
    ridges = np.append(np.full(size, ridge), 1e-6)

    def logits(w: np.ndarray) -> np.ndarray:
        return np.bincount(rows, w[columns], len(features)) + w[-1]

    def gathered(x: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(columns, x[rows], size), x.sum())

    def penalty(w: np.ndarray) -> np.ndarray:
        return ridges * w + np.append(fairness * ((swaps @ w[:-1]) @ swaps), 0)

    def loss(w: np.ndarray) -> float:
        z = logits(w)
        return float(np.logaddexp(0, z).sum() - toxic @ z + w @ penalty(w) / 2)

    def newton_move(gradient: np.ndarray, spread: np.ndarray) -> np.ndarray:
        scale = ridges + np.append(fairness * (swaps**2).sum(axis=0), 0) + gathered(spread)
        move, left = np.zeros(size + 1), gradient.copy()
        ahead = left / scale
        now = first = left @ ahead
        for _ in range(10 * (size + 1)):
            if now <= 1e-8 * first:
                break
            bent = penalty(ahead) + gathered(spread * logits(ahead))
            length = now / (ahead @ bent)
            move += length * ahead
            left -= length * bent
            before, now = now, left @ (left / scale)
            ahead = left / scale + now / before * ahead
        return move

    weights = np.zeros(size + 1)
    now = loss(weights)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-logits(weights)))
        move = newton_move(penalty(weights) + gathered(p - toxic), p * (1 - p))
        length = 1.0
        while (after := loss(weights - length * move)) > now and length > 1e-6:
            length /= 2
        weights = weights - length * move
        if now - after < 1e-9 * max(1.0, abs(now)):
            break
        now = after
    return weights


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Fit the classifier on ``labels(doc_id, toxic)`` that are not held out.

    About ``sample_rows`` labelled documents, chosen by a hash of their ids, give the
    words and weights; every word that tells toxic from clean ones significantly has a
    weight. Labels other than 0 and 1, labels without a document and ids
    with both labels are ignored. Without any label every text scores 0.
    """
    known = (
        labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("__most"))
        .where("toxic = __most")
        .drop("__most")
    )
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.arrow_udf("array<string>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(features_of(t.as_py())) for t in texts], pa.list_(pa.string()))

    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("toxic", features("text").alias("words"))
    sample = sample.persist()
    try:
        n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        if not n:
            return ToxicityModel({}, -500.0)
        groups = [tuple(g) for g in identity_terms]
        terms = sorted(features_of(" ".join(t for g in groups for t in g)))
        a, b = F.col("with_toxic"), F.col("with_clean")
        c, d = F.lit(n_toxic) - a, F.lit(n - n_toxic) - b
        chi_square = n * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d)).cast("double")
        telling = (
            sample.select("toxic", F.explode("words").alias("word"))
            .groupBy("word")
            .agg(F.sum("toxic").cast("double").alias("with_toxic"), F.sum(1 - F.col("toxic")).cast("double").alias("with_clean"))
            .withColumn("chi_square", F.when((c + d > 0) & (a + c > 0) & (b + d > 0), chi_square))
            .where((F.col("chi_square") >= MIN_CHI_SQUARE) | F.col("word").isin(terms))
        )
        words = sorted({row.word for row in telling.select("word").collect()} | set(terms))
        column = {w: k for k, w in enumerate(words)}

        @F.arrow_udf("binary")
        def columns_of(texts: pa.Array) -> pa.Array:
            found = (np.array([column[w] for w in t if w in column], np.int32) for t in texts.to_pylist())
            return pa.array([f.tobytes() for f in found], pa.binary())

        rows = sample.select("toxic", columns_of("words").alias("columns")).collect()
    finally:
        sample.unpersist()
    present = [np.frombuffer(row.columns, np.int32) for row in rows]
    is_term = np.isin(words, terms)
    swaps = counterfactual_swaps(([words[k] for k in row[is_term[row]]] for row in present), groups, column)
    weights = fit_weights(present, np.array([row.toxic for row in rows], float), swaps, fairness)
    return ToxicityModel({w: float(weights[k]) for w, k in column.items() if weights[k]}, float(weights[-1]))


def counterfactual_swaps(
    sentences: Iterable[Sequence[str]], groups: Sequence[Sequence[str]], column: dict[str, int]
) -> np.ndarray:
    """For each pair of terms, the change of features by their swap, times the root of its count."""
    counts: dict[tuple[str, str], int] = {}
    for words in sentences:
        for group in groups:
            for old in set(words).intersection(group):
                for new in group:
                    if new not in words:
                        counts[old, new] = counts.get((old, new), 0) + 1
    changes = np.zeros((len(counts), len(column)))
    for k, ((old, new), count) in enumerate(sorted(counts.items())):
        changes[k, [column[f] for f in features_of(new)]] += math.sqrt(count)
        changes[k, [column[f] for f in features_of(old)]] -= math.sqrt(count)
    return changes


def text_score(model: ToxicityModel) -> Column:
    """The score of ``text``, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score("text")


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """All rows and columns of ``documents`` with ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Null and empty texts get the score of a text without telling words. Columns that had
    these names before are replaced.
    """
    scored = documents.withColumn("score", text_score(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, all columns, whose score is below the threshold."""
    return documents.where(text_score(model) < threshold)
