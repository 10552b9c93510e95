"""Toxicity scores from confirmed toxic texts plus unlabelled ones.

Only toxic examples are trusted; the rest of the training texts are a mixture
of toxic and clean ones.  The classifier minimises the non-negative
positive-unlabelled risk (Kiryo et al., 2017): the part of the unlabelled risk
that toxic texts explain, known from the class prior, is taken out, and the
remainder is kept from going below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.words import hash_spans, lower_bytes, mix, word_bounds

FEATURE_BITS = 20
PREFIXES = (4, 6)  # bytes; they carry inflected and compound forms
FIT_BLOCK = 256  # texts whose features are summed at a time


class FeatureRows(NamedTuple):
    """The features of many texts end to end; those of text ``k`` reach from ``ends[k]`` to ``ends[k + 1]``."""

    columns: np.ndarray
    ends: np.ndarray

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for at in range(0, len(self.ends) - 1, FIT_BLOCK):
            ends = self.ends[at : at + FIT_BLOCK + 1]
            yield slice(at, at + len(ends) - 1), self.columns[ends[0] : ends[-1]].astype(np.intp), np.diff(ends)

    def by_text(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each text's features."""
        return np.concatenate([np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[columns], len(sizes))
                               for _, columns, sizes in self._blocks()])

    def by_feature(self, values: np.ndarray, width: int) -> np.ndarray:
        """The sum of the values of each feature's texts."""
        total = np.zeros(width)
        for texts, columns, sizes in self._blocks():
            np.add.at(total, columns, np.repeat(values[texts], sizes))
        return total


class Classifier(NamedTuple):
    """Weights per hashed feature and a bias, for texts as sets of features."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        z = float(self.weights[features].sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashed words and word beginnings of a whole text; none for an empty one."""
    data = lower_bytes(text)
    start, end = word_bounds(data)
    if len(start):  # punctuation around a word isn't part of it, unless there is nothing else
        letters, place = data > 96, np.arange(len(data))
        first = np.minimum.accumulate(np.where(letters, place, len(data))[::-1])[::-1][start]
        start = np.where(first < end, first, start)
        end = np.maximum(np.maximum.accumulate(np.where(letters, place + 1, 0))[end - 1], start + 1)
    found = [hash_spans(data, start, end)]
    for k, width in enumerate(PREFIXES, 1):
        long = end - start >= width
        found.append(mix(hash_spans(data, start[long], start[long] + width) + np.uint64(k)))
    return np.unique(np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def fit_classifier(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, min_texts: int = 5,
                   rounds: int = 150, rate: float = 0.1, penalty: float = 2e-4) -> Classifier:
    """Fit logistic weights by the non-negative positive-unlabelled risk.

    Features in fewer than ``min_texts`` positive texts are left out, and a
    penalty on absolute weights keeps words without a clear tendency at zero.
    Without examples, every text scores the prior.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    prior = float(np.clip(prior, 1e-4, 1 - 1e-4))
    base = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return Classifier(weights, base)
    seen = np.zeros(len(weights), np.int32)
    for text in positive:
        seen[text] += 1
    kept = np.flatnonzero(seen >= min(min_texts, len(positive)))
    if not len(kept):
        return Classifier(weights, base)
    column = np.full(len(weights), -1, np.int32)
    column[kept] = np.arange(len(kept))

    def rows(texts: list[np.ndarray]) -> FeatureRows:
        used = [c[c >= 0] for c in (column[t] for t in texts)]
        return FeatureRows(np.concatenate(used), np.cumsum([0, *map(len, used)]))

    pos, unl = rows(positive), rows(unlabelled)
    n_pos, n_unl = len(positive), len(unlabelled)
    w, b = np.zeros(len(kept)), base
    m, v = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, rounds + 1):
        p_pos = 1 / (1 + np.exp(-np.clip(pos.by_text(w) + b, -30, 30)))
        p_unl = 1 / (1 + np.exp(-np.clip(unl.by_text(w) + b, -30, 30)))
        clean_risk = -np.log1p(-p_unl).mean() + prior * np.log1p(-p_pos).mean()
        g_pos, g_unl = prior * (p_pos - 1) / n_pos, np.zeros(n_unl)
        if clean_risk >= 0:
            g_pos, g_unl = g_pos - prior * p_pos / n_pos, p_unl / n_unl
        else:  # the estimate of the clean part fell below zero: step back out of it
            g_pos, g_unl = prior * p_pos / n_pos, -p_unl / n_unl
        grad = np.append(pos.by_feature(g_pos, len(w)) + unl.by_feature(g_unl, len(w)), g_pos.sum() + g_unl.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
        w, b = w - move[:-1], b - move[-1]
        w = np.sign(w) * np.maximum(np.abs(w) - penalty / (np.sqrt(v[:-1] / (1 - 0.99**step)) + 1e-4) * rate, 0)
    weights[kept] = w
    return Classifier(weights, float(b))


def train_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
                   max_positive: int = 3000, max_unlabelled: int = 6_000) -> Classifier:
    """Train on labelled toxic documents and on others taken as unlabelled.

    ``docs`` and ``labels`` hold training rows only.  The sample for fitting is
    bounded by ``max_positive`` and ``max_unlabelled`` and picked by hash, so
    reruns agree.  The class prior is the toxic share of the labelled rows;
    null labels and null ids count as unlabelled.
    """
    marks = (labels.filter(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("mark")))
    share = marks.agg(F.count("*").alias("n"), F.sum((F.col("mark") == 1).cast("long")).alias("toxic")).first()
    prior = share["toxic"] / share["n"] if share["n"] and share["toxic"] else 0.0
    ids = docs.select(F.col(doc_id).alias("id")).join(marks.filter("mark = 1"), "id", "left")
    toxic = F.coalesce(F.col("mark"), F.lit(0)) == 1
    place = F.struct(F.xxhash64("id").alias("place"), F.col("id").alias("id"))
    chosen = (ids.filter(toxic).select(place.alias("p"), F.lit(1).alias("mark")).orderBy("p").limit(max_positive)
              .unionByName(ids.select(place.alias("p"), F.lit(0).alias("mark")).orderBy("p").limit(max_unlabelled)))
    chosen = chosen.select("p.id", "mark").filter("id is not null").groupBy("id").agg(F.collect_set("mark").alias("marks"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["marks", "features"])

    # Both limits bound this table, so it may be broadcast and its features may be collected.
    sample = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
              .select("marks", "text").mapInArrow(features, "marks array<int>, features binary").collect())
    texts = sorted((r["features"], r["marks"]) for r in sample)
    del sample
    pick = lambda mark: [np.frombuffer(f, np.int32) for f, marks in texts if mark in marks and f]
    return fit_classifier(pick(1), pick(0), prior)


def score_toxicity(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) of each whole text; a null text scores like an empty one.

    Every column of the input stays; an input column named ``toxicity`` is replaced.
    """
    rest = [c for c in docs.columns if c != "toxicity"]
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lambda t: model.value.score(text_features(t)))

    return docs.select(*rest, score(F.coalesce(F.col(text), F.lit(""))).alias("toxicity"))
