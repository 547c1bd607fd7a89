"""Score toxicity with a chain of linear classifiers.

The chain predicts its categories one after the other, and each later model also sees
the probabilities of the earlier ones. While training, those probabilities come from
models that did not see the row (out-of-fold), so that a later model learns how far to
trust them. The features are the shorter and longer openings of a text's words: an insult
and its inflected forms share them, in any language, and the longer ones tell it from clean
words. They count by how often they occur for the text's length, and texts are judged
passage by passage: a long text does not become toxic by a few chance matches, nor does a
toxic passage vanish in it.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.wordhash import mix, slices, text_bytes, word_bounds

#: Most labelled rows used for training, taken in hash order.
MAX_ROWS = 12_000
FOLDS = 3
#: Opening bytes of a word that make a feature each, and the bits of a feature's number.
OPENINGS, BITS = (4, 5, 6, 7, 8, 10, 12), 20
#: Words of a text among which one occurrence of a feature counts in full; in longer texts it counts less.
PASSAGE = 100
#: Words in the passages that a text is judged by.
JUDGED = 200
#: Features a model may use, and how far their shares in the two classes must differ (z-score).
MAX_FEATURES, LEAST_Z = 150, 4.0
RIDGE = 1.0
#: Chosen on held-out labels by language and length.
THRESHOLD = 0.5
#: Features of some texts: their numbers, the text each belongs to, and its weight there.
Features = tuple[np.ndarray, np.ndarray, np.ndarray]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32


def passage_starts(first: np.ndarray, most: int = JUDGED) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts, given by their first words, into passages: their first words, and each text's first passage."""
    parts = np.maximum(1, -(-np.diff(first) // most))
    heads = np.cumsum(parts) - parts
    step = np.arange(parts.sum()) - np.repeat(heads, parts)
    return np.r_[np.repeat(first[:-1], parts) + most * step, first[-1]], heads


def word_features(texts: pa.Array, by_passage: bool = False) -> Features:
    """The features of every word of a batch, the text (or passage) each belongs to, and its weight there."""
    raw, at = text_bytes(texts)
    starts, ends, first = word_bounds(raw, at)
    if by_passage:
        first = passage_starts(first)[0]
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    weight = np.minimum(1, PASSAGE / np.maximum(counts, 1))
    opening, features, docs = np.zeros(len(starts), dtype=np.uint64), [], []
    there = np.arange(len(starts))
    for k in range(max(OPENINGS)):
        there = there[starts[there] + k < ends[there]]
        opening[there] = opening[there] * _BASE + _LOWER[raw[starts[there] + k]]
        if k + 1 in OPENINGS:
            features.append((mix(opening[there] + np.uint64((k + 1) << 56)) >> np.uint64(64 - BITS)).astype(np.int32))
            docs.append(doc[there])
    features, docs = np.concatenate(features), np.concatenate(docs)
    return features, docs, weight[docs]


def _summed_features(texts: pa.Array) -> list[Features]:
    """As word_features, each feature once per text with its whole weight, 1 at most.

    They come in parts of some texts each, so that training never copies all of them at once.
    """
    parts = []
    for i, some in slices(texts, most=1 << 20):
        features, doc, weight = word_features(some)
        key, place = np.unique((doc.astype(np.int64) + i) << BITS | features, return_inverse=True)
        summed = np.minimum(1, np.bincount(place, weights=weight, minlength=len(key)))
        parts.append(((key & ((1 << BITS) - 1)).astype(np.int32), (key >> BITS).astype(np.int32), summed))
    return parts


def _table(found: Iterable[Features], n: int, used: np.ndarray) -> np.ndarray:
    """A row for each text and a column for each used feature: its weight there, 1 at most."""
    column = np.full(1 << BITS, -1, dtype=np.int32)
    column[used] = np.arange(len(used))
    table = np.zeros(n * len(used))
    for features, doc, weight in found:
        at = column[features]
        there = at >= 0
        np.add.at(table, doc[there].astype(np.int64) * len(used) + at[there], weight[there])
    return np.minimum(1, table).reshape(n, len(used))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class LinearModel:
    """Ridge logistic regression on the features that tell the classes apart best."""

    def __init__(self, found: list[Features], keep: np.ndarray, earlier: np.ndarray, label: np.ndarray):
        """Train on the texts in `keep`."""
        earlier, label = earlier[keep], label[keep]
        n, size = len(label), 1 << BITS
        yes, no = max(label.sum(), 1), max(n - label.sum(), 1)
        with_yes, with_all = np.zeros(size), np.zeros(size)
        for features, doc, weight in _subset(found, keep):
            with_yes += np.bincount(features, weights=label[doc] * weight, minlength=size)
            with_all += np.bincount(features, weights=weight, minlength=size)
        share = (with_all + 1) / (n + 2)
        z = np.abs(with_yes / yes - (with_all - with_yes) / no) / np.sqrt(share * (1 - share) * (1 / yes + 1 / no))
        best = np.argsort(-z, kind="stable")[:MAX_FEATURES]
        self.used = np.sort(best[z[best] >= LEAST_Z])
        x = self._inputs(_subset(found, keep), earlier)
        self.weights = np.zeros(x.shape[1])
        ridge = np.full(x.shape[1], RIDGE)
        ridge[0] = 1e-6
        for _ in range(25):  # Newton steps
            p = _sigmoid(x @ self.weights)
            slope = x.T @ (label - p) - ridge * self.weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
            step = np.linalg.solve(curve, slope)
            self.weights += np.clip(step, -4, 4)
            if np.abs(step).max() < 1e-4:
                break

    def _inputs(self, found: Iterable[Features], earlier: np.ndarray) -> np.ndarray:
        n = len(earlier)
        return np.hstack([np.ones((n, 1)), earlier, _table(found, n, self.used)])

    def predict(self, found: Iterable[Features], earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(self._inputs(found, earlier) @ self.weights)


def _subset(found: list[Features], keep: np.ndarray) -> Iterator[Features]:
    """The features of the texts in `keep`, which are numbered anew."""
    place = np.cumsum(keep) - 1
    for features, doc, weight in found:
        chosen = keep[doc]
        yield features[chosen], place[doc[chosen]], weight[chosen]


class ToxicityChain:
    """Models in chain order, one per category."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, fold: np.ndarray):
        """`labels` has a column per category, NaN where a row has no label for it."""
        found = _summed_features(texts)

        def fit(keep: np.ndarray, label: np.ndarray, earlier: np.ndarray) -> LinearModel:
            return LinearModel(found, keep & ~np.isnan(label), earlier, label)

        earlier, self.models = np.zeros((len(fold), 0)), []
        for label in labels.T:
            self.models.append(fit(np.ones(len(fold), dtype=bool), label, earlier))
            if len(self.models) < labels.shape[1]:
                unseen = np.zeros(len(fold))
                for k in np.unique(fold):
                    own = fold == k
                    unseen[own] = fit(~own, label, earlier).predict(_subset(found, own), earlier[own])
                earlier = np.column_stack([earlier, unseen])

    def _chained(self, found: Features, n: int) -> np.ndarray:
        out = np.zeros((n, 0))
        for model in self.models:
            out = np.column_stack([out, model.predict([found], out)])
        return out

    def predict(self, texts: pa.Array) -> np.ndarray:
        """A row for each text and a column for each category.

        The last category counts where it is most likely: a text has that of its worst passage.
        """
        parts = []
        for _, some in slices(texts):
            out = self._chained(word_features(some), len(some))
            bounds, heads = passage_starts(word_bounds(*text_bytes(some))[2])
            passages = self._chained(word_features(some, by_passage=True), len(bounds) - 1)
            out[:, -1] = np.maximum.reduceat(passages[:, -1], heads)
            parts.append(out)
        return np.concatenate(parts) if parts else np.zeros((0, len(self.models)))


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int = MAX_ROWS, folds: int = FOLDS
) -> bytes:
    """Train a chain on labelled documents and return it serialised.

    `labels` has a doc_id and a 0/1 column for each category. At most `max_rows` labelled
    documents are used, chosen by a hash of their ids, so one task holds them all. A row
    with a null label is left out of that category's models only. Null texts count as
    empty. Raises ValueError if no document is labelled.
    """
    place = F.xxhash64(F.lit("toxicity"), "doc_id")
    chosen = (
        labels.where(F.coalesce(*categories).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", place.alias("place"), *[F.col(c).cast("double").alias(f"is_{n}") for n, c in enumerate(categories)])
        .orderBy("place", "doc_id")
        .limit(max_rows)
    )

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place").combine_chunks()
        known = np.column_stack([rows[f"is_{n}"].to_numpy() for n in range(len(categories))])
        chain = ToxicityChain(rows["text"].chunk(0), known, np.arange(len(rows)) % folds)
        return pa.table({"chain": [pickle.dumps(chain)]})

    # Bounded by max_rows, the sample is broadcast, and the texts stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fitted = sample.withColumn("together", F.lit(0)).groupBy("together").applyInArrow(fit, "chain binary").collect()
    if not fitted and docs.isEmpty():
        return b""  # there is nothing to score either
    if not fitted:
        raise ValueError("no document has a label")
    return bytes(fitted[0].chain)


@functools.lru_cache(maxsize=2)
def _chain(serialised: bytes) -> ToxicityChain:
    """The worker's chain, kept from batch to batch."""
    return pickle.loads(serialised)


def score_toxicity(docs: DataFrame, chain: bytes, categories: Sequence[str]) -> DataFrame:
    """Add the probability of each category, as `p_<category>`, to the documents.

    Whole texts are scored; null ones count as empty. Columns already named so are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in categories]

    @F.arrow_udf("array<double>")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(list(_chain(shared.value).predict(texts)), pa.list_(pa.float64()))

    rest = [c for c in docs.columns if c not in names]
    rows = docs.select(*[docs[c] for c in rest], scored(docs["text"]).alias("scored_text"))
    return rows.select(*rest, *[F.col("scored_text")[n].alias(name) for n, name in enumerate(names)])
