"""Toxicity by a classifier chain: one linear model per category, each told what came before.

The categories have an order. The model of each is a ridge-penalised logistic
regression on the presence of words and word beginnings (so that inflected forms
count alike) and on the probabilities of all earlier categories.
While training, those probabilities are out of fold: a row's value comes from a
model that has not seen the row, so later models learn how far to trust them.

Training uses a bounded sample of labelled rows; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskcast.llm.words import ONLY_LETTERS, distinct, text_words

#: Beginnings of words that count as features beside the words, in bytes.
STEMS = (4, 5)
#: Words are told apart by so many bits of their hashes.
WORD_BITS = 20
#: Most labelled rows that are used, those whose hashed ids come first.
TRAINING_ROWS = 20_000
#: Words that the models see: those that best tell some category's rows from the others.
FEATURES = 512
FOLDS = 3
#: A document is rejected from this probability on.
REJECTED = 0.5
PENALTY = 0.5


def word_slots(column) -> Iterator[np.ndarray]:
    """The distinct words and stems of each text as numbers below ``2 ** WORD_BITS``; punctuation parts words."""
    for words in text_words(column, ONLY_LETTERS, STEMS):
        yield distinct((words.ravel() >> np.uint64(64 - WORD_BITS)).astype(np.int32))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        curve = np.maximum(p * (1 - p), 1e-4)
        step = np.linalg.solve((x * curve[:, None].astype(x.dtype)).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass(frozen=True)
class Chain:
    """A fitted chain: ``column`` gives each word its place in the weights, or -1."""

    categories: tuple[str, ...]
    column: np.ndarray
    weights: tuple[np.ndarray, ...]

    def probabilities(self, slots: np.ndarray) -> list[float]:
        """Of each category, in order, for a text's words."""
        used = self.column[slots]
        used = distinct(used[used >= 0])
        out: list[float] = []
        for w in self.weights:
            n = len(w) - 1 - len(out)
            out.append(float(_sigmoid(w[used].sum() + np.dot(w[n:-1], out) + w[-1])))
        return out


def _telling_words(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Words whose presence differs most between a category's rows and the others, in standard errors."""
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    slots = np.concatenate([*texts, np.empty(0, np.int32)])
    size = 1 << WORD_BITS
    held = np.bincount(slots, minlength=size)
    best = np.zeros(size)
    for y in labels.T:
        yes, n = np.bincount(slots, y[rows], minlength=size), y.sum()
        if 0 < n < len(y):
            share = held / len(y)
            error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n + 1 / (len(y) - n)))
            best = np.maximum(best, np.abs(yes / n - (held - yes) / (len(y) - n)) / error)
    best[held < 3] = 0
    order = np.argsort(-best, kind="stable")[:FEATURES]
    return np.sort(order[best[order] > 0])


def fit_chain(texts: list[np.ndarray], labels: np.ndarray, categories: tuple[str, ...]) -> Chain:
    """Fit on ``texts`` (word slots) and 0/1 ``labels`` (a column per category)."""
    words = _telling_words(texts, labels)
    column = np.full(1 << WORD_BITS, -1, np.int32)
    column[words] = np.arange(len(words))
    x = np.zeros((len(texts), len(words)), np.float32)
    for k, slots in enumerate(texts):
        used = column[slots]
        x[k, used[used >= 0]] = 1
    # Copies of a text go to the same fold.
    fold = np.array([int(t.sum(dtype=np.int64)) % FOLDS for t in texts], np.int64)
    weights = []
    for k in range(len(categories)):
        y = labels[:, k]
        weights.append(fit_logistic(x, y))
        if k + 1 < len(categories):
            p = np.zeros(len(texts), np.float32)
            for f in range(FOLDS):
                w = fit_logistic(x[fold != f], y[fold != f])
                p[fold == f] = _sigmoid(x[fold == f] @ w[:-1] + w[-1])
            x = np.column_stack([x, p])
    return Chain(categories, column, tuple(weights))


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Fit a chain on at most ``TRAINING_ROWS`` labelled documents.

    Rows with a null label, id or text are not used. A category without both
    kinds of rows gets its share of ones as a constant probability.
    """
    import pyarrow as pa

    def slots(batches: Iterable) -> Iterator:
        for batch in batches:
            lists = pa.array(list(word_slots(batch.column(0))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1)], names=["slots", "labels"])

    known = labels.select(F.col(id_col).alias("id"), F.array(*(F.col(c).cast("double") for c in categories)).alias("labels"))
    known = known.where(F.col("id").isNotNull() & ~F.exists("labels", lambda x: x.isNull()))
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    rows = texts.join(sample, "id").select("text", "labels").mapInArrow(slots, "slots array<int>, labels array<double>").toArrow()
    found = [np.asarray(x.values, np.int32) for x in rows.column("slots")]
    truth = np.array(rows.column("labels").to_pylist(), float).reshape(len(found), len(categories))
    return fit_chain(found, truth, categories)


def _score(docs: DataFrame, chain: Chain, text_col: str):
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def scores(column) -> np.ndarray:
        model = shared.value
        rows = [model.probabilities(slots) for slots in word_slots(column)]
        return np.array(rows, float).reshape(len(rows), len(model.categories))

    return docs.columns.index(text_col), scores


def category_probabilities(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, p_<category> ...) for every document; a null text counts as empty."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    at, scores = _score(docs, chain, "text")
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, scores(batch.column(at)).T.copy())], names=["doc_id", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, ", ".join([f"doc_id {id_type}", *(f"`{n}` double" for n in names)]))


def without_category(docs: DataFrame, chain: Chain, category: str, threshold: float = REJECTED, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose probability of ``category`` is below ``threshold``."""
    at, scores = _score(docs, chain, text_col)
    which = chain.categories.index(category)

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(at))[:, which] < threshold))

    return docs.mapInArrow(run, docs.schema)
