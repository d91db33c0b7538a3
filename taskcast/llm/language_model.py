"""Score texts with a log-bilinear neural language model trained by noise-contrastive estimation.

The model predicts a token from its two predecessors: their vectors, through a
matrix per position folded into them, are added and compared with the vectors of
all tokens. It knows the most frequent words, one class for all rarer words and
the end of a text; a rarer word's share of its class follows its smoothed count,
so every text has a proper probability.

Training deals the texts by id to slices of about the same number of tokens. In
each round some slices are learned side by side, all from the average of the last
round, so more texts mean more steps in a row. Passes over the slices go on until
the loss on a slice kept back stops falling; that slice is learned last. Results
don't depend on how the table is partitioned. Counts of words are exact and cover
all training texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskcast.llm.steps import stored
from taskcast.llm.words import text_words

#: Words with vectors of their own.
MODEL_WORDS = 1022
#: Length of a vector.
SIZE = 24
#: Tokens per gradient step, and the noise tokens they are told apart from.
STEP_TOKENS = 2048
NOISE = 64
RATE = 0.2
#: Tokens of a slice, about, and the fewest slices.
SLICE_TOKENS = 2_000_000
LEAST_SLICES = 4
#: Loss per token (natural logarithm) by which a pass must lower it for another one to follow.
LEAST_GAIN = 0.01
#: Words whose counts every task holds (16 MB); counts of rarer ones are joined.
HELD_WORDS = 1_000_000
SMOOTHING = 0.1
#: Leading bits of a hash by which held words are looked up.
START_BITS = 20


@dataclass(frozen=True)
class Counts:
    """Corpus totals and the counts of the most frequent words, sorted by hash."""

    tokens: int
    distinct: int
    texts: int
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray  # of each held word: its number in the model, or that of rarer words
    starts: np.ndarray  # where the words begin whose hashes have the same first bits

    @classmethod
    def of(cls, tokens: int, distinct: int, texts: int, words: np.ndarray, counts: np.ndarray, classes: np.ndarray) -> Counts:
        """Totals, and words in order of their hashes with counts and classes."""
        first = np.arange((1 << START_BITS) + 1, dtype=np.uint64)
        starts = np.searchsorted(words >> np.uint64(64 - START_BITS), first).astype(np.int32)
        return cls(tokens, distinct, texts, words, counts, classes, starts)

    @property
    def rare(self) -> int:
        return MODEL_WORDS

    @property
    def end(self) -> int:
        return MODEL_WORDS + 1

    @property
    def log_total(self) -> float:
        return float(np.log10(self.tokens + SMOOTHING * (self.distinct + 1)))

    def place(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position among the held words, whether it is held) of each word."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        first = (words >> np.uint64(64 - START_BITS)).astype(np.int64)
        at, last = self.starts[first], self.starts[first + 1] - 1
        at = np.minimum(at, len(self.words) - 1)
        held = self.words[at] == words
        open_ = np.flatnonzero(~held & (at < last))
        while len(open_):
            at[open_] += 1
            held[open_] = self.words[at[open_]] == words[open_]
            open_ = open_[~held[open_] & (at[open_] < last[open_])]
        return at, held

    def class_weights(self) -> np.ndarray:
        """Smoothed training count of each class."""
        weights = np.zeros(MODEL_WORDS + 2)
        own = self.classes < MODEL_WORDS
        weights[self.classes[own]] = self.counts[own] + SMOOTHING
        weights[self.end] = self.texts + SMOOTHING
        weights[self.rare] = max(self.tokens + SMOOTHING * (self.distinct + 1) - weights.sum(), SMOOTHING)
        return weights


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over the column ``text``; tasks add up their own words before the shuffle."""

    def count(batches: Iterable) -> Iterator:
        import pyarrow as pa

        held, size = [], 0

        def sums():
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n.astype(np.int64)})

        for batch in batches:
            for words in text_words(batch.column(0)):
                held.append(words)
                size += len(words)
                if size >= 8_000_000:
                    yield sums()
                    held, size = [], 0
        if size:
            yield sums()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def held_counts(counts: DataFrame, texts: int) -> Counts:
    """Totals of ``counts`` and its most frequent words, at most ``HELD_WORDS``."""
    # How many words occur n times: a short table, whose upper end is taken.
    by_n = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    n, words = np.asarray(by_n.column("n"), np.int64), np.asarray(by_n.column("count"), np.int64)
    upper = int(np.searchsorted(np.cumsum(words), HELD_WORDS, "right"))
    least = n[upper - 1] if upper else np.iinfo(np.int64).max
    rows = counts.where(F.col("n") >= int(least)).toArrow()
    held, times = np.asarray(rows.column("word"), np.int64).view(np.uint64), np.asarray(rows.column("n"), np.int64)
    order = np.argsort(held)
    held, times = held[order], times[order]
    classes = np.full(len(held), MODEL_WORDS, np.int16)
    best = np.lexsort((held, -times))[:MODEL_WORDS]
    classes[best] = np.arange(len(best))
    return Counts.of(int((n * words).sum()) + texts, int(words.sum()) + (texts > 0), texts, held, times, classes)


class LogBilinear:
    """Parameters: token vectors, the two predecessors' context vectors and token biases."""

    def __init__(self, weights: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        n = len(weights)
        self.share = (np.maximum(weights, 1e-9) / weights.sum()).astype(np.float64)
        vectors = draw.normal(0, 0.3, (n, SIZE)).astype(np.float32)
        # Without context vectors the model is the frequency of tokens, a fair start.
        self.parameters = [vectors, np.zeros_like(vectors), np.zeros_like(vectors), np.log(self.share).astype(np.float32)]
        self.squares = [np.ones(p.shape, np.float32) for p in self.parameters]

    def _descend(self, which: int, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Adagrad step on some rows of a parameter; rows may repeat."""
        p, squares = self.parameters[which], self.squares[which]
        n = len(p)
        if p.ndim == 1:
            total = np.bincount(rows, gradient, n).astype(np.float32)
        else:
            total = np.stack([np.bincount(rows, g, n) for g in gradient.T], axis=1).astype(np.float32)
        squares += total**2
        p -= RATE * total / np.sqrt(squares)

    def learn(self, first: np.ndarray, second: np.ndarray, target: np.ndarray, draw: np.random.Generator) -> None:
        """One step of noise-contrastive estimation: tell each target from noise drawn by frequency."""
        vectors, near, far, bias = self.parameters
        noise = np.searchsorted(np.cumsum(self.share), draw.random(NOISE) * 0.999999)
        odds = np.log(NOISE * self.share).astype(np.float32)
        context = near[first] + far[second]
        told = 1 / (1 + np.exp(-np.clip(np.einsum("ij,ij->i", context, vectors[target]) + bias[target] - odds[target], -20, 20)))
        fooled = 1 / (1 + np.exp(-np.clip(context @ vectors[noise].T + bias[noise] - odds[noise], -20, 20)))
        right, wrong = told - 1, fooled
        of_context = right[:, None] * vectors[target] + wrong @ vectors[noise]
        rows = np.concatenate([target, noise])
        self._descend(0, rows, np.concatenate([right[:, None] * context, wrong.T @ context]))
        self._descend(3, rows, np.concatenate([right, wrong.sum(axis=0)]))
        self._descend(1, first, of_context)
        self._descend(2, second, of_context)


@dataclass(frozen=True)
class Scorer:
    """Natural logarithms of all token scores by predecessor, and the normaliser of each context."""

    near: np.ndarray
    far: np.ndarray
    normaliser: np.ndarray

    @classmethod
    def of(cls, parameters: list[np.ndarray]) -> Scorer:
        vectors, near, far, bias = parameters
        near, far = near @ vectors.T + bias, far @ vectors.T
        normaliser = np.empty((len(bias), len(bias)), np.float32)
        # sum over tokens of exp(near + far) is a product of two matrices.
        top_near, top_far = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
        total = np.exp(near - top_near).astype(np.float64) @ np.exp(far - top_far).astype(np.float64).T
        normaliser[:] = np.log(total) + top_near + top_far.T
        return cls(near, far, normaliser)

    def log10(self, classes: np.ndarray, end: int) -> np.ndarray:
        """Of the probability of each token of a text, the end included."""
        padded = np.concatenate([[end, end], classes])
        first, second = padded[1:-1], padded[:-2]
        return (self.near[first, classes] + self.far[second, classes] - self.normaliser[first, second]) / np.log(10)


def _classes(counts: Counts, words: np.ndarray) -> np.ndarray:
    at, held = counts.place(words)
    known = np.where(held, counts.classes[at], counts.rare) if len(counts.words) else np.full(len(words), counts.rare)
    return np.append(known, counts.end).astype(np.int64)


def _contexts(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(predecessor, the one before it, token) of all tokens; no context reaches into another text."""
    first, second = (np.concatenate([np.r_[[end] * k, t][: len(t)] for t in texts]) for k in (1, 2))
    return first, second, np.concatenate(texts)


def train(docs: DataFrame, counts: Counts) -> list[np.ndarray]:
    """Parameters learned from the column ``text`` of all rows; ``doc_id`` deals them to slices."""
    model = counts.classes < MODEL_WORDS
    small = Counts.of(counts.tokens, counts.distinct, counts.texts, counts.words[model], counts.counts[model], counts.classes[model])
    weights = counts.class_weights()
    start = LogBilinear(weights)
    state = [*start.parameters, *start.squares]
    if not counts.texts:
        return start.parameters
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((small, weights))
    slices = max(LEAST_SLICES, -(-counts.tokens // SLICE_TOKENS))
    # Rounds and slices per round both grow with the root of the corpus.
    rounds = round((slices - 1) ** 0.5)

    def encode(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            classes = [_classes(shared.value[0], words).astype(np.int16).tobytes() for words in text_words(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(classes, pa.binary())], names=["place", "classes"])

    of_slice = F.pmod(F.col("place"), F.lit(slices))
    coded = docs.select(F.xxhash64("doc_id").alias("place"), "text").mapInArrow(encode, "place long, classes binary")
    coded = coded.withColumn("slice", of_slice).withColumn("round", F.when(of_slice == 0, -1).otherwise(F.pmod(of_slice, F.lit(rounds))).cast("int"))
    coded = stored(coded.sortWithinPartitions("round"), "coded")

    def average(batches: Iterable) -> Iterator:
        import pyarrow as pa

        tokens, total = 0.0, 0.0
        for batch in batches:
            for n, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tokens, total = tokens + n, total + n * np.frombuffer(values, np.float64)
        if tokens:
            yield pa.RecordBatch.from_pydict({"tokens": [tokens], "state": [(total / tokens).tobytes()]})

    schema = "tokens double, state binary"

    def learned(number: int, turn: int, state: list[np.ndarray]) -> list[np.ndarray]:
        """The average state after the slices of a round, each learned from ``state``."""
        begin = context.broadcast(state)

        def learn(rows):
            import pyarrow as pa

            known, weights = shared.value
            model = LogBilinear(weights)
            values = [v.copy() for v in begin.value]
            model.parameters, model.squares = values[:4], values[4:]
            rows = rows.sort_by("place")
            draw = np.random.default_rng([turn, rows.column("slice")[0].as_py()])
            first, second, target = _contexts([np.frombuffer(t.as_py(), np.int16).astype(np.int64) for t in rows.column("classes")], known.end)
            for at in range(0, len(target), STEP_TOKENS):
                part = slice(at, at + STEP_TOKENS)
                model.learn(first[part], second[part], target[part], draw)
            flat = np.concatenate([v.ravel() for v in values]).astype(np.float64)
            return pa.table({"tokens": [float(len(target))], "state": [flat.tobytes()]})

        states = coded.where(F.col("round") == number).groupBy("slice").applyInArrow(learn, schema)
        groups = round((slices / rounds) ** 0.5)
        if groups >= 8:  # too many states for one place
            states = states.repartition(groups).mapInArrow(average, schema).coalesce(1).mapInArrow(average, schema)
        rows = states.collect()
        begin.unpersist()
        if not rows:
            return state
        flat = sum(r["tokens"] * np.frombuffer(r["state"], np.float64) for r in sorted(rows)) / sum(r["tokens"] for r in rows)
        cuts = np.cumsum([v.size for v in state])[:-1]
        return [part.reshape(v.shape).astype(np.float32) for part, v in zip(np.split(flat, cuts), state, strict=True)]

    kept_back = [np.frombuffer(r["classes"], np.int16).astype(np.int64) for r in coded.where("round = -1").orderBy("place").select("classes").collect()]

    def loss(state: list[np.ndarray]) -> float:
        scorer = Scorer.of(state[:4])
        return -sum(scorer.log10(t, small.end).sum() for t in kept_back) * np.log(10) / sum(map(len, kept_back))

    last, turn = np.inf, 0
    while True:
        for number in range(rounds):
            state = learned(number, turn, state)
        now, turn = loss(state) if kept_back else np.inf, turn + 1
        if not now < last - LEAST_GAIN:
            break
        last = now
    return learned(-1, turn, state)[:4]


def text_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of every text under smoothed word counts and under the model.

    ``held_out`` marks rows that nothing is learned from. Words are runs of
    anything but ASCII white space, A-Z lower-cased; each text ends with one more
    token. A null or empty text is just that token. Ids must be unique and not
    null. Without training rows all words are unseen and the model is untrained.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    all_counts = stored(word_counts(training), "counts")
    counts = held_counts(all_counts, training.count())
    parameters = train(training, counts)
    shared = docs.sparkSession.sparkContext.broadcast((counts, Scorer.of(parameters)))

    def score(batches: Iterable) -> Iterator:
        import pyarrow as pa

        counts, scorer = shared.value
        logs = np.log10(counts.counts + SMOOTHING)
        end = np.log10(counts.texts + SMOOTHING)
        for batch in batches:
            rows, rest, times = [], [], []
            for words in text_words(batch.column(1)):
                at, held = counts.place(words)
                classes = np.append(np.where(held, counts.classes[at], counts.rare) if len(logs) else np.full(len(words), counts.rare), counts.end).astype(np.int64)
                known = at[held]
                others, n = np.unique(words[~held], return_counts=True)
                rest.append(others.view(np.int64))
                times.append(n)
                rare = classes[:-1] == counts.rare
                rows.append(
                    (
                        len(words) + 1,
                        len(known) + (counts.texts > 0),
                        logs[known].sum() + end,
                        scorer.log10(classes, counts.end).sum() + (logs[at[held & rare]].sum() if len(logs) else 0.0),
                        int(rare.sum()),
                    )
                )
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))]
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (rest, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns, *lists], names=[*names])

    names = ("doc_id", "held_out", "n_tokens", "n_known", "base", "model", "n_rare", "rest", "times")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base double, model double, n_rare long, rest array<long>, times array<long>"
    scored = stored(docs.select("doc_id", "text", "held_out").mapInArrow(score, schema), "scored")

    # Words that are too rare for every task to hold get their counts by a join.
    rest = scored.where(F.size("rest") > 0).select("doc_id", F.explode(F.arrays_zip("rest", "times")).alias("w")).select("doc_id", F.col("w.rest").alias("word"), F.col("w.times").alias("times"))
    joined = rest.join(all_counts, "word", "left").groupBy("doc_id").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("more"),
    )
    more = F.coalesce("more", F.lit(0.0))
    rare_share = float(np.log10(counts.class_weights()[counts.rare]))
    return scored.join(joined, "doc_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.lit(counts.log_total)).alias("base_score"),
        (F.col("model") + more - F.col("n_rare") * F.lit(rare_share)).alias("score"),
    )
