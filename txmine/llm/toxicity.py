"""A convolutional classifier of toxic text, trained in numpy.

Words are hashed to rows of an embedding table. Filters of several widths run
over the embeddings, the strongest answer of each filter in the whole text is
kept (max pooling), and a logistic layer turns these into a probability. The
threshold for rejecting a text is calibrated for each language on labelled
texts that the network did not learn from.

The fit reads a bounded sample of labelled documents; scoring reads all words
of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmine.llm.text import all_words, row_groups

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 18, 8, 8, (1, 2, 3)
#: Labelled documents that a fit reads, and the longest of them in characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 24_000, 20_000
#: A fit goes over its texts until it has read this many, at most so many times.
TEXTS_READ, EPOCHS, BATCH = 40_000, 60, 32
#: Step sizes of the filters and of the embeddings.
RATE, WORD_RATE = 0.05, 0.01
#: Labelled documents of a language that a threshold of its own needs.
CALIBRATION_DOCUMENTS = 50
#: No threshold is lower, so that a fit on few examples does not reject everything.
LEAST_THRESHOLD = 0.3


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - 18)).astype(np.int64)


def _log_odds(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much more often toxic texts hold a word than others, shrunk to none
    for words seen in few texts."""
    counts = np.zeros((2, BUCKETS))
    for words, label in zip(texts, toxic, strict=True):
        counts[int(label), np.unique(words)] += 1
    share = min(max(toxic.mean(), 0.01), 0.99) if len(toxic) else 0.5
    prior, weight = np.log(share / (1 - share)), 5.0
    return np.log((counts[1] + weight * share) / (counts[0] + weight * (1 - share))) - prior


@dataclass
class ToxicityNetwork:
    embedding: np.ndarray
    filters: list[np.ndarray]
    shifts: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    @classmethod
    def untrained(cls, odds: np.ndarray, share: float, seed: int = 7) -> ToxicityNetwork:
        """The first embedding column holds the words' log odds, and the first
        filters of each width read it, so that training starts from there."""
        draw = np.random.default_rng(seed)
        embedding = draw.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
        embedding[:, 0] = odds
        filters = [draw.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for kernel in filters:
            kernel[:, 0, :2] = 1 / len(kernel)
        weights = np.full(len(WIDTHS) * FILTERS, 0.05, np.float32)
        return cls(embedding, filters, [np.full(FILTERS, -0.5, np.float32) for _ in WIDTHS], weights, float(np.log(share / (1 - share))))

    def answers(self, words: np.ndarray, width: int) -> np.ndarray:
        """What the filters of a width say at each place of a run of words."""
        kernel, n = self.filters[width], len(words) - len(self.filters[width]) + 1
        if n <= 0:
            return np.zeros((0, FILTERS), np.float32)
        rows = self.embedding[words]
        return np.maximum(sum(rows[k : n + k] @ kernel[k] for k in range(len(kernel))) + self.shifts[width], 0)

    def scores(self, words: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
        """Probability for each of ``docs`` texts whose words follow another."""
        pooled = np.zeros((docs, len(WIDTHS) * FILTERS), np.float32)
        for k, width in enumerate(WIDTHS):
            said = self.answers(words, k)
            if len(said):
                said[doc[: len(said)] != doc[width - 1 :]] = 0
                first = np.flatnonzero(np.append(True, doc[1 : len(said)] != doc[: len(said) - 1]))
                pooled[doc[first], k * FILTERS : (k + 1) * FILTERS] = np.maximum.reduceat(said, first)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30)))

    def train(self, texts: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> None:
        """Adaptive gradient steps on the log loss. Through the pooling, a text
        changes only the words and filters that gave its strongest answers."""
        draw = np.random.default_rng(seed)
        squares = [np.full_like(x, 1e-2) for x in (*self.filters, *self.shifts, self.weights)]
        seen = np.full(BUCKETS, 1e-1, np.float32)
        bias_square = 1e-2

        def step(value: np.ndarray, square: np.ndarray, slope: np.ndarray) -> None:
            square += slope * slope
            value -= RATE * slope / np.sqrt(square)

        for _ in range(min(EPOCHS, -(-TEXTS_READ // max(len(texts), 1)))):
            order = draw.permutation(len(texts))
            for low in range(0, len(order), BATCH):
                chosen = order[low : low + BATCH]
                slopes = [np.zeros_like(x) for x in squares]
                bias_slope, rows, changes = 0.0, [], []
                for i in chosen:
                    words, pooled, places = texts[i], np.zeros(len(self.weights), np.float32), []
                    for k in range(len(WIDTHS)):
                        said = self.answers(words, k)
                        places.append(said.argmax(0) if len(said) else None)
                        if len(said):
                            pooled[k * FILTERS : (k + 1) * FILTERS] = said.max(0)
                    z = float(np.clip(pooled @ self.weights + self.bias, -30, 30))
                    error = (1 / (1 + np.exp(-z)) - toxic[i]) / len(chosen)
                    bias_slope += error
                    slopes[-1] += error * pooled
                    back = error * self.weights * (pooled > 0)
                    for k, width in enumerate(WIDTHS):
                        part = back[k * FILTERS : (k + 1) * FILTERS]
                        if places[k] is None or not part.any():
                            continue
                        slopes[len(WIDTHS) + k] += part
                        for at in range(width):
                            heard = words[places[k] + at]
                            slopes[k][at] += self.embedding[heard].T * part
                            rows.append(heard)
                            changes.append((self.filters[k][at] * part).T)
                for value, square, slope in zip((*self.filters, *self.shifts, self.weights), squares, slopes, strict=True):
                    step(value, square, slope)
                bias_square += bias_slope**2
                self.bias -= RATE * bias_slope / bias_square**0.5
                if rows:
                    word, place = np.unique(np.concatenate(rows), return_inverse=True)
                    slope = np.zeros((len(word), SIZE), np.float32)
                    np.add.at(slope, place, np.concatenate(changes))
                    seen[word] += (slope**2).mean(1)
                    self.embedding[word] -= WORD_RATE * slope / np.sqrt(seen[word])[:, None]

    def calibrate(self, score: np.ndarray, toxic: np.ndarray, langs: np.ndarray) -> None:
        """For all texts and for each language with enough of them, the
        threshold with the best F1; between equals, the middle."""

        def best(score: np.ndarray, toxic: np.ndarray) -> float:
            order = np.argsort(-score)
            hits = np.cumsum(toxic[order])
            f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(toxic.sum(), 1))
            at = int(f1.argmax())
            below = score[order[at + 1]] if at + 1 < len(order) else 0.0
            return max(LEAST_THRESHOLD, float((score[order[at]] + below) / 2))

        if toxic.any():
            self.threshold = best(score, toxic)
        for lang in set(langs):
            own = langs == lang
            if own.sum() >= CALIBRATION_DOCUMENTS and toxic[own].any():
                self.thresholds[str(lang)] = best(score[own], toxic[own])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityNetwork:
    """Learn from up to ``SAMPLE_DOCUMENTS`` labelled documents, spread evenly
    by a hash of their ids; longer texts than ``SAMPLE_CHARS`` are not learned
    from. Half of them give the words' log odds, a quarter trains the
    network, and a quarter calibrates the thresholds. Rows without an id, text or label are
    skipped. Without toxic examples every score is low and nothing is rejected.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").cast("long").alias("label_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("label_id"), "label_id")
        .limit(SAMPLE_DOCUMENTS)
    )
    known = docs.where(F.length("text").between(1, SAMPLE_CHARS)).select(F.col("doc_id").cast("long"), "text", "lang")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = all_words(batch["text"])
            at = np.searchsorted(found.doc, np.arange(batch.num_rows + 1))
            words = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(_buckets(found.hash), pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "toxic", "lang")), words], ["doc_id", "toxic", "lang", "words"])

    rows = (
        known.join(F.broadcast(chosen), known["doc_id"] == chosen["label_id"])
        .select("doc_id", "toxic", "lang", "text")
        .mapInArrow(task, "doc_id long, toxic int, lang string, words array<int>")
        .toArrow()
        .sort_by("doc_id")
    )
    words = rows["words"].combine_chunks()
    words = words if isinstance(words, pa.ListArray) else pa.concat_arrays(words.chunks or [pa.array([], pa.list_(pa.int32()))])
    flat, at = words.flatten().to_numpy(), words.offsets.to_numpy() - (words.offsets[0].as_py() if len(words.offsets) else 0)
    texts = [flat[low:high] for low, high in zip(at[:-1], at[1:], strict=True)]
    toxic, langs = np.array(rows["toxic"].to_pylist(), float), np.array([x or "" for x in rows["lang"].to_pylist()])
    part = np.array([0, 1, 0, 2])[np.arange(len(texts)) % 4]

    def of(use: int) -> list[np.ndarray]:
        return [texts[i] for i in np.flatnonzero(part == use)]

    share = min(max(toxic.mean(), 0.001), 0.999) if len(toxic) else 0.001
    network = ToxicityNetwork.untrained(_log_odds(of(0), toxic[part == 0]), share)
    if toxic.any():
        network.train(of(1), toxic[part == 1])
        held = of(2)
        doc = np.repeat(np.arange(len(held)), [len(x) for x in held])
        score = network.scores(np.concatenate([*held, np.empty(0, np.int32)]), doc, len(held))
        network.calibrate(score, toxic[part == 2], langs[part == 2])
    return network


def score_toxicity(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """``doc_id``, ``lang`` and ``score`` (0 to 1) for each row of ``docs``.
    Null and empty texts have no words and get the score of that."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            for low, high in row_groups(batch["text"], 1 << 20):
                part = batch.slice(low, high - low)
                found = all_words(part["text"])
                score = network.scores(_buckets(found.hash), found.doc, part.num_rows)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["lang"], pa.array(score, pa.float64())], ["doc_id", "lang", "score"])

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(task, "doc_id long, lang string, score double")


def rejected(network: ToxicityNetwork, lang: Column, score: Column) -> Column:
    """Whether a score reaches the threshold of the text's language."""
    limit = F.lit(network.threshold)
    for name, value in network.thresholds.items():
        limit = F.when(lang == name, F.lit(value)).otherwise(limit)
    return score >= limit


def without_toxic(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            for low, high in row_groups(batch["text"], 1 << 20):
                part = batch.slice(low, high - low)
                found = all_words(part["text"])
                limits = np.array([network.thresholds.get(x, network.threshold) for x in part["lang"].to_pylist()])
                yield part.filter(pa.array(network.scores(_buckets(found.hash), found.doc, part.num_rows) < limits))

    return docs.mapInArrow(task, docs.schema)
