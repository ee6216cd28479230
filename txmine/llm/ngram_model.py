"""A word pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts the pairs. Each range of hashes becomes a shard: a sorted array of
hashes with their numbers beside it, in the folder that all workers share. To
score, workers map these files into memory and look words up by binary search,
so that only the parts in use are loaded, however large the model is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.llm.text import Words, all_words, mix, row_groups, signed
from txmine.workspace import new_work_dir

BEGIN, END = np.uint64(1 << 40), np.uint64(2 << 40)
#: Text bytes for each shard.
SHARD_BYTES = 32 << 20
#: Hash bits that pairs keep of each word.
_PAIR_BITS = np.uint64(40)


def _sequence(words: Words, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word and each text's end, with the word before it and its row."""
    before = np.empty_like(words.hash)
    before[1:] = words.hash[:-1]
    opens = np.ones(len(words.hash), bool)
    opens[1:] = words.doc[1:] != words.doc[:-1]
    before[opens] = BEGIN
    last = np.full(rows, BEGIN)
    last[words.doc] = words.hash  # of several values for a row, numpy keeps the last
    ends = np.full(rows, END)
    return np.concatenate([before, last]), np.concatenate([words.hash, ends]), np.concatenate([words.doc, np.arange(rows)])


def _pair(before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A pair in 80 bits: 40 of the first word and 24 of the second, and the
    other 16 of the second at the top of the second value."""
    short = word >> np.uint64(24)
    return (before >> np.uint64(24) << np.uint64(24)) | short >> np.uint64(16), short << np.uint64(48)


def _pair_key(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """One hash for a pair that begins with bits of its first word, so that it
    lies in that word's shard."""
    top = np.uint64(24)
    return (high >> np.uint64(64 - 24) << np.uint64(64 - 24)) | mix(high * np.uint64(3) + low) >> top


def _summed(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return key[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def _save(folder: str, name: str, shard: int, key: np.ndarray, **numbers: np.ndarray) -> None:
    """Files appear whole, and a task that runs again writes the same ones."""
    os.makedirs(folder, exist_ok=True)
    for part, values in {"key": key, **numbers}.items():
        target = f"{folder}/{name}-{shard:05d}-{part}.npy"
        own = f"{target}.{TaskContext.get().taskAttemptId()}"
        with open(own, "wb") as file:
            np.save(file, values)
        os.replace(own, target)


def _how_often(n: np.ndarray) -> np.ndarray:
    """Number of keys, their total, and how many have 1, 2, 3 and 4."""
    return np.array([len(n), n.sum(), *((n == k).sum() for k in (1, 2, 3, 4))], np.int64)


class Table:
    """The shards of a table, mapped into memory when first used."""

    def __init__(self, folder: str, name: str, bits: int, columns: tuple[str, ...]):
        self.folder, self.name, self.bits, self.columns, self.open = folder, name, bits, columns, {}

    def look_up(self, key: np.ndarray) -> list[np.ndarray]:
        """The numbers of each key; zeros for a key that is not there."""
        wanted, place = np.unique(key, return_inverse=True)
        found = [np.zeros(len(wanted), np.int64) for _ in self.columns]
        cuts = np.searchsorted(wanted >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1))
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            if shard not in self.open:
                paths = [f"{self.folder}/{self.name}-{shard:05d}-{c}.npy" for c in ("key", *self.columns)]
                self.open[shard] = [np.load(p, mmap_mode="r") for p in paths] if os.path.exists(paths[0]) else None
            if self.open[shard]:
                keys, *numbers = self.open[shard]
                part = wanted[cuts[shard] : cuts[shard + 1]]
                at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
                here = keys[at] == part
                for out, values in zip(found, numbers, strict=True):
                    out[cuts[shard] : cuts[shard + 1]][here] = values[at[here]]
        return [x[place] for x in found]


def _discounts(often: np.ndarray) -> np.ndarray:
    """What counts of one, two, and three or more give up (Chen and Goodman)."""
    n1, n2, n3, n4 = np.maximum(often[2:6], 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


@dataclass
class PairModel:
    folder: str
    bits: int
    words: np.ndarray
    followed: np.ndarray
    pairs: np.ndarray

    def __post_init__(self) -> None:
        self.tables = {
            "word": Table(self.folder, "word", self.bits, ("n",)),
            "types": Table(self.folder, "types", self.bits, ("n",)),
            "pair": Table(self.folder, "pair", self.bits, ("n",)),
            "before": Table(self.folder, "before", self.bits, ("total", "one", "two", "more")),
        }

    def log10(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log probability of each word after the one before it."""
        short = np.uint64(24)
        (types,) = self.tables["types"].look_up(word >> short << short)
        cut, total = _discounts(self.followed), max(int(self.followed[1]), 1)
        ones, twos = self.followed[2:4]
        spare = cut[1] * ones + cut[2] * twos + cut[3] * (self.followed[0] - ones - twos)
        lower = (np.maximum(types - cut[np.minimum(types, 3)], 0) + max(spare, 1e-3) / (self.words[0] + 1)) / total
        (n,) = self.tables["pair"].look_up(_pair_key(*_pair(before, word)))
        total, one, two, more = self.tables["before"].look_up(before >> short << short)
        cut = _discounts(self.pairs)
        known = total > 0
        upper = (np.maximum(n - cut[np.minimum(n, 3)], 0) + (cut[1] * one + cut[2] * two + cut[3] * more) * lower) / np.maximum(total, 1)
        return np.log10(np.where(known, upper, lower))


def _write_counts(rows: DataFrame, folder: str, name: str, bits: int) -> np.ndarray:
    """Add up ``n`` by ``key``, write the shards, and tell how often each sum occurs."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["key"].to_numpy().view(np.uint64), b["n"].to_numpy()) for b in batches]
        often = np.zeros(6, np.int64)
        if parts:
            key, n = _summed(*map(np.concatenate, zip(*parts, strict=True)))
            cuts = np.searchsorted(key >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
            for shard in np.flatnonzero(np.diff(cuts)).tolist():
                own = slice(cuts[shard], cuts[shard + 1])
                _save(folder, name, shard, key[own], n=n[own].astype(np.uint32 if n.max() < 1 << 32 else np.int64))
            often = _how_often(n)
        yield pa.RecordBatch.from_arrays([pa.array([often.tolist()], pa.list_(pa.int64()))], ["often"])

    dealt = rows.repartition(1 << bits, F.expr(f"shiftrightunsigned(key, {64 - bits})"))
    return np.sum([r[0] for r in dealt.mapInArrow(task, "often array<long>").collect()], axis=0)


def fit_pair_model(docs: DataFrame) -> PairModel:
    """Count all texts of ``docs``; each text ends with an end token, and a null
    text is empty. ``spark.checkpoint.dir`` must be a folder mounted on all
    machines, as workers map the model's files from there."""
    place = urlparse(new_work_dir(docs.sparkSession, "ngrams"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"the model needs a mounted folder in spark.checkpoint.dir, not {place.scheme}://")
    folder = place.path
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(2, min(16, int(np.ceil(np.log2(max(size, 1) / SHARD_BYTES)))))

    def counted(kind: str) -> DataFrame:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, high in row_groups(batch["text"], 1 << 24):
                    text = batch["text"].slice(low, high - low)
                    before, word, _ = _sequence(all_words(text), high - low)
                    if kind == "word":
                        key, n = _summed(word, np.ones(len(word), np.int64))
                    else:
                        key, rest = _pair(before, word)
                        joined = _pair_key(key, rest)
                        _, first, n = np.unique(joined, return_index=True, return_counts=True)
                        key, n = key[first], signed(rest[first]) | np.minimum(n, (1 << 48) - 1)
                    yield pa.RecordBatch.from_arrays([pa.array(signed(key)), pa.array(n)], ["key", "n"])

        return docs.select("text").mapInArrow(task, "key long, n long")

    def pair_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["key"].to_numpy().view(np.uint64), b["n"].to_numpy().view(np.uint64)) for b in batches]
        if not parts:
            return
        high, rest = map(np.concatenate, zip(*parts, strict=True))
        low, n = rest >> np.uint64(48) << np.uint64(48), (rest & np.uint64((1 << 48) - 1)).astype(np.int64)
        key = _pair_key(high, low)
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
        n, key, high, low = np.add.reduceat(n[order], first), key[order][first], high[order][first], low[order][first]
        word = (high << np.uint64(40)) | (low >> np.uint64(24))
        before = high >> np.uint64(24) << np.uint64(24)
        cuts = np.searchsorted(key >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[shard], cuts[shard + 1])
            _save(folder, "pair", shard, key[own], n=n[own].astype(np.uint32), often=_how_often(n[own]))
            context, total = _summed(before[own], n[own])
            numbers = {c: _summed(before[own], x.astype(np.int64))[1] for c, x in (("one", n[own] == 1), ("two", n[own] == 2), ("more", n[own] > 2))}
            _save(folder, "before", shard, context, total=total, **{c: x.astype(np.uint32) for c, x in numbers.items()})
        word, types = _summed(word, np.ones(len(word), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(signed(word)), pa.array(types)], ["key", "n"])

    words = _write_counts(counted("word"), folder, "word", bits)
    dealt = counted("pair").repartition(1 << bits, F.expr(f"shiftrightunsigned(key, {64 - bits})"))
    followed = _write_counts(dealt.mapInArrow(pair_shards, "key long, n long"), folder, "types", bits)
    pairs = sum((np.load(p) for p in Path(folder).glob("pair-*-often.npy")), np.zeros(6, np.int64))
    return PairModel(folder, bits, words, followed, pairs)


def score_texts(docs: DataFrame, model: PairModel) -> DataFrame:
    """For each row: tokens, how many the model knows, the log10 probability of
    the text (``score``), its perplexity, and ``base_score``, the probability by
    word counts alone with 0.1 added to each."""
    shared = docs.sparkSession.sparkContext.broadcast((model.folder, model.bits, model.words, model.followed, model.pairs))
    columns = ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"]
    different, total = int(model.words[0]), int(model.words[1])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PairModel(*shared.value)
        for batch in batches:
            for low, high in row_groups(batch["text"]):
                part, rows = batch.slice(low, high - low), high - low
                before, word, row = _sequence(all_words(part["text"]), rows)
                (n,) = model.tables["word"].look_up(word)
                tokens = np.bincount(row, minlength=rows)
                base = np.bincount(row, np.log10((n + 0.1) / (total + 0.1 * (different + 1))), rows)
                score = np.bincount(row, model.log10(before, word), rows)
                numbers = [tokens, np.bincount(row, n > 0, rows).astype(np.int64), base, score, 10 ** np.minimum(-score / tokens, 300)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, numbers)], columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        task, "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"
    )
