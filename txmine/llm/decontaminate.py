"""Benchmark passages in documents, found with a bounded number of edits.

By the q-gram lemma an item of m characters that occurs with at most k edits
shares at least m + 1 - q - k*q of its q-grams with the passage, and all of
them lie on k + 1 neighbouring diagonals (position in the text minus position
in the item). So shared q-grams are counted in overlapping bands of diagonals,
bands below the bound are dropped, and a banded alignment decides on the rest.

Comparison is by UTF-8 bytes; A-Z count as a-z and each white space byte as a
space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.llm.text import mix, row_groups, text_buffer

GRAM = 10
EDIT_RATE = 0.08
#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def _gram_values(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of the q bytes from each position."""
    n = len(codes) - q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    wide, value = codes.astype(np.uint64), np.zeros(n, np.uint64)
    for k in range(q):
        value = value * np.uint64(0x100000001B3) + wide[k : n + k]
    return mix(value)


class ItemIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str], q: int = GRAM, edit_rate: float = EDIT_RATE):
        self.q = q
        folded = [_FOLD[np.frombuffer(t.strip().encode(), np.uint8)] for t in texts]
        kept = [i for i, x in enumerate(folded) if len(x) >= q]
        self.ids, self.items = [ids[i] for i in kept], [folded[i] for i in kept]
        length = np.array([len(x) for x in self.items], np.int64)
        self.edits = np.minimum((length * edit_rate).astype(np.int64), (length - q) // q)
        self.least = length + 1 - q - self.edits * q
        grams = [_gram_values(x, q) for x in self.items]
        value = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(value, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, np.int64)])[order]
        self.value, self.first, self.count = np.unique(value[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.value >> np.uint64(42)] = True

    def matches(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Row, item and edits of each passage found in the rows of a buffer."""
        value = _gram_values(codes, self.q)
        at = np.flatnonzero(self.maybe[value >> np.uint64(42)])
        found = np.searchsorted(self.value, value[at])
        hit = found < len(self.value)
        hit[hit] = self.value[found[hit]] == value[at[hit]]
        at, found = at[hit], found[hit]
        row = np.searchsorted(bounds, at, "right") - 1
        inside = at + self.q <= bounds[row + 1]
        at, found = at[inside], found[inside]
        count = self.count[found]
        entry = np.repeat(self.first[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, at = self.item[entry], np.repeat(at, count)
        diagonal = at - self.place[entry] + (1 << 20)
        width = self.edits[item] + 1
        band = np.concatenate([diagonal // width, diagonal // width - 1])
        item = np.concatenate([item, item])
        key, shared = np.unique(item << 40 | band, return_counts=True)
        item, band = key >> 40, key & ((1 << 40) - 1)
        enough = shared >= self.least[item]
        for i, b in zip(item[enough].tolist(), band[enough].tolist(), strict=True):
            yield from self._aligned(codes, bounds, i, b * (int(self.edits[i]) + 1) - (1 << 20))

    def _aligned(self, codes: np.ndarray, bounds: np.ndarray, i: int, low: int) -> Iterator[tuple[int, int, int]]:
        """Align item ``i`` on the diagonals of its band, in each row there."""
        item, k = self.items[i], int(self.edits[i])
        start, stop = max(low - k, 0), low + 2 * (k + 1) + len(item) + k
        for row in range(int(np.searchsorted(bounds, start, "right")) - 1, int(np.searchsorted(bounds, min(stop, len(codes))))):
            part = codes[max(start, int(bounds[row])) : min(stop, int(bounds[row + 1]))]
            if len(part) >= len(item) - k:
                edits = 0 if item.tobytes() in part.tobytes() else _fewest_edits(item, part, k)
                if edits <= k:
                    yield row, i, edits


def _fewest_edits(item: np.ndarray, part: np.ndarray, most: int) -> int:
    """Edits between the item and the nearest stretch of a short passage;
    stops once every alignment needs more than ``most``."""
    step = np.arange(len(part) + 1)
    cost = np.zeros(len(part) + 1, np.int64)
    for c in item:
        nearest = cost + 1
        np.minimum(nearest[1:], cost[:-1] + (part != c), out=nearest[1:])
        cost = np.minimum.accumulate(nearest - step) + step
        if cost.min() > most:
            return most + 1
    return int(cost.min())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, q: int = GRAM, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Each document (``doc_id``) and benchmark item (``item_id``) that it
    holds, with the fewest edits found: none for an exact copy.

    Null and empty texts hold nothing, and items of fewer than ``q`` bytes are
    too short to tell. Repeated rows and ids give one row per pair. A large
    benchmark is searched in blocks, with a pass over the documents for each.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and length(text) > 0").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = int(size // BLOCK_BYTES) + 1, None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _leaks(docs, ItemIndex([r[0] for r in rows], [r[1] for r in rows], q, edit_rate))
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _leaks(docs: DataFrame, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for low, high in row_groups(batch["text"]):
                part = batch.slice(low, high - low)
                data, bounds = text_buffer(part["text"])
                codes = _FOLD[data[bounds[0] : bounds[-1]]]
                found = list(index.matches(codes, bounds - bounds[0])) if len(index.items) else []
                rows, items, edits = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array([index.ids[i] for i in items], pa.int64()), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "edits"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, item_id long, edits int")
