"""Allow and block lists for URLs, as Bloom filter cascades.

A rule names a host and the start of a path, and fits the host and all its
subdomains. Each URL has only a few keys that a rule could be: a suffix of its
host with a start of its path. A Bloom filter of the rules also lets some other
keys of the corpus through; a second filter holds just those, a third the rules
that the second one lets through by mistake, and so on until none is left. Over
all keys of the corpus the levels together give exact answers, and judging a
URL needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmine.llm.text import mix
from txmine.workspace import materialize

#: The most that the filters of one list may take in each worker.
MOST_BYTES = 1 << 30


@dataclass
class Bloom:
    """Membership of 128-bit keys; ``level`` gives each filter its own places."""

    level: int
    hashes: int
    words: np.ndarray

    @classmethod
    def sized(cls, level: int, keys: int, wrong: float) -> Bloom:
        hashes = max(1, round(math.log2(1 / wrong)))
        words = int(max(keys, 1) * hashes / math.log(2)) // 64 + 1
        if words * 8 > MOST_BYTES:
            raise ValueError(f"a filter of {keys} keys is too large to send to every worker; split the list")
        return cls(level, hashes, np.zeros(words, np.uint64))

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        base, step = mix(a + np.uint64(self.level * 2 + 1) * b), mix(b ^ np.uint64(self.level)) | np.uint64(1)
        k = np.arange(self.hashes, dtype=np.uint64)
        return mix(base[:, None] + k * step[:, None]) % np.uint64(len(self.words) * 64)

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.places(a, b)
        return ((self.words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1).all(1)

    def filled(self, keys: DataFrame) -> Bloom:
        """With the keys of a frame; their bits are joined before they leave Spark."""
        empty = Bloom(self.level, self.hashes, self.words[:0])
        size = len(self.words)

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shape = Bloom(empty.level, empty.hashes, np.broadcast_to(np.uint64(0), size))
            for batch in batches:
                at = shape.places(*_halves(batch["a"], batch["b"])).ravel()
                bit = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bit)], ["place", "word"])

        found = keys.select("a", "b").mapInArrow(task, "place long, word long").groupBy("place").agg(F.bit_or("word").alias("word")).toArrow()
        words = self.words.copy()
        words[found["place"].to_numpy()] = found["word"].to_numpy().view(np.uint64)
        return Bloom(self.level, self.hashes, words)


def _halves(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return a.to_numpy(zero_copy_only=False).view(np.uint64), b.to_numpy(zero_copy_only=False).view(np.uint64)


class Cascade:
    def __init__(self, levels: list[Bloom]):
        self.levels = levels

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The first filter without a key decides: a key that the first, third
        or fifth one lacks is not listed."""
        listed = np.full(len(a), len(self.levels) % 2 == 1)
        open_keys = np.arange(len(a))
        for level in self.levels:
            inside = level.holds(a[open_keys], b[open_keys])
            listed[open_keys[~inside]] = level.level % 2 == 1
            open_keys = open_keys[inside]
        return listed


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """``listed`` and ``universe`` have distinct keys in two halves, ``a`` and ``b``."""
    here = listed
    count, others = here.count(), universe.count()
    first = Bloom.sized(0, count, min(0.5, max(count, 1) * math.sqrt(0.5) / max(others, 1))).filled(here)
    there = materialize(_let_through(universe, first).join(listed, ["a", "b"], "left_anti"), "let-through")
    levels = [first]
    while count := there.count():
        levels.append(Bloom.sized(len(levels), count, 0.5).filled(there))
        here, there = there, materialize(_let_through(here, levels[-1]), "let-through")
    return Cascade(levels)


def _let_through(keys: DataFrame, level: Bloom) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(level)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.holds(*_halves(batch["a"], batch["b"]))))

    return keys.select("a", "b").mapInArrow(task, "a long, b long")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    pattern, filled = r"(?s)^.*?://([^/?#]*)([^?#]*)", F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(filled, pattern, 1), upper, upper.lower()), F.regexp_extract(filled, pattern, 2)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest ``rule`` (host and path) that
    fits and its ``verdict``. ``rules`` are (host, path start, verdict); of two
    equally long rules the one with the longer host wins. URLs that no list has,
    and null or malformed ones, get ``otherwise``."""
    host, path = url_parts(F.col("url"))
    lengths = sorted({len(p) for _, p, _ in rules})
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n)
    )
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))
    ranked = F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), (-F.call_function("locate", F.lit("/"), k)).alias("at"), k.alias("key")))
    keys = F.array_sort(ranked)["key"]
    keyed = materialize(parts.withColumn("keys", F.when(F.col("host") != "", keys)), "url-keys")
    halves = F.xxhash64("key").alias("a"), F.xxhash64("key", F.lit(1)).alias("b")
    universe = materialize(keyed.select(F.explode("keys").alias("key")).select(*halves).distinct(), "url-universe")
    spark = pages.sparkSession
    cascades = {}
    for verdict in sorted({v for _, _, v in rules}):
        listed = spark.createDataFrame([(h.lower() + p,) for h, p, v in rules if v == verdict], "key string")
        cascades[verdict] = build_cascade(listed.select(*halves).distinct(), universe)
    shared = spark.sparkContext.broadcast(cascades)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"]
            row = pc.list_parent_indices(keys).to_numpy()
            names, (a, b) = keys.flatten(), _halves(batch["a"].flatten(), batch["b"].flatten())
            rule, verdict = [None] * batch.num_rows, [otherwise] * batch.num_rows
            found = np.full(batch.num_rows, len(row), np.int64)
            for name, cascade in shared.value.items():
                hit = np.flatnonzero(cascade.holds(a, b))
                rows, first = np.unique(row[hit], return_index=True)
                for r, i in zip(rows.tolist(), hit[first].tolist(), strict=True):
                    if i < found[r]:
                        found[r], rule[r], verdict[r] = i, names[i].as_py(), name
            kept = [batch[c] for c in ("page_id", "host", "path")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(rule, pa.string()), pa.array(verdict)], ["page_id", "host", "path", "rule", "verdict"])

    hashed = keyed.select(
        F.col("page_id").cast("long"),
        "host",
        "path",
        "keys",
        F.transform("keys", lambda k: F.xxhash64(k)).alias("a"),
        F.transform("keys", lambda k: F.xxhash64(k, F.lit(1))).alias("b"),
    )
    return hashed.mapInArrow(task, "page_id long, host string, path string, rule string, verdict string")
