"""Stretches of text that repeat themselves word for word, as left behind by a
stuck generator or a copied table row.

A run is a stretch of at least SHORTEST words with a smallest period of at most
half its length that no neighbouring word extends. Every word of a run is in it
twice or more. So a word that occurs once in a part of the text is in no run
there and splits the part; that goes on until no part changes, and most texts
have no part left by then. What is left is scanned lag by lag: short lags on
every word, longer ones only where a block of words recurs at that lag, which
keeps the work near n log n even for a text that is one long run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.llm.text import row_groups, run_hashes

#: The fewest words of a run.
SHORTEST = 12
#: Lags below this are compared on every word.
SHORT_LAGS = 16
#: Splitting ends after so many turns. The scan then sees longer parts, which changes no result.
MOST_TURNS = 64
BATCH_BYTES = 1 << 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _parts(codes: np.ndarray) -> list[tuple[int, int]]:
    """Start and size of the parts in which every word occurs twice or more."""
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    before, after = np.full(len(codes), -1), np.full(len(codes), len(codes))
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    parts, left = [], np.arange(len(codes))
    for turn in range(MOST_TURNS + 1):
        if not len(left):
            break
        first = np.flatnonzero(np.diff(left, prepend=-2) > 1)
        size = np.diff(first, append=len(left))
        start, sizes = np.repeat(left[first], size), np.repeat(size, size)
        stays = sizes >= SHORTEST
        if turn < MOST_TURNS:
            stays &= (before[left] >= start) | (after[left] < start + sizes)
        whole = np.logical_and.reduceat(stays, first)
        parts += zip(left[first][whole].tolist(), size[whole].tolist(), strict=True)
        left = left[stays & ~np.repeat(whole, size)]
    return sorted(parts)


def _at_lag(codes: np.ndarray, lag: int, offset: int = 0) -> list[tuple[int, int, int]]:
    """The runs, as start, stop and period, whose words equal those ``lag`` further on."""
    edges = np.flatnonzero(np.diff((codes[lag:] == codes[:-lag]).view(np.int8), prepend=0, append=0))
    start, stop = edges[::2], edges[1::2]
    long = stop - start >= max(SHORTEST - lag, lag)
    return [(a + offset, b + lag + offset, lag) for a, b in zip(start[long].tolist(), stop[long].tolist(), strict=True)]


def _recurring_blocks(codes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``block`` words that recur 2 to 4 blocks further on: their numbers and the lags."""
    hashes = run_hashes(codes.astype(np.uint64) + np.uint64(1), block)
    starts = np.arange(0, len(hashes) - 2 * block, block)
    padded = np.concatenate([hashes, np.zeros(4 * block, np.uint64)])
    lags = np.lib.stride_tricks.sliding_window_view(padded[2 * block :], 2 * block)[starts]
    number, lag = np.nonzero(lags == hashes[starts][:, None])
    lag += 2 * block
    inside = number * block + lag < len(hashes)
    return number[inside], lag[inside]


def _scan(codes: np.ndarray) -> set[tuple[int, int, int]]:
    """All runs of a sequence, as start, stop and period; a run is also given for multiples of its period."""
    found = {run for lag in range(1, min(SHORT_LAGS, len(codes) // 2 + 1)) for run in _at_lag(codes, lag)}
    reach, period = np.zeros(len(codes), np.int64), np.ones(len(codes), np.int64)

    def cover(runs):
        for start, stop, lag in runs:
            further = start + np.flatnonzero(reach[start:stop] < stop)
            reach[further], period[further] = stop, lag

    cover(sorted(found, key=lambda run: run[2]))
    block = SHORT_LAGS // 2
    while 4 * block <= len(codes):
        number, lag = _recurring_blocks(codes, block)
        start = number * block
        new = (reach[start] < start + lag + block) | (lag % period[start] != 0)
        number, lag = number[new], lag[new]
        order = np.lexsort((number, lag))
        number, lag = number[order], lag[order]
        joined = (np.diff(number, prepend=-2) == 1) & (np.diff(lag, prepend=0) == 0)
        first = np.flatnonzero(~joined)
        last = np.append(first[1:], len(number))[: len(first)] - 1
        runs = set()
        for a, b, q in zip(number[first].tolist(), number[last].tolist(), lag[first].tolist(), strict=True):
            # Words around the blocks may belong to the run too, but no other whole block.
            low, high = max(0, (a - 1) * block), min(len(codes), (b + 2) * block + q)
            runs.update(_at_lag(codes[low:high], q, low))
        cover(runs)
        found |= runs
        block *= 2
    return found


def runs_of(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of a sequence of codes, by start, then period."""
    if len(codes) < SHORTEST:
        return []
    smallest: dict[tuple[int, int], int] = {}
    parts = _parts(codes)
    if parts:
        # One sequence of all parts, each closed by a code that occurs nowhere else.
        ends = int(codes.max()) + 1 + np.arange(len(parts))
        joined = np.concatenate([x for (a, n), end in zip(parts, ends, strict=True) for x in (codes[a : a + n], [end])])
        place = np.concatenate([np.arange(a, a + n + 1) for a, n in parts])
        for start, stop, lag in _scan(joined):
            at = int(place[start])
            span = (at, stop - start)
            smallest[span] = min(lag, smallest.get(span, lag))
    return sorted(((a, n, q) for (a, n), q in smallest.items()), key=lambda run: (run[0], run[2]))


def _collapsed(text: str) -> tuple[int, list[dict], str]:
    words = _WORD.findall(text)
    number: dict[str, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    runs = runs_of(codes)
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, covered in zip(words, np.cumsum(change).tolist(), strict=False) if not covered]
    return len(codes), [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], " ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` its ``doc_id``, ``n_words``, ``runs`` (start,
    length and period in words, from 0, by start, then period) and ``collapsed``:
    the text with only the first period of every run, words joined by one space.

    Words end at a space, tab, line feed, vertical tab, form feed or carriage
    return; case matters. A null or empty text has no words, no runs and an empty
    collapsed text. Repeated rows each give their row; other columns are not read.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in row_groups(batch["text"], BATCH_BYTES):
                part = batch.slice(low, high - low)
                size, runs, text = zip(*(_collapsed(t or "") for t in part["text"].to_pylist()), strict=True)
                columns = [part["doc_id"], pa.array(size, pa.int64()), pa.array(runs, pa.list_(_RUN)), pa.array(text, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, schema)
