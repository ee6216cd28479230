"""Removal of passages that repeat, by windows of three lines or 26 words.

A line is a physical line, cut further after each sentence end. Every three
consecutive lines of a document make a window. Long sentences and other line
breaks can hide a passage from these, so runs of 26 words are windows too: of
every 26 runs that begin at neighbouring words, the one with the lowest hash.
The choice depends on the words alone, so two documents that share more than 50
words in a row share a run, and the runs leave no gap between them.

Of the windows that occur more than once in the corpus, the first (lowest
document id, then position) stays; the words that the later ones cover go.
Windows compare by their words, without regard to case of A-Z or spacing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txmine.llm.key_filter import filter_bits, may_hold
from txmine.llm.text import Words, all_words, mix, row_groups, run_hashes, signed, text_buffer
from txmine.workspace import materialize

LINES = 3
#: Words in a run, and neighbouring runs of which one is chosen. A passage of
#: twice as many words less one always holds a chosen run.
RUN = 26
#: Bytes of text whose windows are made at once, which takes some twenty times that.
GROUP_BYTES = 1 << 20
_LINE_FEED, _SENTENCE_ENDS = 10, np.isin(np.arange(256), [ord(c) for c in ".!?"])


def _line_windows(w: Words, data: np.ndarray, feeds: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and the word after the last for each window of lines."""
    opens = np.ones(len(w.hash), bool)
    opens[1:] = (
        (w.doc[1:] != w.doc[:-1])
        | _SENTENCE_ENDS[data[w.stop[:-1] - 1]]
        | (np.searchsorted(feeds, w.start[1:]) > np.searchsorted(feeds, w.stop[:-1]))
    )
    line = np.flatnonzero(opens)
    place = np.arange(len(w.hash)) - np.repeat(line, np.diff(np.append(line, len(w.hash))))
    value = mix(np.add.reduceat(mix(w.hash + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), line))
    n = max(len(line) - lines + 1, 0)
    combined = np.zeros(n, np.uint64)
    for k in range(lines):
        combined = mix(combined * np.uint64(3) + value[k : n + k])
    whole = w.doc[line[:n]] == w.doc[line[lines - 1 :]]
    return combined[whole], line[:n][whole], np.append(line, len(w.hash))[lines:][whole]


def _lowest(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x, done = np.minimum(x[:-step], x[step:]), done + step
    return x


def _run_windows(w: Words, size: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and the word after the last for each chosen run."""
    if len(w.hash) < 2 * size - 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    value = run_hashes(w.hash, size)
    lowest = _lowest(value, size)
    # Neighbours that reach into the next document choose nothing.
    lowest[w.doc[: len(lowest)] != w.doc[2 * size - 2 :]] = 0
    around = np.pad(lowest, size - 1)
    chosen = np.flatnonzero((value == ~_lowest(~around, size)) & (value > 0))
    return value[chosen], chosen, chosen + size


def _windows(column: pa.Array, lines: int) -> tuple[np.ndarray, ...]:
    """Row, hash, bytes covered (up to the next word's start) and whether it
    came before in the row, for each window of a column."""
    data, bounds = text_buffer(column)
    w = all_words(column)
    if not len(w.hash):
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, bool),)
    # The buffer may hold far more texts than this part of the column.
    feeds = bounds[0] + np.flatnonzero(data[bounds[0] : bounds[-1]] == _LINE_FEED)
    value, first_word, next_word = map(np.concatenate, zip(_line_windows(w, data, feeds, lines), _run_windows(w), strict=True))
    row, start = w.doc[first_word], w.start[first_word]
    stop = np.minimum(np.append(w.start, bounds[-1])[next_word], bounds[row + 1])
    _, first, same = np.unique(mix(value + row.astype(np.uint64)), return_index=True, return_inverse=True)
    again = start >= stop[first][same]
    overlaps = ~again & (np.arange(len(row)) != first[same])
    row, value, start, stop, again = (x[~overlaps] for x in (row, value, start, stop, again))
    return row, signed(value), start - bounds[row], stop - bounds[row], again


def line_windows(docs: DataFrame, lines: int = LINES, among: np.ndarray | None = None) -> DataFrame:
    """One row per window: its hash, document, version of the document's text,
    the bytes that it covers, and whether the document had it before. A window
    that overlaps the document's first one with the same words is left out, and
    so are those that the filter ``among`` does not hold."""
    shared = None if among is None else docs.sparkSession.sparkContext.broadcast(among)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in row_groups(batch["text"], GROUP_BYTES):
                part = batch.slice(low, high - low)
                row, value, start, stop, again = _windows(part["text"], lines)
                if shared is not None:
                    held = may_hold(shared.value, value)
                    row, value, start, stop, again = (x[held] for x in (row, value, start, stop, again))
                ids = [part[c].take(pa.array(row)) for c in ("doc_id", "version")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value), *ids, pa.array(start), pa.array(stop), pa.array(again)],
                    ["window", "doc_id", "version", "start", "stop", "again"],
                )

    keyed = docs.select(F.col("doc_id").cast("long"), "text", _version()).where("doc_id is not null")
    return keyed.mapInArrow(task, "window long, doc_id long, version int, start long, stop long, again boolean")


def _version() -> F.Column:
    """Tells apart different texts under one id."""
    return F.hash("text").alias("version")


@F.pandas_udf(T.StringType())
def _without(text: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(value, found):
        if value is None or found is None:
            return value
        raw, at, kept = value.encode(), 0, []
        for span in sorted(found, key=lambda s: s["start"]):
            if span["start"] > at:
                kept.append(raw[at : span["start"]])
            at = max(at, span["stop"])
        return b"".join([*kept, raw[at:]]).decode()

    return text.combine(spans, cut)


def remove_repeated_lines(docs: DataFrame, lines: int = LINES) -> DataFrame:
    """``docs`` with the repeated lines gone from ``text``, and every other
    column and row as it was; ``removed_bytes`` tells how much went.

    A null text stays null, and texts of fewer than three lines and 51 words
    stay whole. A row without a doc_id stays whole too. Rows repeated as a whole
    are one document, and different texts under one id count as parts of one.
    """
    first = line_windows(docs, lines).groupBy("window").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    first = materialize(first.where("n > 1").select("window", "first_id"), "repeated-windows")
    # Most windows occur once; the filter keeps their rows from the join.
    spans = (
        line_windows(docs, lines, filter_bits(first, "window"))
        .join(first, "window")
        .where("again or doc_id > first_id")
        .groupBy(F.col("doc_id").alias("_repeat_id"), F.col("version").alias("_repeat_version"))
        .agg(F.collect_set(F.struct("start", "stop")).alias("_repeat_spans"))
    )
    joined = docs.join(
        spans, (docs["doc_id"].cast("long") == spans["_repeat_id"]) & (F.hash(docs["text"]) == spans["_repeat_version"]), "left"
    )
    text = F.when(F.col("_repeat_spans").isNull(), docs["text"]).otherwise(_without(docs["text"], F.col("_repeat_spans")))
    kept = [text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != "removed_bytes"]
    return joined.select(*kept, (F.octet_length(docs["text"]) - F.octet_length(text)).alias("removed_bytes"))
