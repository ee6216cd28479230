r"""Passwords, access keys and long hex keys in texts, also inside encodings.

Each text is searched as it is. Then a worklist unwraps what it holds: URL
escapes (``%3D``), Unicode escapes (``\u003d``, ``\x3d``), base64, and gzip,
zlib, bz2 or xz data inside those. Every unwrapped layer is searched and goes
back on the list, until nothing is left to unwrap. A layer that came up before
at the same place isn't opened again, so data that unpacks to itself ends.
Every character of a layer knows the span of the original text it came from.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.llm.text import row_groups

KINDS = ("assign", "access", "hex")
#: Characters of decompressed data that are read per document. One that holds more is marked as not complete.
MOST_OPENED = 1 << 30
BATCH_BYTES = 1 << 20

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: What neither a secret nor an escape can contain: no finding reaches across it.
_BREAK = re.compile(r"""[^A-Za-z0-9+/_.=\-"'\x20:%\\]""")
_URL = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
_UNICODE = re.compile(r"\\(?:u005[cC]|x5[cC])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
#: The shortest secret has 14 characters, which are 19 in base64. It may be wrapped into lines.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{19,}(?:\r?\n[A-Za-z0-9+/_-]+)*")
_PLAIN = re.compile(rb"[\x20-\x7e]{14}")
_PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00")
#: Unpacked data is read in pieces of this size, which overlap.
_PIECE, _OVERLAP = 1 << 22, 1 << 12


class Layer(NamedTuple):
    """A text and, for each of its characters, the span of the original text it stands for."""

    text: str
    start: np.ndarray
    stop: np.ndarray
    steps: tuple[str, ...]


class Finding(NamedTuple):
    start: int
    kind: int
    stop: int


def _search(text: str) -> Iterator[Finding]:
    if ":" in text or "=" in text:
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 8:
                yield Finding(m.start(), 0, m.end())
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield Finding(m.start(), 1, m.end())
    for m in _HEX.finditer(text):
        yield Finding(m.start(), 2, m.end())


def _unescaped(layer: Layer, name: str, escape: re.Pattern) -> Iterator[Layer]:
    """The stretches around escapes, without these escapes."""
    found = list(escape.finditer(layer.text))
    if not found:
        return
    breaks = [-1, *(m.start() for m in _BREAK.finditer(layer.text)), len(layer.text)]
    at = 0
    while at < len(found):
        end = breaks[bisect(breaks, found[at].start())]
        begin = done = breaks[bisect(breaks, found[at].start()) - 1] + 1
        text, start, stop = [], [], []
        while at < len(found) and found[at].start() < end:
            m = found[at]
            text += [layer.text[done : m.start()], chr(int(m[m.lastindex], 16))]
            start += [layer.start[done : m.start()], layer.start[m.start() : m.start() + 1]]
            stop += [layer.stop[done : m.start()], layer.stop[m.end() - 1 : m.end()]]
            done, at = m.end(), at + 1
        text.append(layer.text[done:end])
        yield Layer(
            "".join(text),
            np.concatenate([*start, layer.start[done:end]]),
            np.concatenate([*stop, layer.stop[done:end]]),
            (*layer.steps, name),
        )


def _from_base64(layer: Layer) -> Iterator[Layer]:
    for m in _BASE64.finditer(layer.text):
        code, place = m[0], np.arange(m.start(), m.end())
        if "\n" in code:
            place = place[[c not in "\r\n" for c in code]]
            code = code.replace("\r", "").replace("\n", "")
        code = code.replace("-", "+").replace("_", "/")
        for skipped in range(4):  # other letters may stand right before the data
            size = len(code) - skipped
            data = base64.b64decode(code[skipped : skipped + size - (size % 4 == 1)] + "=" * (-size % 4 if size % 4 > 1 else 0))
            if _PLAIN.search(data) or _PACKED.search(data):
                bit = np.arange(len(data)) * 8
                start, stop = place[skipped + bit // 6], place[skipped + (bit + 7) // 6]
                yield Layer(data.decode("latin-1"), layer.start[start], layer.stop[stop], (*layer.steps, "base64"))


def _unpacked(data: memoryview) -> Iterator[bytes]:
    """Decompressed data in pieces, as far as it is sound."""
    head = bytes(data[:3])
    if head == b"BZh":
        reader = bz2.BZ2Decompressor()
    elif head == b"\xfd7z":
        reader = lzma.LZMADecompressor()
    else:
        reader = zlib.decompressobj(31 if head[:1] == b"\x1f" else 15)
    at, waiting = 0, b""
    while not reader.eof:
        if not waiting and getattr(reader, "needs_input", True):
            waiting, at = bytes(data[at : at + 4096]), at + 4096
            if not waiting:
                return
        try:
            piece = reader.decompress(waiting, _PIECE)
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            return
        waiting = getattr(reader, "unconsumed_tail", b"")
        if piece:
            yield piece


def _decompressed(layer: Layer) -> Iterator[Layer]:
    """Unpacked data. Each of its characters stands for all the packed data."""
    data = layer.text.encode("latin-1", "replace")
    for m in _PACKED.finditer(data):
        kept, start, stop = b"", layer.start[m.start()], layer.stop[-1]
        for piece in _unpacked(memoryview(data)[m.start() :]):
            kept += piece
            if len(kept) >= _PIECE:
                text, kept = kept.decode("latin-1"), kept[-_OVERLAP:]
                yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(stop, len(text)), (*layer.steps, "unpack"))
        if kept:
            yield Layer(kept.decode("latin-1"), np.broadcast_to(start, len(kept)), np.broadcast_to(stop, len(kept)), (*layer.steps, "unpack"))


def _layers(layer: Layer) -> Iterator[Layer]:
    """What one layer holds, each unwrapped once."""
    if "%" in layer.text:
        yield from _unescaped(layer, "url", _URL)
    if "\\" in layer.text:
        yield from _unescaped(layer, "unicode", _UNICODE)
    yield from _from_base64(layer)
    if layer.steps:
        yield from _decompressed(layer)


def secrets_in(text: str, most_opened: int = MOST_OPENED) -> tuple[dict[Finding, tuple[str, ...]], bool]:
    """The findings of a text with the layers each one lies under, and whether
    all layers were read."""
    found = {f: () for f in _search(text)}
    if not ("%" in text or "\\" in text or _BASE64.search(text)):
        return found, True
    place = np.arange(len(text) + 1)
    work, seen, opened = [_layers(Layer(text, place[:-1], place[1:], ()))], set(), 0
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        mark = (hash(layer.text), int(layer.start[0]), int(layer.stop[-1])) if layer.text else None
        if mark is None or mark in seen:
            continue
        seen.add(mark)
        if layer.steps[-1] == "unpack":
            if opened > most_opened:
                return found, False
            opened += len(layer.text)
        for f in _search(layer.text):
            span = Finding(int(layer.start[f.start]), f.kind, int(layer.stop[f.stop - 1]))
            found[span] = min(found.get(span, layer.steps), layer.steps, key=len)
        work.append(_layers(layer))
    return found, True


_FOUND = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("layers", pa.list_(pa.string()))])


def find_secrets(docs: DataFrame, most_opened: int = MOST_OPENED) -> DataFrame:
    """For each row of ``docs`` its ``doc_id``, the ``secrets`` found in its
    ``text`` and ``complete``.

    A secret has its ``kind`` (a name of KINDS), ``start`` and ``stop`` (code
    points from 0, end exclusive) and the ``layers`` around it (none: it stands
    there as it is). Secrets are in order of start, then kind, then stop; the
    same span under several layers counts once. A secret in compressed data has
    the span of that data. ``complete`` is false for a text of which compressed
    data was left unread, as more than ``most_opened`` characters came before it.

    A null or empty text has no secrets. Repeated rows each give their row;
    other columns are not read.
    """

    def row(text: str | None) -> tuple[list[dict], bool]:
        found, complete = secrets_in(text or "", most_opened)
        return [
            {"kind": KINDS[f.kind], "start": f.start, "stop": f.stop, "layers": list(found[f])} for f in sorted(found)
        ], complete

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in row_groups(batch["text"], BATCH_BYTES):
                part = batch.slice(low, high - low)
                found, complete = zip(*map(row, part["text"].to_pylist()), strict=True)
                columns = [part["doc_id"], pa.array(found, pa.list_(_FOUND)), pa.array(complete)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "secrets", "complete"])

    schema = "doc_id long, secrets array<struct<kind: string, start: long, stop: long, layers: array<string>>>, complete boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, schema)
