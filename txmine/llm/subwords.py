"""Encoding and decoding with a merge-type SentencePiece vocabulary.

A text's symbols start as single characters. An agenda holds the adjacent
pairs that the vocabulary joins, best score first and leftmost among equals;
each step joins the next pair that still stands. Characters outside the
vocabulary become their UTF-8 bytes. No piece reaches from a word into the
space after it, so words have agendas of their own, and each distinct word is
encoded once while a worker remembers it. The agendas of a batch's new words
are worked off side by side in numpy. The sentencepiece library encodes the
same words, and any difference stops the job.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Distinct words that a worker remembers.
REMEMBERED = 300_000
#: Longer words get a heap each, as side by side they would hold up the others.
SHORT = 40
_NONE = np.iinfo(np.int64).max


class MergeVocabulary:
    """Reads what the model file holds through the library, for models that
    keep text as it is and put one space before it."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        pieces = [lib.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.id = {pieces[i]: i for i in plain}
        self.score = {pieces[i]: lib.get_score(i) for i in plain}
        self.byte_id = {int(pieces[i][3:5], 16): i for i in range(size) if lib.is_byte(i)}
        self.bytes = {i: pieces[i].replace(SPACE, " ").encode() for i in plain} | {i: bytes([b]) for b, i in self.byte_id.items()}
        self.end = lib.eos_id()
        longer = [p for p in self.id if len(p) > 1]
        joined = {c for p in longer for c in p} - {SPACE}
        if len(self.byte_id) != 256 or "\n" in joined or any(SPACE in p.lstrip(SPACE) for p in longer):
            raise ValueError("the vocabulary needs all byte pieces, and no piece that holds a line feed or reaches into the next word")
        if (joined | {SPACE}) - self.id.keys():
            raise ValueError("each character of a piece must be a piece")
        self.letter = np.zeros(max(map(ord, joined | {SPACE})) + 1, np.int64)
        for c in joined | {SPACE}:
            self.letter[ord(c)] = self.id[c]
        halves = [(self.id[p[:i]] * size + self.id[p[i:]], self.id[p]) for p in longer for i in range(1, len(p)) if p[:i] in self.id and p[i:] in self.id]
        self.pair, self.joined = np.array(sorted(halves), np.int64).reshape(-1, 2).T.copy()
        self.rank = np.unique([-self.score.get(i, 0.0) for i in pieces], return_inverse=True)[1]
        if lib.encode("Ａ  b ") != self.encode(f"{SPACE}Ａ  b ".replace(" ", SPACE)):
            raise ValueError("the model changes texts before it encodes them")
        letters = "".join(map(re.escape, sorted(joined)))
        self.split = re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|[^{letters}{SPACE}]").findall
        self.line_feed = lib.encode("\n")

    def encode(self, symbols: str) -> list[int]:
        """Ids of a text in which each space is written as its symbol."""
        score, part = self.score, list(symbols)
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        agenda = [(-score[p], i, p) for i, p in enumerate(map("".join, zip(part, part[1:]))) if p in score]
        heapq.heapify(agenda)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            if right >= len(part) or part[left] is None or part[right] is None or part[left] + part[right] != joined:
                continue
            part[left], part[right] = joined, None
            after[left] = right = after[right]
            if right < len(part):
                before[right] = left
                if (p := joined + part[right]) in score:
                    heapq.heappush(agenda, (-score[p], left, p))
            if (first := before[left]) >= 0 and (p := part[first] + joined) in score:
                heapq.heappush(agenda, (-score[p], first, p))
        ids: list[int] = []
        for p in part:
            if p is not None:
                ids += [self.id[p]] if p in self.id else [self.byte_id[b] for b in p.encode()]
        return ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """``encode`` for each of many words as ``split`` gives them."""
        side_by_side = [i for i, w in enumerate(words) if 1 < len(w) <= SHORT]
        encoded = [[] if 1 < len(w) <= SHORT else self.encode(w) for w in words]
        for i, ids in zip(side_by_side, self._merged([words[i] for i in side_by_side]), strict=True):
            encoded[i] = ids
        return encoded

    def _merged(self, words: list[str]) -> list[list[int]]:
        """Each step joins the next pair of every word's agenda; words without
        one leave."""
        if not words:
            return []
        size = np.array([len(w) for w in words])
        part = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), size)
        joined, rank = self._pairs(part, word, np.arange(len(part)))
        done = []
        while len(part):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(np.where(rank == _NONE, _NONE, rank << 32 | np.arange(len(part))), first)
            ready = np.repeat(best == _NONE, np.diff(np.append(first, len(part))))
            done.append((word[ready], part[ready]))
            left = best[best != _NONE] & 0xFFFFFFFF
            part[left] = joined[left]
            keep = ~ready
            keep[left + 1] = False
            place = np.cumsum(keep) - 1
            part, word, joined, rank = part[keep], word[keep], joined[keep], rank[keep]
            changed = np.concatenate([place[left], np.maximum(place[left] - 1, 0)])
            joined[changed], rank[changed] = self._pairs(part, word, changed)
        word, part = (np.concatenate(x) for x in zip(*done, strict=True))
        ids = part[np.argsort(word, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _pairs(self, part: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the symbols at some places join to with the next one, and the
        place of that in the order of scores."""
        after = np.minimum(at + 1, len(part) - 1)
        pair = part[at] * self.library.get_piece_size() + part[after]
        found = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        stands = (self.pair[found] == pair) & (word[at] == word[after]) & (after > at)
        return self.joined[found], np.where(stands, self.rank[self.joined[found]], _NONE)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts first."""
        text = b"".join(self.bytes.get(i, b"") for i in ids).decode(errors="replace")
        return text[1:] if text[:1] == " " else text

    def check(self, words: list[str], encoded: list[list[int]]) -> None:
        """Compare with the library, with a line feed before each word so that
        nothing joins the space that the library puts first."""
        theirs = self.library.encode(["\n" + w for w in words], num_threads=1)
        skip = len(self.line_feed)
        for word, ours, other in zip(words, encoded, theirs, strict=True):
            if ours != other[skip:]:
                raise RuntimeError(f"{word!r} is encoded as {ours}, but by the sentencepiece library as {other[skip:]}")


class _Encoder:
    """Remembers, for each distinct word, its ids as text, their number and
    the text that they decode to."""

    def __init__(self, model: bytes):
        self.vocabulary, self.known = MergeVocabulary(model), {}

    def words_of(self, texts: list[str]) -> list[list[str]]:
        split = self.vocabulary.split
        found = [split((SPACE + t).replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list({w for words in found for w in words} - self.known.keys())
        encoded = self.vocabulary.encode_words(new)
        self.vocabulary.check(new, encoded)
        decoded = self.vocabulary.bytes
        for word, ids in zip(new, encoded, strict=True):
            self.known[word] = (" ".join(map(str, ids)), len(ids), b"".join([decoded[i] for i in ids]))
        return found


def encode_texts(docs: DataFrame, model: bytes, keep_ids: bool = True) -> DataFrame:
    """``doc_id`` with the text's ids (``ids``, decimals joined by spaces, the
    end id last), their number, and SHA-256 digests of the ids and of the text
    that they decode to. A null text counts as empty: it has the end id only.
    Rows repeated in ``docs`` are repeated here."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value)
        end = str(encoder.vocabulary.end)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                rows = []
                for words in encoder.words_of([t or "" for t in part["text"].to_pylist()]):
                    known = [encoder.known[w] for w in words]
                    ids = " ".join([*(k[0] for k in known), end])
                    text = b"".join([k[2] for k in known]).decode(errors="replace").removeprefix(" ")
                    digests = [hashlib.sha256(x.encode()).hexdigest() for x in (ids, text)]
                    rows.append((sum(k[1] for k in known) + 1, *digests, *[ids] * keep_ids))
                types = [pa.int64(), pa.string(), pa.string()] + [pa.string()] * keep_ids
                arrays = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *arrays], columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids string" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, schema)
