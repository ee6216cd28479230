"""Phrases whose words belong together, mined level by level.

A phrase can only be frequent if every phrase inside it is. So each level takes
the runs of words whose parts were frequent one level below, adds them up by
their hashes, and keeps as candidates those whose hashes may reach the required
count. Candidates go to the tasks as tries in double arrays. There numpy moves
all positions of a text one word at a time, drops the positions that fall out of
the trie, and counts the phrases reached; Spark sums the tasks' counts.

A trie has at most BLOCK phrases. More candidates make more tries, each with its
own pass over the texts, so memory stays bounded at any size of corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.llm.key_filter import filter_bits, may_hold
from txmine.llm.text import all_words, mix, row_groups, signed, text_buffer
from txmine.operators.common import top_k_per_group
from txmine.workspace import materialize

#: A phrase has up to so many words and so many occurrences at least.
LONGEST, LEAST = 3, 10
#: A phrase goes if a longer one that holds it has this share of its occurrences, in hundredths.
HELD_SHARE = 50
#: Phrases that each language returns.
TOP = 2000

#: Phrases in one trie.
BLOCK = 1 << 20
BATCH_BYTES = 1 << 19
#: Hashes are added up in so many parts, and in pieces of so many entries before they are sent.
_PARTS, _PIECE = 1 << 10, 1 << 20
_LOW_BITS = np.uint64(54)

#: Transitions read six bits of a word's number at a time.
_RADIX_BITS = 6
_RADIX = 1 << _RADIX_BITS

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_FOLDED[_ENDS_PIECE] = 32


class Tokens(NamedTuple):
    """The words of a batch. ``value`` hashes a word with its language; words
    with equal ``piece`` have nothing between them that ends a phrase."""

    value: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    doc: np.ndarray
    folded: np.ndarray


def _tokens(batch: pa.RecordBatch) -> Tokens:
    data, bounds = text_buffer(batch["text"])
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    folded = _FOLDED[data]
    found = all_words(pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(folded)]))
    lang = batch["lang"].dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in lang.dictionary.to_pylist()]
    value = mix(found.hash ^ np.array(salts, np.uint64)[lang.indices.to_numpy()][found.doc])
    # Both parts only grow, so their sum stays the same only where both do.
    piece = np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), found.start) + found.doc
    return Tokens(value, piece, found.start, found.stop, found.doc, folded)


def _grams(value: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` neighbouring words."""
    gram = value[: max(len(value) - size + 1, 0)]
    for k in range(1, size):
        gram = mix(gram * np.uint64(3) + value[k : len(value) - size + 1 + k])
    return gram


def _word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` (its hash) and ``n`` for every word."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in row_groups(batch["text"]):
                part = batch.slice(low, high - low)
                found = _tokens(part)
                value, first, n = np.unique(found.value, return_index=True, return_counts=True)
                lang = part["lang"].take(pa.array(found.doc[first]))
                yield pa.RecordBatch.from_arrays([lang, pa.array(signed(value)), pa.array(n)], ["lang", "word", "n"])

    counts = docs.mapInArrow(task, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return materialize(counts, "word-counts")


def _possible(found: Tokens, size: int, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a phrase of ``size`` words starts whose parts may be
    frequent, and the phrases' hashes."""
    part = may_hold(below, _grams(found.value, size - 1))
    n = max(len(found.value) - size + 1, 0)
    at = np.flatnonzero(part[:n] & part[1 : n + 1] & (found.piece[:n] == found.piece[size - 1 :][:n]))
    return at, _grams(found.value, size)[at]


def _added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    key, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, n = key[order], n[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return key[first], np.add.reduceat(n, first) if len(first) else n


def _dealt(key: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
    """One row for each ``part`` of the sorted keys, with the rows of ``columns`` as lists."""
    ends = np.searchsorted(key >> _LOW_BITS, np.arange(_PARTS + 1, dtype=np.uint64)).astype(np.int32)
    held = pa.array(np.flatnonzero(ends[1:] > ends[:-1]))
    lists = [pa.ListArray.from_arrays(pa.array(ends), x).take(held) for x in columns.values()]
    return pa.RecordBatch.from_arrays([held.cast(pa.int32()), *lists], ["part", *columns])


def _maybe_frequent(docs: DataFrame, size: int, below: np.ndarray, least: int) -> DataFrame:
    """``gram``, the hashes of possible phrases that together occur ``least`` times.

    There are about as many hashes as words. So tasks send them as a few long
    arrays, by the first bits of the hash, and add these up array by array."""
    held = docs.sparkSession.sparkContext.broadcast(below)

    def send(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        key, n = _added_up(keys, counts)
        return _dealt(key, gram=pa.array(signed(key)), n=pa.array(n.astype(np.int32)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = [], [], 0
        for batch in batches:
            for low, high in row_groups(batch["text"], BATCH_BYTES):
                key, n = np.unique(_possible(_tokens(batch.slice(low, high - low)), size, held.value)[1], return_counts=True)
                keys.append(key)
                counts.append(n.astype(np.int32))
                waiting += len(key)
                if waiting > _PIECE:
                    yield send(keys, counts)
                    keys, counts, waiting = [], [], 0
        if waiting:
            yield send(keys, counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting, known = [], [], 0, 0
        for batch in batches:
            keys.append(batch["gram"].flatten().to_numpy().view(np.uint64))
            counts.append(batch["n"].flatten().to_numpy().astype(np.int64))
            waiting += len(keys[-1])
            if waiting > max(_PIECE, known):
                key, n = _added_up(keys, counts)
                keys, counts, waiting, known = [key], [n], 0, len(key)
        if keys:
            key, n = _added_up(keys, counts)
            yield pa.RecordBatch.from_arrays([pa.array(signed(key[n >= least]))], ["gram"])

    sent = docs.mapInArrow(count, "part int, gram array<long>, n array<int>")
    return materialize(sent.repartition("part").mapInArrow(add, "gram long"), "phrase-hashes")


def _with_new(seen: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys with others added, and which of these are new."""
    place = np.searchsorted(seen, keys)
    new = np.ones(len(keys), bool)
    inside = place < len(seen)
    new[inside] = seen[place[inside]] != keys[inside]
    return np.insert(seen, place[new], keys[new]), new


def _lists(words: np.ndarray) -> pa.Array:
    """The rows of an array of word hashes."""
    return pa.FixedSizeListArray.from_arrays(pa.array(signed(words.ravel())), words.shape[1]).cast(pa.list_(pa.int64()))


def _as_text(folded: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """Words joined by one space: a row for each row of ``start`` and ``stop``."""
    size = (stop - start + 1).ravel()
    end = np.cumsum(size)
    source = np.arange(end[-1] if len(end) else 0) - np.repeat(end - size - start.ravel(), size)
    data = folded[np.minimum(source, len(folded) - 1)]
    data[end - 1] = 32
    offsets = np.concatenate([[0], end[start.shape[1] - 1 :: start.shape[1]]]).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pc.utf8_rtrim(text, characters=" ")


def _candidates(docs: DataFrame, size: int, below: np.ndarray, least: int) -> DataFrame:
    """``lang``, ``words`` (hashes) and ``phrase`` of each phrase that may occur ``least`` times."""
    hashes = _maybe_frequent(docs, size, below, least)
    # 32 bits or more for each hash let one in 250 others through. From 2^24 hashes on it is more.
    bits = min(max((32 * hashes.count()).bit_length(), 16), 29)
    held = docs.sparkSession.sparkContext.broadcast((below, filter_bits(hashes, "gram", bits)))


    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below, frequent = held.value
        seen, waiting = np.empty(0, np.uint64), []
        for batch in batches:
            for low, high in row_groups(batch["text"], BATCH_BYTES):
                part = batch.slice(low, high - low)
                found = _tokens(part)
                at, gram = _possible(found, size, below)
                held_here = may_hold(frequent, gram)
                gram, first = np.unique(gram[held_here], return_index=True)
                seen, new = _with_new(seen, gram)
                place = at[held_here][first[new]][:, None] + np.arange(size)
                lang = part["lang"].take(pa.array(found.doc[place[:, 0]]))
                text = _as_text(found.folded, found.start[place], found.stop[place])
                waiting.append(pa.RecordBatch.from_arrays([pa.array(gram[new]), lang, _lists(found.value[place]), text], ["gram", *names]))
                if sum(x.num_rows for x in waiting) > _PIECE // 8:
                    yield send(waiting)
                    waiting = []
        if waiting:
            yield send(waiting)

    def send(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).sort_by("gram").combine_chunks()
        columns = {n: rows[n].combine_chunks() for n in ("gram", *names)}
        return _dealt(columns.pop("gram").to_numpy(), **columns)

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for batch in batches:
            words = batch["words"].flatten().flatten().to_numpy().view(np.uint64)
            gram, first = np.unique(_grams(words, size)[::size], return_index=True)
            seen, new = _with_new(seen, gram)
            yield pa.RecordBatch.from_arrays([batch[n].flatten().take(pa.array(first[new])) for n in names], names)

    names = ["lang", "words", "phrase"]
    sent = docs.mapInArrow(name, "part int, lang array<string>, words array<array<long>>, phrase array<string>")
    return materialize(sent.repartition("part").mapInArrow(once, "lang string, words array<long>, phrase string"), "phrase-candidates")


class Trie(NamedTuple):
    """Phrases as paths in a double array. A state moves on by ``base`` of the
    state plus the next six bits of a word's number; the place it reaches counts
    if ``check`` there names the state. At a phrase's end, ``base`` is its number."""

    phrases: np.ndarray
    vocabulary: np.ndarray
    digits: int
    base: np.ndarray
    check: np.ndarray


def build_trie(phrases: np.ndarray) -> Trie:
    """A trie of the rows of ``phrases``, arrays of word hashes."""
    vocabulary, number = np.unique(phrases, return_inverse=True)
    number = number.reshape(phrases.shape)
    digits = max(1, -(-max(len(vocabulary) - 1, 1).bit_length() // _RADIX_BITS))
    shifts = np.arange(digits - 1, -1, -1) * _RADIX_BITS
    path = ((number[:, :, None] >> shifts) & (_RADIX - 1)).reshape(len(phrases), -1)
    order = np.lexsort(path.T[::-1])
    path = path[order]

    # Number the states level by level: one for each distinct beginning of a path.
    parents, symbols, first_of_level, state = [], [], 1, np.zeros(len(path), np.int64)
    for level in range(path.shape[1]):
        new = np.ones(len(path), bool)
        new[1:] = (state[1:] != state[:-1]) | (path[1:, level] != path[:-1, level])
        parents.append(state[new])
        symbols.append(path[new, level])
        state = first_of_level + np.cumsum(new) - 1
        first_of_level += int(new.sum())
    parent, symbol = np.concatenate([[0], *parents])[1:], np.concatenate([[0], *symbols])[1:]

    # States with many ways on get places of their own; the others fill gaps.
    states = first_of_level
    ways = np.bincount(parent, minlength=states)
    first = np.concatenate([[0], np.cumsum(ways)])
    wide = np.flatnonzero(ways >= 8)
    offset = np.full(states, -1)
    offset[wide] = np.arange(len(wide)) * _RADIX
    size = len(wide) * _RADIX + 4 * int(ways[ways < 8].sum()) + _RADIX
    owner = np.full(size, -1)
    edge = np.flatnonzero(offset[parent] >= 0)
    owner[offset[parent[edge]] + symbol[edge]] = parent[edge]
    draw = np.random.default_rng(1)
    for n in range(7, 0, -1):
        waiting = np.flatnonzero(ways == n)
        while len(waiting):
            tried = draw.integers(0, size - _RADIX, len(waiting))
            place = tried[:, None] + symbol[first[waiting][:, None] + np.arange(n)]
            free = (owner[place] < 0).all(1)
            owner[place[free]] = waiting[free][:, None]
            won = free.copy()
            won[free] = (owner[place[free]] == waiting[free][:, None]).all(1)
            lost = free & ~won
            taken = place[lost]
            owner[taken[owner[taken] == waiting[lost][:, None]]] = -1
            offset[waiting[won]] = tried[won]
            waiting = waiting[~won]

    # From numbers to places: the root stands behind all others.
    at = np.full(states, size)
    at[1:] = offset[parent] + symbol
    base, check = np.zeros(size + 1, np.int32), np.full(size + 1, -1, np.int32)
    base[at] = offset
    base[at[state]] = order
    check[at[1:]] = at[parent]
    return Trie(phrases, vocabulary, digits, base, check)


def count_phrases(trie: Trie, value: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """How often each phrase of the trie stands in a text: every position moves
    through the trie at the same time."""
    size = trie.phrases.shape[1]
    if not len(trie.phrases):
        return np.zeros(0, np.int64)
    number = np.minimum(np.searchsorted(trie.vocabulary, value), len(trie.vocabulary) - 1)
    number[trie.vocabulary[number] != value] = -1
    n = max(len(value) - size + 1, 0)
    at = np.flatnonzero((number[:n] >= 0) & (piece[:n] == piece[size - 1 :][:n]))
    state = np.full(len(at), len(trie.base) - 1)
    for k in range(size):
        word = number[at + k]
        at, state, word = at[word >= 0], state[word >= 0], word[word >= 0]
        for shift in range((trie.digits - 1) * _RADIX_BITS, -1, -_RADIX_BITS):
            following = trie.base[state] + ((word >> shift) & (_RADIX - 1))
            inside = trie.check[following] == state
            at, state, word = at[inside], following[inside], word[inside]
    return np.bincount(trie.base[state], minlength=len(trie.phrases))


def _counted(docs: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """``words``, their hash ``gram`` and ``n``, the exact number of occurrences, of each candidate."""
    spark = docs.sparkSession
    blocks = candidates.count() // BLOCK + 1
    parts = None
    for block in range(blocks):
        held = candidates.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).select("words").toArrow()["words"]
        phrases = np.concatenate([np.empty(0, np.int64), *(x.flatten().to_numpy() for x in held.chunks)]).astype(np.int64)
        trie = spark.sparkContext.broadcast(build_trie(phrases.view(np.uint64).reshape(-1, size)) if len(phrases) else None)

        def task(batches: Iterator[pa.RecordBatch], trie=trie) -> Iterator[pa.RecordBatch]:
            if trie.value is None:
                return
            n = np.zeros(len(trie.value.phrases), np.int64)
            for batch in batches:
                for low, high in row_groups(batch["text"], BATCH_BYTES):
                    found = _tokens(batch.slice(low, high - low))
                    n += count_phrases(trie.value, found.value, found.piece)
            number = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(number.astype(np.int32)), pa.array(n[number])], ["number", "n"])

        def named(batches: Iterator[pa.RecordBatch], trie=trie) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = trie.value.phrases[batch["number"].to_numpy()]
                gram = pa.array(signed(_grams(found.ravel(), size)[::size]))
                yield pa.RecordBatch.from_arrays([_lists(found), gram, batch["n"]], ["words", "gram", "n"])

        part = docs.mapInArrow(task, "number int, n long").groupBy("number").agg(F.sum("n").alias("n"))
        part = materialize(part.mapInArrow(named, "words array<long>, gram long, n long"), "phrase-counts")
        trie.unpersist()
        parts = part if parts is None else parts.union(part)
    return parts


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The phrases of 2 to ``longest`` words whose words belong together most:
    the first ``top`` of each ``lang`` by ``score``, then ``a``, then ``phrase``.

    ``a`` is the number of times that the phrase occurs, at least ``least``. It is
    cut into two parts that occur ``l`` and ``r`` times, where the ``score``,
    floor(1,000,000 a^2 / (l r)), is lowest. ``n`` counts the language's words. A
    phrase is left out if a longer one that holds it occurs at least half as often.

    A-Z count as a-z. Words end at spaces and tabs; phrases also end at line ends
    and at ``. , ; : ! ?``. A null language is ``und``; null and empty texts have
    no words; repeated rows count each time; other columns are not read. Words
    are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    words = _word_counts(docs)
    counts = words.where(F.col("n") >= least).select(F.array("word").alias("words"), "n")
    below = filter_bits(words.where(F.col("n") >= least), "word")
    named = None
    for size in range(2, longest + 1):
        found = _candidates(docs, size, below, least)
        frequent = _counted(docs, found, size).where(F.col("n") >= least)
        counts = counts.union(frequent.select("words", "n"))
        named = found if named is None else named.union(found)
        if size < longest:
            below = filter_bits(frequent, "gram")
    return _best(words, counts, named, top)


def _best(words: DataFrame, counts: DataFrame, named: DataFrame, top: int) -> DataFrame:
    long = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.slice("words", F.lit(1), F.col("cut")))
    cuts = cuts.withColumn("right", F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")))
    cuts = cuts.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    exact = "decimal(38,0)"
    score = F.expr(f"(1000000 * cast(a as {exact}) * a) div (cast(l as {exact}) * r)")
    lowest = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    inside = F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)))
    holders = long.where(F.size("words") > 2).select(inside.alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    kept = lowest.join(holders, "words", "left").where(F.coalesce(100 * F.col("longer") < HELD_SHARE * F.col("a"), F.lit(True)))

    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    rows = kept.join(named, "words").join(F.broadcast(totals), "lang")
    rows = rows.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    ranked = top_k_per_group(rows, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
