"""Documents that share most of their word n-grams, and the groups they form.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. A set of n n-grams may miss at most e = n - ceil(threshold * n) of
them in a partner's set. So with all n-grams in one order, those that no other
document seems to have first, then rare, then frequent ones, partners share one
of the first e + 1. Frequent n-grams, such as those of a passage that many
documents quote, say little alone: short documents index pairs of them, for
which the prefix reaches one n-gram further. Documents under one key are
candidates if they can still link when all n-grams before that key are missed,
and each candidate is verified on the whole sets.

Groups of copies need no list of all their pairs. First each document is verified
against one member of another group, and groups that link are joined. Under keys
that many documents share, rounds with a few members each go on as long as they
join many. Then only documents that are still in different groups are compared,
first by short sketches of their sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmine.llm.graph import connected_groups
from txmine.llm.key_filter import filter_bits, may_hold
from txmine.llm.text import all_words, mix, row_groups, signed
from txmine.workspace import materialize

WORDS = 5
THRESHOLD = 0.75
#: An n-gram is frequent when it is in one of so many documents, and in 50.
FREQUENT_SHARE, FREQUENT_LEAST = 1000, 50
#: Sets of up to this size index pairs of frequent n-grams.
PAIR_SIZE = 100
#: Sets above this size are also compared by finer classes before they are read.
LARGE = 500
#: Keys of more sets than this have rounds of their own, in which a document is
#: compared with up to so many members of other groups.
CROWDED, PARTNERS = 32, 8
#: Rounds go on while this share of the documents compared in one join another group.
JOINS_MANY = 0.1

#: N-grams are 46-bit hashes, below a bit for those that repeat in the corpus and one for the frequent ones.
_DROPPED, _GRAM = np.uint64(18), np.uint64((1 << 46) - 1)
_REPEATED, _FREQUENT, _VALUE = np.uint64(1 << 46), np.uint64(1 << 47), np.uint64((1 << 48) - 1)


class Common(NamedTuple):
    """The frequent n-grams, and a filter that holds those seen to repeat."""

    frequent: np.ndarray
    repeated: np.ndarray


NONE_COMMON = Common(np.empty(0, np.uint64), np.empty(0, np.uint8))


def _unpacked(grams: pa.Scalar) -> np.ndarray:
    wide = np.zeros((len(grams.as_buffer()) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(grams.as_buffer(), np.uint8).reshape(-1, 6)
    return wide.view(np.uint64)[:, 0]


class Sets:
    """The distinct n-grams of each row of a text column, in index order:
    ``value`` by row, rare ones first; ``first`` has the n + 1 bounds."""

    def __init__(self, column: pa.Array, words: int, common: Common):
        found = all_words(column)
        rows = len(column)
        size = np.bincount(found.doc, minlength=rows)
        start = np.concatenate([[0], np.cumsum(size)])
        n = max(len(found.hash) - words + 1, 0)
        gram = np.zeros(n, np.uint64)
        for k in range(words):
            gram = mix(gram * np.uint64(3) + found.hash[k : n + k])
        whole = found.doc[:n] == found.doc[words - 1 :] if n else np.empty(0, bool)
        gram, doc = gram[whole], found.doc[:n][whole]
        short = np.flatnonzero((size > 0) & (size < words))
        all_of_it = []
        for row in short:
            value = np.zeros(1, np.uint64)
            for h in found.hash[start[row] : start[row + 1]]:
                value = mix(value * np.uint64(5) + h)
            all_of_it.append(value)
        gram, doc = np.concatenate([gram, *all_of_it]) >> _DROPPED, np.concatenate([doc, short])
        plain = gram
        if len(common.repeated):
            gram = np.where(may_hold(common.repeated, plain), gram | _REPEATED, gram)
        if len(common.frequent):
            place = np.minimum(np.searchsorted(common.frequent, plain), len(common.frequent) - 1)
            gram = np.where(common.frequent[place] == plain, gram | _FREQUENT, gram)
        both = np.sort(gram | doc.astype(np.uint64) << np.uint64(48))
        both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
        self.value, self.doc = both & _VALUE, (both >> np.uint64(48)).astype(np.int64)
        self.size = np.bincount(self.doc, minlength=rows)
        self.first = np.concatenate([[0], np.cumsum(self.size)])
        total = np.zeros(len(both) + 1, np.uint64)
        np.cumsum(mix(self.value & _GRAM), out=total[1:])
        self.id = signed(mix(total[self.first[1:]] - total[self.first[:-1]] + self.size.astype(np.uint64)))

    def parities(self, row: int, bits: int) -> list[int]:
        """Of 2^bits classes of n-grams, which have an odd number here."""
        classes = mix(self.value[self.first[row] : self.first[row + 1]] & _GRAM) >> np.uint64(64 - bits)
        return np.packbits(np.bincount(classes.astype(np.int64), minlength=1 << bits) & 1).view(np.int64).tolist()

    def packed(self, row: int) -> bytes:
        """The row's n-grams in six bytes each."""
        return self.value[self.first[row] : self.first[row + 1]].view(np.uint8).reshape(-1, 8)[:, :6].tobytes()

    def keys(self, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index keys, their rows, and the size of the largest set that can link
        if this key holds the first n-gram that both sets have."""
        exact = Fraction(str(threshold))
        missed = self.size - (-(-self.size * exact.numerator // exact.denominator))
        place = np.arange(len(self.value)) - self.first[self.doc]
        frequent = self.value >= _FREQUENT
        alone = (place <= missed[self.doc]) & (~frequent | (self.size[self.doc] > PAIR_SIZE * exact))
        left = self.size[self.doc] - place
        most = left * (exact.numerator + exact.denominator) // exact.numerator - self.size[self.doc]
        keys, rows, partner = [mix(self.value[alone])], [self.doc[alone]], [most[alone]]
        in_pairs = (place <= missed[self.doc] + 1) & frequent & (self.size[self.doc] <= PAIR_SIZE)
        value, doc, most = self.value[in_pairs], self.doc[in_pairs], most[in_pairs]
        for step in range(1, int(missed.max(initial=0)) + 2):
            same = doc[step:] == doc[:-step]
            if not same.any():
                break
            keys.append(mix(value[:-step][same] * np.uint64(3) + value[step:][same]))
            rows.append(doc[step:][same])
            partner.append(most[:-step][same])
        return np.concatenate(keys), np.concatenate(rows), np.concatenate(partner)


def _over_sets(docs: DataFrame, words: int, common: Common, schema: str, rows_of, wanted: np.ndarray | None = None) -> DataFrame:
    """Run ``rows_of`` on the sets of each part of ``docs``; it gives the
    columns of ``schema``. With ``wanted``, a filter of doc_ids (0 for null),
    only the documents that it may hold are read."""
    shared = docs.sparkSession.sparkContext.broadcast((common, wanted))
    names = [c.split()[0] for c in schema.split(", ")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, wanted = shared.value
        for batch in batches:
            if wanted is not None:
                batch = batch.filter(pa.array(may_hold(wanted, batch["doc_id"].fill_null(0).to_numpy())))
            for low, high in row_groups(batch["text"]):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(rows_of(part, Sets(part["text"], words, common)), names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, schema)


def _described(docs: DataFrame, words: int) -> tuple[DataFrame, Common]:
    """Each row's document, set size and set, and what n-grams are common.

    As a frequent n-gram is in one of FREQUENT_SHARE documents, their number has
    a bound that does not grow with the corpus. An n-gram that a part of the
    documents holds once is not counted there; that moves it in the index order
    and changes no result.
    """

    def task(part: pa.RecordBatch, sets: Sets) -> list[pa.Array]:
        value, count = np.unique(sets.value, return_counts=True)
        value, count, rows = value[count > 1], count[count > 1], part.num_rows
        return [
            pa.concat_arrays([part["doc_id"], pa.nulls(len(value), pa.int64())]),
            pa.array(np.concatenate([sets.size, count])),
            pa.array(np.concatenate([sets.id, signed(value)])),
            pa.array([sets.parities(r, 10) for r in range(rows)] + [None] * len(value), pa.list_(pa.int64())),
            pa.array([sets.parities(r, 13) if sets.size[r] > LARGE else None for r in range(rows)] + [None] * len(value), pa.list_(pa.int64())),
            pa.array(np.arange(rows + len(value)) >= rows),
        ]

    both = _over_sets(docs, words, NONE_COMMON, "doc_id long, n_shingles long, id long, parities array<long>, finer array<long>, gram boolean", task)
    both = materialize(both, "shingle-sets")
    known = both.where("not gram").drop("gram")
    least = max(known.count() // FREQUENT_SHARE, FREQUENT_LEAST)
    counted = both.where("gram").groupBy("id").agg(F.sum("n_shingles").alias("n")).where(F.col("n") >= least)
    frequent = np.sort(counted.select("id").toArrow()["id"].to_numpy().view(np.uint64))
    return known, Common(frequent, filter_bits(both.where("gram"), "id"))


def _whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The n-grams of the sets in ``wanted`` (``id`` and a document that has
    it), one row for each."""

    def task(part: pa.RecordBatch, sets: Sets) -> list[pa.Array]:
        rows = np.flatnonzero(sets.size > 0)
        return [pa.array(sets.id[rows]), pa.array([sets.packed(r) for r in rows], pa.binary())]

    sets = _over_sets(docs, words, NONE_COMMON, "id long, grams binary", task, filter_bits(wanted, "doc_id"))
    return materialize(sets.join(wanted.select("id"), "id", "left_semi").dropDuplicates(["id"]), "candidate-sets")


def _maybe_close(pairs: DataFrame, distinct: DataFrame, threshold: float) -> DataFrame:
    """Leaves out pairs that cannot link by their sizes and parities. N-grams
    that only one of two sets has are at least as many as the classes in which
    their parities differ."""
    of = distinct.select("id", F.col("n_shingles").alias("n"), "parities", "finer")
    a, b = (of.select(*(F.col(c).alias(x if c == "id" else f"{c}_{x}") for c in of.columns)) for x in "ab")

    def apart(column: str) -> Column:
        odd = F.zip_with(f"{column}_a", f"{column}_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        return F.aggregate(odd, F.lit(0), lambda total, x: total + x)

    most = (F.col("n_a") + F.col("n_b")) * (1 - threshold) / (1 + threshold) + 1e-6
    near = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold
    return materialize(pairs.join(b, "b").join(a, "a").where(near & (apart("parities") <= most) & (F.coalesce(apart("finer"), F.lit(0)) <= most)).select("a", "b"), "candidates")


def _verified(pairs: DataFrame, docs: DataFrame, distinct: DataFrame, words: int, threshold: float) -> DataFrame:
    """Those of the candidate pairs of sets (``a``, ``b``) that link."""
    exact = Fraction(str(threshold))
    pairs = _maybe_close(pairs, distinct, threshold)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = materialize(distinct.select("id", "doc_id").join(ends, "id", "left_semi"), "candidate-documents")
    sets = _whole_sets(docs, wanted, words)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["grams_a"], batch["grams_b"], strict=True):
                x, y = _unpacked(x), _unpacked(y)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(exact.denominator * both >= exact.numerator * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return materialize(
        pairs.join(sets.select(F.col("id").alias("b"), F.col("grams").alias("grams_b")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("grams").alias("grams_a")), "a")
        .select("a", "b", "grams_a", "grams_b")
        .mapInArrow(linked, "a long, b long"),
        "verified",
    )


def _can_link() -> Column:
    """Whether the set of a row and the set ``first`` under the same key can link."""
    return (F.col("size") <= F.col("first.most")) & (F.col("first.size") <= F.col("most"))


def _few_partners(members: DataFrame, turn: int) -> DataFrame:
    """Pairs ``a``, ``b`` that give each set ``b`` one partner of another group,
    or a few after the first ``turn``. Every key puts one member forward, first
    the same for as many keys as possible and later another for each key and
    turn, if possible one that can link with a set of its own size; ``b`` takes
    those that it shares most keys with."""
    order = F.xxhash64("id", F.lit(turn), *(["key"] if turn else []))
    first = members.groupBy("key").agg(F.min(F.struct((F.col("most") < F.col("size")).alias("late"), order.alias("order"), "id", "size", "most", "root")).alias("first"))
    pairs = members.join(first, "key").where((F.col("root") != F.col("first.root")) & _can_link())
    shared = pairs.groupBy("id", F.col("first.id").alias("partner")).agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("id").orderBy(F.desc("n"), "partner")
    return shared.withColumn("place", F.row_number().over(best)).where(F.col("place") <= (PARTNERS if turn else 1)).select(F.col("partner").alias("a"), F.col("id").alias("b"))


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with their groups as ``root``, for keys of several groups."""
    grouped = members.drop("root").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    split = grouped.groupBy("key").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r != s").select("key")
    return materialize(grouped.join(split, "key"), "split-keys")


def _all_partners(members: DataFrame, distinct: DataFrame, threshold: float) -> DataFrame:
    """All pairs ``a``, ``b`` of different groups that share a key and can link.

    Members of a large group share many keys with sets that are not like them.
    So the join compares parities of 256 classes, each made of four of the 1,024,
    and makes no row for pairs that differ in too many."""
    sketch = [F.expr(f"parities[{k}] ^ parities[{k + 4}] ^ parities[{k + 8}] ^ parities[{k + 12}]").alias(f"s{k}") for k in range(4)]
    members = materialize(members.join(distinct.select("id", *sketch), "id"), "sketched-members")
    largest = members.groupBy("key", "root").count().groupBy("key").agg(F.max_by("root", "count").alias("main"))
    members = members.join(largest, "key").withColumn("inside", F.col("root") == F.col("main"))
    outside = members.where("not inside").select("key", F.struct("id", "size", "most", "root", *(f"s{k}" for k in range(4))).alias("first"))
    once = F.col("inside") | (F.col("id") < F.col("first.id"))
    apart = sum(F.bit_count(F.col(f"s{k}").bitwiseXOR(F.col(f"first.s{k}"))) for k in range(4))
    near = apart <= (F.col("size") + F.col("first.size")) * (1 - threshold) / (1 + threshold) + 1e-6
    pairs = members.join(outside, "key").where((F.col("root") != F.col("first.root")) & once & _can_link() & near)
    return pairs.select(F.least("id", "first.id").alias("a"), F.greatest("id", "first.id").alias("b")).distinct()


def similar_groups(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (the
    smallest doc_id reachable by links, itself included) for each row of
    ``docs``.

    A text with fewer than ``words`` words has them all as its one n-gram. Null
    and empty texts have none, link with nothing and are their own group. Sets
    are told apart by 64-bit hashes.
    """

    known, common = _described(docs, words)
    distinct = known.where("n_shingles > 0").withColumn("doc_id", F.coalesce("doc_id", F.lit(0))).dropDuplicates(["id"])
    distinct = materialize(distinct, "distinct-sets")

    # One document for each set is enough. The filter may let copies through,
    # whose keys then look shared; they meet no other set there.
    one_of_each = filter_bits(distinct, "doc_id")

    def indexed(part: pa.RecordBatch, sets: Sets) -> list[pa.Array]:
        return [pa.array(signed(sets.keys(threshold)[0]))]

    keys = _over_sets(docs, words, common, "key long", indexed, one_of_each)
    keys = materialize(keys.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    shared = docs.sparkSession.sparkContext.broadcast(filter_bits(keys, "key"))

    def indexed_again(part: pa.RecordBatch, sets: Sets) -> list[pa.Array]:
        keys, rows, most = sets.keys(threshold)
        keep = may_hold(shared.value, keys)
        keys, rows, most = keys[keep], rows[keep], most[keep]
        return [pa.array(signed(keys)), pa.array(sets.id[rows]), pa.array(sets.size[rows].astype(np.int32)), pa.array(most.astype(np.int32))]

    members = _over_sets(docs, words, common, "key long, id long, size int, most int", indexed_again, one_of_each)
    members = members.groupBy("key", "id", "size").agg(F.max("most").alias("most"))
    members = materialize(members.withColumn("root", F.col("id")), "shared-key-members")
    links = _verified(materialize(_few_partners(members, 0), "partners"), docs, distinct, words, threshold)
    groups = connected_groups(links)
    members = _still_apart(members, groups)
    crowded = members.join(members.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "key")
    crowded, turn, joins_many = materialize(crowded, "crowded-keys"), 1, True
    while joins_many and not crowded.isEmpty():
        tried = materialize(_few_partners(crowded, turn), "partners")
        new = _verified(tried, docs, distinct, words, threshold)
        joins_many = new.select("b").distinct().count() > JOINS_MANY * tried.select("b").distinct().count()
        links = links.union(new)
        groups, turn = connected_groups(links), turn + 1
        crowded = _still_apart(crowded, groups)
    if turn > 1:
        members = _still_apart(members, groups)
    links = links.union(_verified(_all_partners(members, distinct, threshold), docs, distinct, words, threshold))
    return _components(known, connected_groups(links))


def _components(known: DataFrame, groups: DataFrame) -> DataFrame:
    rooted = known.where("n_shingles > 0").join(groups.withColumnRenamed("node", "id"), "id", "left")
    rooted = rooted.select("doc_id", "n_shingles", F.coalesce("root", "id").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = known.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rooted.join(smallest, "root").select("doc_id", "n_shingles", "component_id").union(alone)
