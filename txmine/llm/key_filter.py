"""A Bloom filter of fixed size over 64-bit keys, to leave out rows before a
shuffle that cannot find a partner there. However many keys it gets, its size
stays the same; it then lets more rows through and never drops a right one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.llm.text import mix

BITS = 25


def _places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    spread = mix(keys.view(np.uint64))
    return (spread >> np.uint64(64 - size)).astype(np.int64), ((spread >> np.uint64(8)) & np.uint64((1 << size) - 1)).astype(np.int64)


def filter_bits(keys: DataFrame, column: str, size: int = BITS) -> np.ndarray:
    """One array of 2^size bits for all tasks: each task folds its keys into an
    array of its own, and Spark joins the arrays piece by piece."""

    def task(batches):
        import pyarrow as pa

        bits = np.zeros(1 << size, bool)
        for batch in batches:
            for places in _places(batch[column].to_numpy(zero_copy_only=False), size):
                bits[places] = True
        words = np.packbits(bits).view(np.int64)
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used])], ["place", "word"])

    words = keys.select(column).mapInArrow(task, "place long, word long").groupBy("place").agg(F.bit_or("word").alias("word")).toArrow()
    joined = np.zeros((1 << size) // 64, np.int64)
    joined[words["place"].to_numpy()] = words["word"].to_numpy()
    return joined.view(np.uint8)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for places in _places(keys, (8 * len(bits)).bit_length() - 1):
        found &= (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1
    return found
