"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The nearest of up to 64 entries is found with bitmasks. For each dimension of a part the
entries' coordinates are sorted, and every prefix of that order has a mask of its entries. A
radius around a vector's coordinate selects a range, whose mask is the difference of two
prefixes, and the masks of all dimensions ANDed leave the entries within the radius
everywhere. The radius is the distance to an entry that is close in one dimension, so the
nearest entry is always among them; only they are measured, in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.integer_vectors import as_integers, is_usable, nearest_of, total_over_tasks
from fareway.llm.storage import stored
from fareway.operators.keys import broadcast_if_small

# Entries of a codebook, one per bit of a mask.
MOST_ENTRIES = 64


class Codebook:
    """Up to 64 integer entries for one part, with sorted coordinates and prefix masks per dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.orders = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = [entries[order, d] for d, order in enumerate(self.orders)]
        bits = np.uint64(1) << self.orders.astype("u8")
        self.prefixes = np.concatenate([np.zeros((len(bits), 1), "u8"), np.bitwise_or.accumulate(bits, axis=1)], axis=1)

    def distances(self, parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return ((parts - self.entries[entries]) ** 2).sum(axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the lower one on ties, and the squared distance."""
        last = len(self.entries) - 1
        close = [self.distances(parts, order[np.searchsorted(coordinates, parts[:, d]).clip(0, last)])
                 for d, (order, coordinates) in enumerate(zip(self.orders, self.sorted))]
        radius = np.floor(np.sqrt(np.min(close, axis=0))).astype("i8") + 1
        masks = np.full(len(parts), ~np.uint64(0))
        for d, (coordinates, prefix) in enumerate(zip(self.sorted, self.prefixes)):
            low = np.searchsorted(coordinates, parts[:, d] - radius, "left")
            high = np.searchsorted(coordinates, parts[:, d] + radius, "right")
            masks &= prefix[high] & ~prefix[low]
        rows, entries = np.nonzero(np.unpackbits(masks.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little"))
        return nearest_of(rows, entries, self.distances(parts[rows], entries))


def encode(rows: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the entry and the squared distance of each part."""
    parts = rows.reshape(len(rows), len(codebooks), -1)
    found = [Codebook(book).nearest(parts[:, p]) for p, book in enumerate(codebooks)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def compress_vectors(vectors: DataFrame, n_parts: int = 16, n_entries: int = MOST_ENTRIES, rounds: int = 2, scale: int = 256,
                     dimension: int = 64, id_col: str = "vec_id", vector_col: str = "embedding",
                     group_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes and codebooks: rows of vec_id, group, code and error; integers by part, entry and place.

    A component x counts as the integer floor(scale * x). ``code`` has a byte per part, the
    number of its entry; ``error`` is the sum of squared distances. The codebooks start as the
    parts of the vectors with the smallest ids; each round assigns all parts and moves every
    used entry to the floor of their mean. Vectors that are null, of another dimension or hold
    null, NaN or infinite components are left out. Repeated rows count each time; with fewer
    vectors than entries there are fewer entries; no vectors give no rows; other columns are
    ignored.
    """
    kept = vectors.where(is_usable(vector_col, dimension)).select(
        F.col(id_col).alias("vec_id"), F.col(group_col).alias("group"), F.col(vector_col).alias("vector"))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(n_entries).select("vector").toArrow()["vector"].combine_chunks()
    width = dimension // n_parts
    codebooks = as_integers(first, scale).reshape(-1, n_parts, width).swapaxes(0, 1)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        """Per part and entry the sum of its members, followed by their number."""
        rows = as_integers(batch.column("vector"), scale)
        entries, _ = encode(rows, codebooks)
        cells = (entries + np.arange(n_parts) * codebooks.shape[1]).ravel()
        members = rows.reshape(-1, width).T
        return np.stack([np.bincount(cells, weights, codebooks[..., 0].size).astype("i8")
                         for weights in (*members, np.ones(len(cells)))], axis=1).reshape(*codebooks.shape[:2], -1)

    for _ in range(rounds if codebooks.size else 0):
        totals = total_over_tasks(kept, sums, (*codebooks.shape[:2], width + 1))
        n = totals[..., -1:]
        codebooks = np.where(n > 0, totals[..., :-1] // np.maximum(n, 1), codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entries, distances = encode(as_integers(batch.column("vector"), scale), codebooks)
                codes = pa.array([row.tobytes() for row in entries.astype("u1")], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("group"), codes, pa.array(distances.sum(axis=1))],
                                                 ["vec_id", "group", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    schema = f"vec_id {types['vec_id']}, `group` {types['group']}, code binary, error long"
    return stored(kept.mapInArrow(coded, schema), "vector-codes"), codebooks


def with_group_error(coded: DataFrame) -> DataFrame:
    """Adds group_error, the error summed over all rows of the same group; null is a group too."""
    totals = stored(coded.groupBy(F.col("group").alias("of")).agg(F.sum("error").alias("group_error")), "group-errors")
    return coded.join(broadcast_if_small(totals, totals.count()), F.col("group").eqNullSafe(F.col("of"))).drop("of")
