"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code has one bit per dimension, its sign. Codes are cut into segments of 16 bits,
and an index per segment lists the codes by value. Two codes that differ in fewer than
``m * (r + 1)`` bits differ in at most ``r`` bits of one of the ``m`` segments. So the search
looks up all segment values within radius 0, then 1 and so on, verifies what it meets, and
stops for a query as soon as its k-th distance is below that bound: nothing closer is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.storage import stored

SEGMENT_BITS = 16


def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], dtype="u2")


def nearest_codes(queries: np.ndarray, codes: np.ndarray, k: int, lookups: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, and the rows and distances of all codes up to its k-th distance.

    Both arrays have a row of segments per code, and ``codes`` has no row twice.
    """
    m = codes.shape[1]
    orders = [np.argsort(codes[:, s], kind="stable") for s in range(m)]
    starts = [np.searchsorted(codes[o, s], np.arange((1 << SEGMENT_BITS) + 1)) for s, o in enumerate(orders)]
    open_, seen = np.arange(len(queries)), [np.zeros(0, "i8")] * len(queries)
    for radius in range(SEGMENT_BITS + 1):
        masks = flips(radius)
        still = []
        for part in np.array_split(open_, max(1, -(-len(open_) * len(masks) // lookups))):
            met = [[seen[q]] for q in part]
            for s in range(m):
                values = (queries[part, s][:, None] ^ masks).astype("i8")
                first, n = starts[s][values], starts[s][values + 1] - starts[s][values]
                flat, total = n.ravel(), n.sum(axis=1)
                at = np.repeat(first.ravel() - np.cumsum(flat) + flat, flat) + np.arange(flat.sum())
                for i, rows in enumerate(np.split(orders[s][at], np.cumsum(total)[:-1])):
                    met[i].append(rows)
            for i, q in enumerate(part):
                rows = np.unique(np.concatenate(met[i]))
                distance = np.bitwise_count(codes[rows] ^ queries[q]).sum(axis=1, dtype="i8")
                kth = np.partition(distance, k - 1)[k - 1] if len(rows) >= k else np.inf
                near = distance <= kth
                seen[q] = rows[near]
                if kth < m * (radius + 1) or len(rows) == len(codes):
                    yield q, rows[near], distance[near]
                else:
                    still.append(q)
        open_ = np.array(still, dtype="i8")
        if not len(open_):
            return


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                    block_codes: int = 1 << 20, block_queries: int = 1 << 10) -> DataFrame:
    """The ``k`` nearest others of every vector for which ``is_query`` holds: query_id, rank, neighbour_id, distance.

    Distance is the number of differing signs (zero and NaN count as negative); ties go to the
    smaller id. Queries and codes meet in blocks, whose sizes bound a task's memory. Equal
    vectors are searched once and all of them are found. Vectors have neighbours of their own
    dimension only. Rows with a null id, or a null or empty vector, have no code and are left
    out; of repeated ids one is a neighbour. Other columns are ignored, no rows give no rows.
    """
    known = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query"))
    id_type = known.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimension, rows in batch.groupby(batch["vector"].map(len)):
                bits = np.packbits(np.stack(rows.pop("vector").to_numpy()).astype("f8") > 0, axis=1)
                bits = np.pad(bits, ((0, 0), (0, bits.shape[1] % 2)))
                yield rows.assign(dimension=dimension, code=[row.tobytes() for row in bits])

    coded = stored(known.mapInPandas(encode, f"id {id_type}, is_query boolean, dimension int, code binary"), "codes")
    # A query needs k others, so k + 1 ids of a code are enough, however many vectors share it.
    place = F.row_number().over(Window.partitionBy("dimension", "code").orderBy("id"))
    ids = stored(coded.select("dimension", "code", "id").distinct().withColumn("place", place).where(F.col("place") <= k + 1), "code-ids")
    codes, queries = ids.where("place = 1").select("dimension", "code"), coded.where("is_query").select("dimension", "code").distinct()
    n_blocks, n_parts = -(-codes.count() // block_codes) or 1, -(-queries.count() // block_queries) or 1

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("code"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    def search(wanted: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(block):
            q, c = (np.frombuffer(b"".join(f["code"]), "u2").reshape(len(f), -1) for f in (wanted, block))
            for i, rows, distance in nearest_codes(q, c, k + 1):
                found.append(pd.DataFrame({"query": [wanted["code"].iat[i]] * len(rows), "code": block["code"].to_numpy()[rows], "distance": distance}))
        found = pd.concat(found) if found else pd.DataFrame({"query": [], "code": [], "distance": []}).astype({"distance": "i8"})
        return found.assign(dimension=(wanted if len(wanted) else block)["dimension"].iat[0])

    pairs = (dealt(queries, "part", n_parts, "block", n_blocks).groupBy("dimension", "part", "block")
             .cogroup(dealt(codes, "block", n_blocks, "part", n_parts).groupBy("dimension", "part", "block"))
             .applyInPandas(search, "query binary, code binary, distance long, dimension int"))
    nearest = Window.partitionBy("dimension", "query").orderBy("distance", "id")
    lists = (pairs.join(ids, ["dimension", "code"]).withColumn("at", F.row_number().over(nearest)).where(F.col("at") <= k + 1)
             .groupBy("dimension", "query").agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("near")))
    asked = coded.where("is_query").select(F.col("id").alias("query_id"), "dimension", F.col("code").alias("query")).distinct()
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    return asked.join(lists, ["dimension", "query"]).select("query_id", F.posexplode(others).alias("rank", "n")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("n.id").alias("neighbour_id"), F.col("n.distance").alias("distance"))
