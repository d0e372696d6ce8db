"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Documents are tokenized where they lie and range-sorted by length. The rounds then go
through the lengths from long to short. In each round all documents of one length look for
their successor, the smallest gap that holds them; documents that want the same gap are
resolved by rank, gaps are updated, and the next round begins. As documents of one length
are interchangeable, a round needs only their number, so its state is bounded by the
capacity, whatever the size of the corpus. The cluster ranks the documents and puts each
one into the place that its rank has won.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.llm.storage import discard, stored
from fareway.llm.tokens import load_encoding

END_OF_DOCUMENT = 0
# Spark's row positions hold the task in the upper bits and the row's place in the lower 33.
POSITION_BITS = 33


def token_pieces(docs: DataFrame, rank_file: str, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document: its id column, piece, start, length, ids_crc32.

    A document is its token ids followed by END_OF_DOCUMENT; null text counts as empty. A
    document longer than ``capacity`` is cut so that every piece but the first is full.
    ``keep_ids`` adds the piece's ids as an array.
    """
    fields = [T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
              T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids_crc32", T.LongType())]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encoding.encode(text, allowed_special="all"), END_OF_DOCUMENT], dtype="<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))
                                + ((part.astype("i4"),) if keep_ids else ()))
            yield pd.DataFrame(rows, columns=[f.name for f in fields])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, T.StructType(fields))


def best_fit_rounds(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for documents known by length only, as best fit from long to short gives them.

    ``counts`` has the number of documents per length. Each row of the result places a run
    of documents that are neighbours in descending order of length: rank of the first one,
    length, documents per sequence, first sequence, offset in each sequence.
    """
    rooms: list[int] = []  # the distinct sizes of gaps, ascending
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, number)
    places, rank, opened = [], 0, 0

    def leave_gap(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in gaps:
                bisect.insort(rooms, room)
                gaps[room] = []
            gaps[room].append((first, number))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            successor = bisect.bisect_left(rooms, length)
            if successor < len(rooms):
                room = rooms[successor]
                first, number = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[successor]
            else:
                room, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = room // length
            filled = min(number, left // each)
            last = min(left - filled * each, each) if filled < number else 0
            for sequences, documents in ((filled, each), (1 if last else 0, last)):
                if sequences:
                    places.append((rank, length, documents, first, capacity - room))
                    leave_gap(room - documents * length, first, sequences)
                    rank, left = rank + sequences * documents, left - sequences * documents
                    first, number = first + sequences, number - sequences
            leave_gap(room, first, number)
    return np.array(places, dtype="i8").reshape(-1, 5)


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    Returns the rows of ``token_pieces`` with sequence_id and offset. The pieces of a
    sequence lie end to end from offset 0. Null and empty texts are documents of one token,
    repeated rows are packed each time, other columns are ignored, and an empty table gives
    an empty result.
    """
    # Stored first, as a range sort reads its input twice.
    pieces = stored(token_pieces(docs, rank_file, capacity, id_col, text_col, keep_ids), "pieces")
    tie = F.xxhash64("doc_id", "piece")
    ranked = stored(
        pieces.repartitionByRange(F.col("length").desc(), tie, "doc_id", "piece")
        .sortWithinPartitions(F.col("length").desc(), tie, "doc_id", "piece")
        .withColumn("position", F.monotonically_increasing_id()), "packing")
    discard(pieces)
    # At most one row per length and task border, as the table is sorted by length.
    runs = (ranked.groupBy(F.shiftright("position", POSITION_BITS).alias("task"), "length").count()
            .orderBy("task").collect())
    counts: dict[int, int] = {}
    first_rank: dict[int, int] = {}
    total = 0
    for task, length, n in runs:
        first_rank.setdefault(task, total)
        counts[length] = counts.get(length, 0) + n
        total += n
    tasks = np.array(list(first_rank), dtype="i8")
    bases = np.array(list(first_rank.values()), dtype="i8")
    places = best_fit_rounds(counts, capacity)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            position = batch.pop("position").to_numpy()
            rank = bases[np.searchsorted(tasks, position >> POSITION_BITS)] + (position & ((1 << POSITION_BITS) - 1))
            first, length, each, sequence, offset = places[np.searchsorted(places[:, 0], rank, "right") - 1].T
            batch["sequence_id"] = sequence + (rank - first) // each
            batch["offset"] = offset + (rank - first) % each * length
            yield batch

    placed = T.StructType([f for f in ranked.schema if f.name != "position"]
                          + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInPandas(place, placed)
