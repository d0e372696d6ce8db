"""Removal of passages that repeat across documents, by super-k-mer partitioning.

A window is a number of consecutive words of one document. Each window has a minimiser, the
rarest group of a few words in it, and consecutive windows that share it travel together, as
one packed string, to the bucket of that minimiser. Equal windows have equal minimisers, so
they meet in one bucket, where sorting finds them. The string of n windows holds n + 12 words
instead of 13 n.

Rarity comes from counts over all texts in a table of fixed size. It keeps common words,
lines and phrases from drawing many windows into one bucket. A passage that very many
documents hold whole is met many times by each task that reads them; only the document with
the smallest id then asks the bucket, as the others already know of a smaller one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.integer_vectors import total_over_tasks
from fareway.llm.storage import stored

# Words of a minimiser.
GROUP = 3
# Groups of words are counted by the upper bits of their hash.
COUNT_BITS = 16
# Windows of a bucket on average, which bounds the memory of the task that sorts them.
BUCKET_WINDOWS = 1 << 17
# Words of a section; longer documents are worked through in several.
SECTION = 1 << 16
# Bytes of text that are hashed at a time, and of packed strings that are sent at a time.
CHUNK = 1 << 20
FLUSH = 1 << 26
# A word of its own between two sections. Words hold no blanks, so no text has it.
BREAK = b" \n "

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of sections that are joined by BREAK: where each one lies, and hashes of groups of them."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, "u1")
        self.starts = np.concatenate([[0], np.flatnonzero(data == 32) + 1])
        self.ends = np.append(self.starts[1:] - 1, len(data))
        is_break = np.append(data, 0)[self.starts] == 10
        self.section = np.cumsum(is_break)
        firsts = np.concatenate([[0], np.flatnonzero(is_break) + 1])
        self.index = np.arange(len(self.starts)) - firsts[self.section]
        powers = np.full(len(data) + 1, FACTOR, "u8")
        powers[0] = 1
        sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((data.astype("u8") + np.uint64(1)) * np.cumprod(powers)[:-1])])
        powers[1:] = INVERSE
        self._sums, self._shifts = sums, np.cumprod(powers)

    def hashes(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each place on; equal words have equal ones anywhere."""
        first, last = self.starts[:len(self.starts) - size + 1], self.ends[size - 1:]
        return mixed((self._sums[last] - self._sums[first]) * self._shifts[first])

    def windows(self, size: int) -> np.ndarray:
        """The places where ``size`` words of one section begin."""
        n = max(0, len(self.starts) - size + 1)
        whole = self.section[:n] == self.section[size - 1:size - 1 + n]
        return np.flatnonzero(whole & (self.index[:n] >= 0))


def sections(doc_id: int, text: bytes, size: int) -> Iterator[tuple[int, int, bytes]]:
    """Document, first word and words of each section; every window lies whole in one of them."""
    words = text.split()
    for first in range(0, len(words) - size + 1, SECTION):
        yield doc_id, first, b" ".join(words[first:first + SECTION + size - 1])


def chunks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """The batch's sections in order of their documents: documents, first words and joined text."""
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    texts = batch.column("text")
    held, length = [], 0
    for at in np.argsort(ids, kind="stable"):
        for section in sections(ids[at], texts[int(at)].as_buffer().to_pybytes(), size):
            held.append(section)
            length += len(section[2])
            if length >= CHUNK:
                yield np.array([s[0] for s in held]), np.array([s[1] for s in held]), BREAK.join(s[2] for s in held)
                held, length = [], 0
    if held:
        yield np.array([s[0] for s in held]), np.array([s[1] for s in held]), BREAK.join(s[2] for s in held)


def count_groups(texts: DataFrame, size: int) -> np.ndarray:
    """How often groups of words occur in windows of all texts, by the upper bits of their hash."""

    def counted(batch: pa.RecordBatch) -> np.ndarray:
        slots = [Words(text).hashes(GROUP) >> np.uint64(64 - COUNT_BITS) for _, _, text in chunks(batch, size)]
        return sum(np.bincount(s.astype("i8"), minlength=1 << COUNT_BITS) for s in slots)

    return total_over_tasks(texts, counted, (1 << COUNT_BITS,))


def by_bucket(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row per bucket, and per kind of string, from arrays with an element per string."""
    bucket, asks, doc, first, n, parts = map(np.concatenate, zip(*held))
    order = np.lexsort((asks, bucket))
    bucket, asks, doc, first, n, parts = (x[order] for x in (bucket, asks, doc, first, n, parts))
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(bucket) != 0) | (asks[1:] != asks[:-1])]))
    ends = np.append(opens, len(bucket)).astype("i4")
    compress = zstandard.ZstdCompressor(level=3).compress
    words = [compress(BREAK.join(parts[a:b])) if asks[a] else None for a, b in zip(ends[:-1], ends[1:])]
    lists = [pa.ListArray.from_arrays(ends, pa.array(x, kind)) for x, kind in (
        (doc, pa.int64()), (first.astype("i4"), pa.int32()), (n.astype("i4"), pa.int32()))]
    return pa.RecordBatch.from_arrays([pa.array(bucket[opens].astype("i4")), pa.array(words, pa.binary()), *lists],
                                      ["bucket", "words", "docs", "firsts", "counts"])


def packed_windows(texts: DataFrame, counts: np.ndarray, size: int, n_buckets: int) -> DataFrame:
    """Rows for the buckets: bucket, words, and per string its document, first word and number of windows.

    ``words`` holds the compressed strings, or null where all windows are known to start in a
    smaller document too.
    """
    order = np.empty(len(counts), "u8")
    order[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype="u8")
    n_groups = size - GROUP + 1

    def strings(text: bytes) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """The text's words, and per packed string its first window, last window and bucket."""
        words = Words(text)
        hashes = words.hashes(GROUP)
        low = np.uint64(64 - COUNT_BITS)
        rank = (order[(hashes >> low).astype("i8")] << low) | (hashes & np.uint64((1 << int(low)) - 1))
        windows = words.windows(size)
        place = windows + np.lib.stride_tricks.sliding_window_view(rank, n_groups)[windows].argmin(axis=1)
        opens = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(windows) != 1)]))
        closes = np.append(opens[1:], len(windows)) - 1
        return words, windows[opens], windows[closes], (mixed(hashes[place[opens]]) % np.uint64(n_buckets)).astype("i4")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner: dict[bytes, int] = {}
            held, length = [], 0
            for docs, firsts, text in chunks(batch, size):
                words, first, last, buckets = strings(text)
                section = words.section[first]
                doc = docs[section]
                parts = [text[b:e] for b, e in zip(words.starts[first].tolist(), words.ends[last + size - 1].tolist())]
                # Documents come in ascending order, so whoever was first has the smallest id.
                asks = np.array([owner.setdefault(part, d) == d for part, d in zip(parts, doc.tolist())])
                held.append((np.where(asks, buckets, doc % n_buckets), asks, doc, firsts[section] + words.index[first],
                             last - first + 1, np.array(parts, dtype=object)))
                length += sum(map(len, parts))
                if length >= FLUSH:
                    yield by_bucket(held)
                    owner, held, length = {}, [], 0
            if held:
                yield by_bucket(held)

    return texts.mapInArrow(packed, "bucket int, words binary, docs array<long>, firsts array<int>, counts array<int>")


def repeats_in_bucket(rows: pa.Table, size: int) -> pa.Table:
    """Runs of words that windows cover which also start in a smaller document: doc_id, first, end."""
    blobs, hashes, docs, places, starts, ends, runs, length = [], [], [], [], [], [], [], 0
    for batch in rows.to_batches():
        for blob, doc, first, n in zip(batch.column("words"), *(batch.column(c) for c in ("docs", "firsts", "counts"))):
            doc, first, n = (x.values.to_numpy() for x in (doc, first, n))
            if not blob.is_valid:
                runs.append((doc, first.astype("i8"), first + n.astype("i8") + size - 1))
                continue
            text = zstandard.ZstdDecompressor().decompress(blob.as_py())
            words = Words(text)
            windows = words.windows(size)
            section = words.section[windows]
            hashes.append(words.hashes(size)[windows])
            docs.append(doc[section])
            places.append(first[section] + words.index[windows])
            starts.append(words.starts[windows] + length)
            ends.append(words.ends[windows + size - 1] + length)
            blobs.append(text)
            length += len(text)
    if blobs:
        text = b"".join(blobs)
        hashes, docs, places, starts, ends = map(np.concatenate, (hashes, docs, places, starts, ends))
        order = np.lexsort((docs, hashes))
        same = hashes[order][1:] == hashes[order][:-1]
        # Windows with a hash of their own are unique. Of the others, equal words decide.
        met = order[np.append(same, False) | np.append(False, same)]
        smallest: dict[bytes, int] = {}
        repeated = np.array([smallest.setdefault(text[s:e], d) < d for s, e, d in zip(
            starts[met].tolist(), ends[met].tolist(), docs[met].tolist())], dtype=bool)
        met = met[repeated]
        doc, place = docs[met], places[met]
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        if len(doc):
            opens = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(place) > 1)]))
            closes = np.append(opens[1:], len(doc)) - 1
            runs.append((doc[opens], place[opens].astype("i8"), place[closes].astype("i8") + size))
    columns = map(np.concatenate, zip(*runs)) if runs else [np.zeros(0, "i8")] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["doc_id", "first", "end"])


def remove_repeated_passages(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept, its words that are left.

    A word goes if a window of ``size`` words covers it that also starts in a document with a
    smaller id. Words are what blanks (space, tab, line ends) separate, and ``kept`` joins them by
    one space. All windows are judged on the texts as given, so every passage stays in the
    document with the smallest id, however often that one repeats it. Ids are integers. A
    document with a null id keeps all its words and is no reason to remove others; null and
    empty texts have no words; repeated rows are treated alike; other columns are ignored; no
    rows give no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    known = docs.where("doc_id is not null")
    counts = count_groups(known, size)
    n_buckets = int(counts.sum()) // BUCKET_WINDOWS + 1
    rows = packed_windows(known, counts, size, n_buckets)
    runs = stored(rows.groupBy("bucket").applyInArrow(
        lambda group: repeats_in_bucket(group, size), "doc_id long, first long, end long"), "repeats")
    covered = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("runs"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text"), batch.column("runs")):
                words = text.as_buffer().to_pybytes().split()
                left, n_words = words, len(words)
                if found.is_valid:
                    first, end = (np.minimum(c.to_numpy(), n_words) for c in found.values.flatten())
                    # Above 0 wherever more runs have begun than ended.
                    open_runs = np.cumsum(np.bincount(first, minlength=n_words + 1) - np.bincount(end, minlength=n_words + 1))
                    left = [words[i] for i in np.flatnonzero(open_runs[:n_words] == 0)]
                out.append((n_words, n_words - len(left), b" ".join(left).decode()))
            if out:
                n_words, n_removed, texts = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts)],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(covered, "doc_id", "left").mapInArrow(kept, "doc_id long, n_words long, n_removed long, kept string")
