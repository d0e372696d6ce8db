"""Documents that share most of their word n-grams, found by a MinHash LSH forest.

Texts with the same set of n-grams are one node, so copies cost nothing beyond the first.
Each tree of the forest sorts the nodes by a sequence of MinHash values; nodes with a common
prefix are candidates. Prefixes start long, which finds the closest texts, and are shortened
to the depth that reaches the target recall at the similarity asked for. All candidates are
verified on their full n-gram sets.

A group of thousands of near copies must not become millions of pairs. So each node is first
compared with one leader per prefix, and the verified links are joined into components. Then
the nodes of every prefix that still has several components are compared in blocks, by products
of matrices, and each block tells only which components belong together. How many texts each
text is similar to is counted at the end, inside the components, in the same kind of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.components import connected_components
from fareway.llm.storage import discard, stored
from fareway.operators.keys import broadcast_if_small

TREES = 24
MAX_DEPTH = 8
BLANK_RUN = r"[\x20\x09-\x0D]+"
# MinHash values of a text that its prefixes are made of.
HASHES = TREES * MAX_DEPTH
# A text's n-grams are hashed in blocks of this many, which bounds the memory for long texts.
BLOCK = 8192
# Texts, and n-grams of theirs, that travel together to be compared with another block.
BLOCK_TEXTS = 2048
BLOCK_NGRAMS = 1 << 21
# Texts of a block that are compared with others in one product of matrices.
TILE = 512


def prefix_depth(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix on which pairs of this similarity still meet in some tree at ``recall``."""
    depths = [d for d in range(1, MAX_DEPTH + 1) if 1 - (1 - similarity**d) ** trees >= recall]
    return max(depths, default=1)


def ngram_sets(docs: DataFrame, n: int, depth: int, id_col: str, text_col: str) -> DataFrame:
    """One row per document: doc_id, node, ngrams (hashes of its set) and prefixes.

    Prefixes are hashes that name the tree too: TREES short ones of ``depth`` values, then as
    many long ones, which go on with the values of the next tree. Shorter texts are one n-gram of all their words; texts without words have none.
    """
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**63, HASHES, dtype="u8") * np.uint64(2) + np.uint64(1)
    places = rng.integers(0, 2**63, max(n, depth), dtype="u8") * np.uint64(2) + np.uint64(1)

    trees = np.arange(TREES, dtype="u8")

    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            words = lists.flatten().to_numpy(zero_copy_only=False).view("u8")
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            count = max(0, len(words) - n + 1)
            windows = np.zeros(count, "u8")
            for k in range(n):
                windows += words[k:k + count] * places[k]
            windows = mixed(windows)
            nodes, sets, prefixes = [], [], []
            for start, end in zip(ends[:-1], ends[1:]):
                if end - start >= n:
                    grams = np.unique(windows[start:end - n + 1])
                else:
                    grams = mixed((words[start:end] * places[:end - start]).sum(keepdims=True, dtype="u8"))[:end - start]
                nodes.append(int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True))
                sets.append((grams >> np.uint64(32)).astype("u4").view("i4"))
                if len(grams):
                    least = np.min([(grams[i:i + BLOCK, None] * factors).min(axis=0)
                                    for i in range(0, len(grams), BLOCK)], axis=0)
                    short = mixed((least[:TREES * depth].reshape(TREES, depth) * places[:depth]).sum(axis=1, dtype="u8") + trees)
                    prefixes.append(np.concatenate([short, mixed(short + np.roll(short, -1) * places[0])]).view("i8"))
                else:
                    prefixes.append(np.zeros(0, "i8"))

            def lists_of(arrays: list[np.ndarray]) -> pa.ListArray:
                offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype("i4")
                return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))

            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(nodes, pa.int64()), lists_of(sets), lists_of(prefixes)],
                    ["doc_id", "node", "ngrams", "prefixes"])

    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), BLANK_RUN), lambda w: w != "")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(hashed, f"doc_id {id_type}, node long, ngrams array<int>, prefixes array<long>")


def sets_of(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The n-gram set of each of these nodes, once.

    The nodes are stored and counted first: while they are few, only their sets are moved.
    """
    wanted = stored(nodes.select("node").distinct(), "wanted")
    return (sets.join(broadcast_if_small(wanted, wanted.count()), "node", "left_semi")
            .groupBy("node").agg(F.first("ngrams").alias("ngrams")))


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs of nodes (a, b) whose n-gram sets have at least this Jaccard similarity."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node")))
    known = stored(sets_of(nodes, sets), "ngram-sets")
    shared = F.size(F.array_intersect("x", "y"))
    found = stored(pairs.join(known.select(F.col("node").alias("a"), F.col("ngrams").alias("x")), "a")
            .join(known.select(F.col("node").alias("b"), F.col("ngrams").alias("y")), "b")
            .where(shared >= similarity * (F.size("x") + F.size("y") - shared)).select("a", "b"), "links")
    discard(known)
    return found


def similar_texts(x: pa.StructArray, y: pa.StructArray, similarity: float) -> np.ndarray:
    """Which texts of two blocks have n-gram sets of at least this Jaccard similarity."""
    sizes, rows, grams = [], [], []
    for block in (x, y):
        sets = block.flatten()[-1]
        sizes.append(sets.value_lengths().to_numpy(zero_copy_only=False).astype("i8"))
        rows.append(np.repeat(np.arange(len(sets)), sizes[-1]))
        grams.append(sets.flatten().to_numpy(zero_copy_only=False))
    common = np.intersect1d(*grams)
    shared = np.zeros((len(x), len(y)))
    places = [np.searchsorted(common, g) for g in grams]
    known = [np.append(common, 0)[at] == g for at, g in zip(places, grams)]
    known = [k & (at < len(common)) for k, at in zip(known, places)]
    for start in range(0, len(common), BLOCK):
        sides = []
        for block, row, at, is_known in zip((x, y), rows, places, known):
            here = is_known & (at >= start) & (at < start + BLOCK)
            side = np.zeros((len(block), min(BLOCK, len(common) - start)), "f4")
            side[row[here], at[here] - start] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    return shared >= similarity * (sizes[0][:, None] + sizes[1] - shared)


def met_in_blocks(texts: DataFrame) -> DataFrame:
    """Rows with one or two blocks of texts, so that every two texts of a group meet in one row.

    ``texts`` has the columns group, node, component and ngrams. A block holds up to about
    BLOCK_TEXTS texts, and most groups are one block.
    """
    # Few groups need more than one block, so this table stays small.
    large = stored(texts.groupBy("group").agg(F.least(F.count("*"), F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum(F.size("ngrams")) / BLOCK_NGRAMS))).alias("n_blocks")).where("n_blocks > 1"), "large")
    blocks = (texts.join(large, "group", "left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
              .groupBy("group", "n_blocks", F.pmod(F.xxhash64("node"), "n_blocks").alias("block"))
              .agg(F.collect_list(F.struct("node", "component", "ngrams")).alias("texts")))
    return (blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
            .groupBy("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .agg(F.collect_list("texts").alias("blocks"))
            # A block may have no texts.
            .where((F.col("low") == F.col("high")) | (F.size("blocks") == 2)).select("blocks"))


def similar_in_blocks(row: pa.ListScalar, similarity: float) -> Iterator[tuple[pa.StructArray, pa.StructArray, np.ndarray]]:
    """Pairs of tiles of a row of ``met_in_blocks`` and which of their texts are similar; each two texts meet once.

    A text meets itself where both tiles are the same array.
    """
    x, y = ([block.values.slice(i, TILE) for i in range(0, len(block), TILE)] for block in (row.values[0], row.values[-1]))
    for i, a in enumerate(x):
        for b in (x[i:] if len(row.values) == 1 else y):
            yield a, b, similar_texts(a, b, similarity)


def link_components(parts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between components that have similar texts in a common group.

    Each row of blocks gives at most one link less than it has components, however many of
    their texts are similar.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for row in batch.column("blocks"):
                leader: dict[int, int] = {}

                def root(c: int) -> int:
                    while c in leader:
                        c = leader[c]
                    return c

                for x, y, similar in similar_in_blocks(row, similarity):
                    i, j = np.nonzero(similar)
                    pairs = np.stack([x.flatten()[1].to_numpy()[i], y.flatten()[1].to_numpy()[j]], axis=1)
                    for a, b in np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0).tolist():
                        a, b = root(a), root(b)
                        if a != b:
                            leader[a] = b
                            links.append((a, b))
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return stored(met_in_blocks(parts).mapInArrow(linked, "a long, b long"), "links")


def count_links(sets: DataFrame, joined: DataFrame, similarity: float) -> DataFrame:
    """One row per node of a component: node and n_links, the other nodes similar to it.

    ``joined`` has the component of each linked node. Every two texts of a component are
    compared, but only blocks of texts and their counts become rows.
    """
    known = stored(sets_of(joined, sets).join(joined, "node").withColumn("group", F.col("component")), "ngram-sets")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, counts = [], []
            for row in batch.column("blocks"):
                for x, y, similar in similar_in_blocks(row, similarity):
                    nodes.append(x.flatten()[0].to_numpy())
                    if x is y:
                        counts.append(similar.sum(axis=1) - 1)
                    else:
                        nodes.append(y.flatten()[0].to_numpy())
                        counts += [similar.sum(axis=1), similar.sum(axis=0)]
            if nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(counts))], ["node", "n"])

    found = stored(met_in_blocks(known).mapInArrow(counted, "node long, n long").groupBy("node").agg(F.sum("n").alias("n_links")), "link-counts")
    discard(known)
    return found


def near_duplicates(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id, n_links, n_copies and is_first.

    Documents are linked if the Jaccard similarity of their word n-gram sets reaches
    ``similarity``; a class is what links connect, and its id is its smallest doc_id.
    n_links counts the different texts of the class that the document's text is linked to;
    n_copies the documents with equal n-grams, itself included. is_first marks the document to keep, whose doc_id is class_id. Texts without
    words (null, empty) are copies of each other. Repeated rows are copies; other columns are
    ignored; no rows give no rows.
    """
    depth = prefix_depth(similarity, recall)
    sets = stored(ngram_sets(docs, n, depth, id_col, text_col), "ngrams")
    members = stored(sets.select("doc_id", "node"), "members")

    # Each prefix picks its leader by an order of its own, so a text meets several leaders.
    tries = sets.select("node", F.posexplode("prefixes").alias("at", "prefix"))
    order = F.col("node").bitwiseXOR(F.col("prefix"))
    leaders = tries.groupBy("prefix").agg(F.min(order).alias("low"), F.max(order).alias("high")).where("low != high").select(
        "prefix", F.col("low").bitwiseXOR(F.col("prefix")).alias("leader"))
    # Most prefixes belong to one text only; the steps that follow need just the shared ones.
    tries = stored(tries.join(leaders, "prefix"), "tries")
    led = stored(tries.where("node != leader").select(
        F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct(), "candidates")
    links = verified(led, sets, similarity)

    # What is left: prefixes whose nodes belong to several components.
    joined = connected_components(links)
    parts = tries.where(F.col("at") < TREES).select("node", "prefix").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = parts.groupBy("prefix").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    parts = stored(parts.join(several.select("prefix"), "prefix").distinct(), "parts")
    known = stored(parts.join(sets_of(parts, sets), "node").withColumnRenamed("prefix", "group"), "ngram-sets")
    more = link_components(known, similarity)
    discard(known)

    # The components found so far stand for their links, so only the new links are worked in.
    joined = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    degrees = count_links(sets, joined, similarity)
    discard(sets)

    texts = (members.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
             .join(degrees, "node", "left").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    texts = stored(texts, "texts")
    classes = texts.groupBy("component").agg(F.min("first").alias("class_id"))
    found = texts.join(classes, "component").select(
        "node", "class_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "n_copies")
    return members.join(found, "node").select(
        "doc_id", "class_id", "n_links", "n_copies", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("is_first"))
