"""Operators on documents against brute-force versions and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareway.llm.license_scan import scan_licenses, scan_text
from fareway.llm.mixing import mix_documents, rake, text_topic
from fareway.llm.near_duplicates import near_duplicates, prefix_depth
from fareway.llm.packing import best_fit_rounds, pack_documents
from fareway.llm.quality_classifier import score_documents, train_quality_model
from fareway.llm.quality_rules import _posterior, estimate_rates, judge_documents
from fareway.llm.storage import stored

SCHEMA = "doc_id long, text string, source string, lang string, verdict string, node int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) + "." * (i % 9 == 8) for i in range(n))


def best_fit_gaps(lengths, capacity: int) -> list[int]:
    """What is left in each sequence after best fit, one document at a time from long to short."""
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return gaps


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies, near copies, junk, odd and very long texts, with clashing extra columns."""
    long = prose(1, 400)
    texts = [None, "", "one", "one", long, long, long.replace(long.split()[9], "changed", 1), prose(2, 30_000),
             "Spam! " * 60, " ".join(w + "***" for w in prose(3, 80).split()), "a b\tc\n\n a b\tc\n é 😀 <|endoftext|>",
             prose(4, 60) + "\nLicensed under the Apache License, Version 2.0.", *[prose(10 + i, 40 + i) for i in range(20)]]
    rows = [(i, t, "big" if i % 3 else None, "en", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4]], SCHEMA)


def test_packing_is_gapless_tight_and_exact(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    packed = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", capacity=256).toPandas()
    for row in docs.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = packed[packed.doc_id == row.doc_id].drop_duplicates("piece").sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == 256).all()
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces.itertuples())
    ordered = packed.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length
    assert (filled.cumsum() - ordered.length == ordered.offset).all() and filled.sum().max() <= 256
    assert filled.ngroups == len(best_fit_gaps(packed.length, 256))
    assert pack_documents(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_rounds_equal_best_fit_one_by_one(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 50) for _ in range(300)]
    places = best_fit_rounds({n: lengths.count(n) for n in lengths}, 50)
    ends = np.append(places[1:, 0], len(lengths))
    used = {first + i // each for (rank, _, each, first, _), end in zip(places, ends) for i in range(end - rank)}
    assert len(used) == len(best_fit_gaps(lengths, 50))


def test_quality_measures_and_verdicts(docs):
    for row in judge_documents(docs.withColumnRenamed("verdict", "other")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows: dict[tuple, list[int]] = {}
        for i in range(len(words) - 4):
            windows.setdefault(tuple(words[i:i + 5]), []).append(i)
        repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
        lines = [x for x in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        v = row.verdict
        assert (v.n_words, v.word_chars, v.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (v.n_symbols, v.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", row.text or "")), len(lines) - len(set(lines)))
        assert v.kept == (row.doc_id >= 4 and row.doc_id not in (8, 9, 10)), row.doc_id
    assert judge_documents(docs.limit(0)).count() == 0


def test_a_lone_vote_of_an_inaccurate_rule_rejects_nothing(spark):
    # Rule a flags half of all texts, which no other rule does; b and c agree on a few.
    rows = [(-1 if i % 2 else 1, 1, 1) for i in range(960)] + [(1, -1, -1)] * 40
    names = ["a", "b", "c"]
    votes = spark.createDataFrame(rows, "a int, b int, c int")
    rates = estimate_rates(votes, names, good_share=0.9)
    quality = _posterior([F.col(n) for n in names], 0.9, rates)
    found = {(r.a, r.b): r.quality for r in votes.distinct().withColumn("quality", quality).collect()}
    assert found[-1, 1] > 0.5 and found[1, 1] > 0.9 and found[1, -1] < 0.1


def test_near_duplicates_equal_all_pairs(docs):
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    sets = {}
    for row in docs.dropDuplicates(["doc_id"]).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    for a, x in sets.items():
        for b, y in sets.items():
            assert (len(x & y) >= 0.8 * len(x | y)) == (found[a].class_id == found[b].class_id), (a, b)
    assert found[6].class_id == 4 and found[6].n_links == 1 and found[4].n_copies == 3
    assert near_duplicates(docs.limit(0)).count() == 0
    assert 1 - (1 - 0.8 ** prefix_depth(0.8, 0.999)) ** 24 >= 0.999


def test_every_link_of_a_large_family_counts(spark, monkeypatch):
    monkeypatch.setattr("fareway.llm.near_duplicates.BLOCK_TEXTS", 40)
    monkeypatch.setattr("fareway.llm.near_duplicates.TILE", 16)
    words = prose(5, 400).split()
    texts = [" ".join([*words[:3 * i], f"changed{i}", *words[3 * i + 1:]]) for i in range(100)]
    texts += [" ".join(words[:300 + 5 * i]) for i in range(20)]
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in map(str.split, texts)]
    expected = {a: sum(len(x & y) >= 0.8 * len(x | y) for y in sets) - 1 for a, x in enumerate(sets)}
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.n_links for r in found.collect()} == expected


def test_a_family_just_below_the_similarity_makes_few_rows(spark, monkeypatch):
    rows_of: dict[str, int] = {}

    def counted(df, label):
        table = stored(df, label)
        rows_of[label] = max(rows_of.get(label, 0), table.count())
        return table

    monkeypatch.setattr("fareway.llm.near_duplicates.stored", counted)
    words = prose(6, 400).split()
    texts = []
    for i in range(400):  # any two share 0.77 to 0.79 of their n-grams
        changed = {(i * 7 + 67 * k) % 396: f"new{i}x{k}" for k in range(5)}
        texts.append(" ".join(changed.get(at, w) for at, w in enumerate(words)))
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in map(str.split, texts)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    similar = {(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if a < b and len(x & y) >= 0.8 * len(x | y)}
    assert {r.doc_id: r.n_links for r in found} == {a: sum(a in pair for pair in similar) for a in range(400)}
    # A row per text and tree at most, not per pair of texts.
    assert max(rows_of.values()) <= 400 * 48


def test_pairs_right_at_the_similarity_are_found(spark):
    texts, pairs = [], 0
    for i in range(300):  # pairs that share 0.80 to 0.85 of their n-grams
        words = prose(1000 + i, 120).split()
        changed = [*words[:50], "another", *words[51:70 + i % 2 * 40], *(["one"] if i % 2 else []), *words[71 + i % 2 * 40:]]
        x, y = ({tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in (words, changed))
        pairs += 0.8 <= len(x & y) / len(x | y) < 0.9
        texts += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert pairs == 300 and found.where("n_links = 1").count() >= 0.99 * 600


def test_mixture_reaches_its_targets(spark):
    rows = [(i, "text " * 20, "big" if i % 10 else "small", "en" if i % 2 else None, "x", 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_documents(docs, text_topic(F.col("text")), F.lit(10), {"source": {"big": 3, "small": 1}}, token_share=0.2)
    assert mixed.columns == [*docs.columns, "mix"] and mixed.count() == 4000
    drawn = {r.source: r["count"] for r in mixed.where("mix.drawn").groupBy("source").count().collect()}
    assert abs(sum(drawn.values()) - 800) < 100 and 2 < drawn["big"] / drawn["small"] < 4.5
    assert mix_documents(docs.limit(0), text_topic(F.col("text")), F.lit(10)).count() == 0


def test_classifier_ranks_held_out_texts(spark):
    good = [(i, prose(i, 80), 1) for i in range(0, 600, 2)]
    bad = [(i, " ".join(w + "###" for w in prose(i, 80).split()), 0) for i in range(1, 300, 2)]
    table = spark.createDataFrame([*good, *bad, (9000, None, None), (9001, "", None)], "doc_id long, text string, quality int")
    for labels in (table, table.where("quality = 1")):  # bad texts need no labels
        model = train_quality_model(table, labels.select("doc_id", "quality"))
        scored = score_documents(table, model).collect()
        held_out = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.quality is not None]
        assert min(r.score for r in held_out if r.quality) > max(r.score for r in held_out if not r.quality)
        assert all(r.predicted == r.quality for r in held_out)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in scored)
    assert train_quality_model(table, table.where("quality = 0").select("doc_id", "quality")) is None
    assert score_documents(table.limit(0), None).count() == 0


def test_license_places_labels_and_suppression(docs):
    assert scan_text("x The MIT-License; mit\nlicense")[:5] == (6, 2, 2, 4, "mit")
    assert scan_text("Licensed under the Apache License, Version 2.0.")[4:] == ("apache", "apache,apache-2.0", 0.95)
    assert scan_text("SPDX-License-Identifier: BSD-3-Clause")[5] == "bsd-3-clause"
    for text, labels in {
            "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0", "see CC-BY 4.0": "cc-by,cc-by-4.0", "CC BY-NC-SA": "cc-by,cc-by-nc-sa-4.0",
            "CC BY 2.0": "cc-by", "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd-4.0", "released under GPLv3": "gpl-3.0",
            "the LGPL": "lgpl-3.0", "(GPL-2.0-or-later)": "gpl-2.0", "under a BSD license": "bsd-3-clause", "the 2-clause BSD license": "bsd-2-clause",
            "Permission is hereby granted, free of charge, to any person\n obtaining a copy of this software": "mit",
            "Redistribution and use in source and binary forms, with or without": "bsd-2-clause",
            "Redistribution and use in source and binary forms. Neither the name of the X nor the names may be used to endorse or promote products": "bsd-3-clause",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
            "a simple sample, people, bsd systems": ""}.items():
        assert scan_text(text)[5] == labels, text
    assert scan_text("submit license forms, access by car")[1:] == (0, None, None, "", "", 0.0)
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert rows[0].n_words == 0 and rows[11].labels == "apache,apache-2.0" and rows[7].n_words == 30_000
    assert scan_licenses(docs.limit(0)).count() == 0


def test_a_small_source_gets_its_own_share(spark):
    rows = [("big", "en", 900.0), ("big", "de", 90.0), ("tiny", "en", 1.0), ("tiny", "de", 9.0)]
    targets = {"source": {"big": 0.998, "tiny": 0.002}, "lang": {"en": 0.5, "de": 0.5}}
    weights = rake(spark.createDataFrame(rows, "source string, lang string, tokens double"), ["source", "lang"], targets).toPandas()
    for dim, shares in targets.items():
        for value, share in shares.items():
            assert abs(weights[weights[dim] == value]["weight"].sum() / share - 1) < 0.01
