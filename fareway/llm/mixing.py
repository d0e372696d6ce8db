"""Mixing a corpus to target shares of its tokens, by iterative proportional fitting.

The corpus is reduced to its cells, one row per combination of source, language and topic
with its tokens. Raking scales the cells' weights to the targets of one dimension after the
other until all hold at once; documents are then drawn with the probability that gives their
cell its weight. Everything is made of DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.storage import stored

# Topics told by words and marks that any language of the corpus uses; the first match counts.
TOPICS = {
    "software": r"[Ll]icen[sc]e|[Cc]opyright|LICENSE",
    "web": r"https?://|www\.",
    "contact": r"[\w.]@[\w-]+\.\w",
}


def text_topic(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The first topic whose pattern occurs in the text; 'general' if none does or text is null."""
    return F.coalesce(*[F.when(F.regexp_like(text, F.lit(p)), F.lit(name)) for name, p in topics.items()], F.lit("general"))


def rake(cells: DataFrame, dims: list[str], targets: dict[str, dict[str, float]] | None = None,
         flatten: float = 0.5, rounds: int = 30, tolerance: float = 0.01) -> DataFrame:
    """``cells`` (dims and tokens) with the column weight, their share of the mixed corpus.

    ``targets`` gives relative shares of a dimension's values; a value without one gets 0. A
    dimension without targets is tempered: its values' shares follow their tokens to the
    power ``flatten``, so that small ones gain. Rounds end when every share is off by less
    than ``tolerance`` times its target, however small that is; targets that no weights can
    meet are met in part.
    """
    # The table has a row per combination of values, whatever the number of documents.
    cells = cells.coalesce(1)
    whole = Window.partitionBy()
    wanted = {}
    for dim in dims:
        by_value = Window.partitionBy(dim)
        if targets and dim in targets:
            share = F.coalesce(*[F.when(F.col(dim) == value, F.lit(float(w))) for value, w in targets[dim].items()], F.lit(0.0))
        else:
            share = F.pow(F.sum("tokens").over(by_value), F.lit(flatten))
        # Each cell carries its part of the value's share, so that the parts add up to the dimension.
        wanted[dim] = share
        cells = cells.withColumn(f"_{dim}", share).withColumn("_part", F.col(f"_{dim}") / F.count("*").over(by_value))
        cells = cells.withColumn(f"_{dim}", F.try_divide(f"_{dim}", F.sum("_part").over(whole))).drop("_part")
    cells = stored(cells.withColumn("weight", F.try_divide("tokens", F.sum("tokens").over(whole))), "cells")
    for _ in range(rounds):
        for dim in dims:
            has = F.sum("weight").over(Window.partitionBy(dim))
            cells = cells.withColumn("weight", F.coalesce(F.col("weight") * F.try_divide(F.col(f"_{dim}"), has), F.lit(0.0)))
        cells = stored(cells.coalesce(1), "cells")
        errors = reduce(F.greatest, [F.abs(F.try_divide(F.sum("weight").over(Window.partitionBy(d)), F.col(f"_{d}")) - 1) for d in dims])
        if (cells.coalesce(1).select(errors.alias("e")).agg(F.max("e")).first()[0] or 0.0) < tolerance:
            break
    return cells.drop(*[f"_{dim}" for dim in wanted])


def inclusion_probabilities(cells: DataFrame, token_share: float) -> DataFrame:
    """``cells`` with the probability that draws ``token_share`` of all tokens by their weights.

    A cell that is too small for its weight is taken whole, and the others share the rest.
    """
    ratio = F.col("weight") / F.col("tokens")
    before = Window.orderBy(ratio.desc(), "tokens").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(ratio.desc(), "tokens").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("tokens").over(Window.partitionBy()) * F.lit(token_share)
    # The scale if all cells with a higher ratio were taken whole; the first one that leaves
    # its own cell below certainty is the scale of all.
    scale = F.try_divide(F.greatest(budget - F.coalesce(F.sum("tokens").over(before), F.lit(0.0)), F.lit(0.0)),
                         F.sum("weight").over(after))
    scaled = cells.coalesce(1).withColumn("_scale", scale).withColumn("_fits", F.col("_scale") * ratio <= 1)
    common = F.min(F.when(F.col("_fits"), F.struct(-ratio, F.col("_scale").alias("scale")))).over(Window.partitionBy())["scale"]
    return scaled.withColumn("probability", F.when(F.col("weight") == 0, 0.0).otherwise(
        F.coalesce(F.least(common * ratio, F.lit(1.0)), F.lit(1.0)))).drop("_scale", "_fits")


def mix_documents(docs: DataFrame, topic: Column, tokens: Column, targets: dict[str, dict[str, float]] | None = None,
                  token_share: float = 0.8, seed: int = 11, id_col: str = "doc_id", source_col: str = "source",
                  lang_col: str = "lang") -> DataFrame:
    """``docs`` with a struct ``mix``: topic, tokens, weight (of its cell), probability, drawn.

    The same rows and seed draw the same documents however they are partitioned. Null
    sources, languages and topics are values of their own; repeated rows are drawn together;
    columns of ``docs`` other than ``mix`` pass unchanged; no rows give no rows.
    """
    dims = ["source", "lang", "topic"]
    key = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(d)
                     for c, d in ((source_col, "source"), (lang_col, "lang"))],
                   F.coalesce(topic, F.lit("(none)")).alias("topic"), F.greatest(tokens, F.lit(1)).cast("double").alias("tokens"))
    keyed = docs.withColumn("mix", key)
    cells = keyed.groupBy(*[F.col(f"mix.{d}").alias(d) for d in dims]).agg(F.sum("mix.tokens").alias("tokens"))
    odds = stored(inclusion_probabilities(rake(stored(cells, "cells"), dims, targets), token_share), "mix")
    cell = odds.select(F.struct(*dims).alias("_cell"), F.struct("weight", "probability").alias("_odds"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (keyed.withColumn("_cell", F.struct(*[F.col(f"mix.{d}").alias(d) for d in dims])).join(cell, "_cell")
            .withColumn("mix", F.struct("mix.topic", "mix.tokens", "_odds.*", (draw < F.col("_odds.probability")).alias("drawn")))
            .select(*docs.columns, "mix"))
