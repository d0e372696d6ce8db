"""Weakly supervised quality rules: rules vote, their accuracies are estimated, a posterior decides.

Everything is made of DataFrame functions. The measures of a text are taken within its row,
so no text is shuffled. Each rule votes good (1) or bad (-1), or abstains with 0; the corpus is
reduced to the number of documents per pattern of votes, and expectation-maximisation over
these patterns estimates how accurate each rule is without any label. Rules that agree with
others gain weight. A rule that flags many texts which all others find good loses it, so its
vote alone does not reject a text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import stored

BLANK_RUN = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"
CHARACTERS = {"n_symbols": "[#*$%&|<>]", "n_capitals": "[A-Z]", "n_marks": "[.,;:?!]", "n_letters": r"\p{L}"}
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once even where a lambda reads it often."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of WINDOW_WORDS words that occur twice or more in the text."""
    def covered(keys: Column) -> Column:
        entries = F.array_sort(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))

        def same(ordered: Column, i: Column) -> Column:
            return F.get(ordered, i)["key"]

        places = _let(entries, lambda ordered: F.array_sort(F.transform(
            F.filter(ordered, lambda e, i: F.coalesce(e["key"] == same(ordered, i - 1), F.lit(False))
                     | F.coalesce(e["key"] == same(ordered, i + 1), F.lit(False))), lambda e: e["at"])))
        # Neighbouring places share words: each adds the words that the one before it lacks.
        return F.aggregate(places, F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n")),
                           lambda acc, at: F.struct(at.alias("last"), (
                               acc["n"] + F.least(at - acc["last"], F.lit(WINDOW_WORDS))).alias("n")),
                           lambda acc: acc["n"])

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(
        *[F.element_at(words, i + k) for k in range(WINDOW_WORDS)]))
    return F.when(F.size(words) <= WINDOW_WORDS, F.lit(0)).otherwise(_let(windows, lambda keys: F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(covered(keys))))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``measures``, a struct of counts over the whole text (null: no words)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, BLANK_RUN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(NOT_BLANK)))
    measures = F.struct(
        _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("words"),
        _let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        *[F.regexp_count(text, F.lit(pattern)).cast("long").alias(name) for name, pattern in CHARACTERS.items()])
    return docs.withColumn("measures", measures).withColumn(
        "measures", F.struct("measures.words.*", "measures.lines.*", *[f"measures.{name}" for name in CHARACTERS]))


@dataclass(frozen=True)
class Rule:
    """Votes good if ``value`` lies in ``fair``, else bad; abstains on texts without words."""

    name: str
    value: Callable[[Column], Column]
    fair: tuple[float, float]

    def vote(self, m: Column) -> Column:
        return F.when(m["n_words"] == 0, 0).when(self.value(m).between(*self.fair), 1).otherwise(-1)


def _share(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda m: m[part] / F.greatest(m[whole], F.lit(1))


RULES = (
    Rule("word_length", _share("word_chars", "n_words"), fair=(2.0, 15.0)),
    Rule("symbols", _share("n_symbols", "word_chars"), fair=(0.0, 0.06)),
    Rule("letters", _share("n_letters", "word_chars"), fair=(0.9, 1.0)),
    Rule("capitals", _share("n_capitals", "word_chars"), fair=(0.0, 0.45)),
    Rule("marks", _share("n_marks", "word_chars"), fair=(0.0, 0.2)),
    Rule("repeated_words", _share("n_repeat_words", "n_words"), fair=(0.0, 0.2)),
    Rule("repeated_lines", _share("n_dup_lines", "n_lines"), fair=(0.0, 0.5)),
)


@dataclass(frozen=True)
class Rates:
    """The shares of good and of bad documents on which a rule votes bad."""

    on_good: float = 0.01
    on_bad: float = 0.3


def _posterior(votes: list[Column], good_share: float, rates: list[Rates]) -> Column:
    """Probability that a document is good, given its votes; an abstention says nothing."""
    odds = F.lit(math.log(good_share / (1 - good_share)))
    for vote, r in zip(votes, rates):
        odds = odds + F.when(vote == -1, math.log(r.on_good / r.on_bad)).when(
            vote == 1, math.log((1 - r.on_good) / (1 - r.on_bad))).otherwise(0.0)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def estimate_rates(votes: DataFrame, names: list[str], good_share: float, rounds: int = 8) -> list[Rates]:
    """Each rule's rates, by expectation-maximisation over the counts of vote patterns.

    ``votes`` has a row per document. Rates are smoothed by one document of each kind that votes
    as the start values say, so a rule that never votes, or an empty table, keeps these.
    """
    patterns = stored(votes.groupBy(*names).count().coalesce(1), "vote-patterns")
    start, rates = Rates(), [Rates()] * len(names)
    good, bad = F.col("count") * F.col("p"), F.col("count") * (1 - F.col("p"))
    for _ in range(rounds):
        weighed = patterns.withColumn("p", _posterior([F.col(n) for n in names], good_share, rates))
        sums = [x or 0.0 for x in weighed.agg(F.count("*"), *[
            F.sum(F.when(condition, weight)) for n in names for weight in (good, bad)
            for condition in (F.col(n) == -1, F.col(n) != 0)]).first()][1:]
        before, rates = rates, [
            Rates((sums[i] + start.on_good) / (sums[i + 1] + 1), (sums[i + 2] + start.on_bad) / (sums[i + 3] + 1))
            for i in range(0, len(sums), 4)]
        # A rule that is wrong more often than right says nothing, rather than the opposite.
        rates = [Rates(min(r.on_good, r.on_bad), r.on_bad) for r in rates]
        if all(abs(a.on_good - b.on_good) + abs(a.on_bad - b.on_bad) < 0.001 for a, b in zip(before, rates)):
            break
    return rates


def judge_documents(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                    good_share: float = 0.9, threshold: float = 0.5, keep_text: bool = True) -> DataFrame:
    """``docs``, without its text if not ``keep_text``, with a struct ``verdict``: the measures, votes, base_failed, quality and kept.

    base_failed marks texts of fewer than MIN_WORDS words or with more than
    MAX_REPEAT_PERCENT percent of repeated words; they are never kept. The others are kept if
    their posterior ``quality``, which starts from the expected ``good_share``, reaches
    ``threshold``. Null and empty texts have no words, repeated rows are judged alike, all
    columns of ``docs`` but one named verdict pass unchanged, and no rows give no rows.
    """
    passed = [F.col(c) for c in docs.columns if c != "verdict" and (keep_text or c != text_col)]
    measured = text_measures(docs.select(F.struct(*passed).alias("doc"), F.col(text_col).alias("text"))).drop("text")
    measured = stored(measured, "measures")
    m, names = F.col("measures"), [f"vote_{rule.name}" for rule in rules]
    votes = [rule.vote(m).alias(name) for rule, name in zip(rules, names)]
    rates = estimate_rates(measured.select(*votes), names, good_share)
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    quality = _posterior([rule.vote(m) for rule in rules], good_share, rates)
    return measured.select("doc.*", F.struct(
        "measures.*", *votes, failed.alias("base_failed"), quality.alias("quality"),
        (~failed & (quality >= threshold)).alias("kept")).alias("verdict"))
