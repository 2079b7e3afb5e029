"""Filter texts by quality rules, cheapest rejection first.

The basic measures of a text are computed for every row. The rules that need
more work run as a cascade: a text that one rule rejects is not shown to the
next. Which order saves most depends on the corpus, so each rule's cost and
share of rejections are measured on a sample, and rules are ordered by
rejections for each second spent. The order changes the time, never a verdict.

Everything is built from SQL functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import stored

SYMBOLS = "[#*$%&|<>]"
NOT_BLANK = r"[^\x20\x09-\x0D]"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5
SAMPLE_ROWS = 2_000
#: How often a rule judges each text of the sample, and the shortest time that is told apart.
REPEATS = 10
LEAST_SECONDS = 0.001


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: str) -> Column:
    """Runs of characters other than blanks."""
    return F.array_remove(F.split(text, BLANK_RUN, -1), "")


def repeated_lines(text: str) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NOT_BLANK))
    return with_value(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def word_windows(words: str) -> Column:
    """A hash for each window of five words."""
    places = F.when(F.size(words) >= WINDOW_WORDS, F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1))
    return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))


def repeated_words(windows: str) -> Column:
    """Words inside windows that occur more than once in the text."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))

    def twice(found: Column) -> Column:
        same = lambda w, other: F.coalesce(w["window"] == F.get(found, other)["window"], F.lit(False))
        return F.transform(F.filter(found, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["at"])

    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
    step = lambda a, at: F.struct(
        (a["words"] + F.least(F.lit(WINDOW_WORDS), at - a["last"])).alias("words"), at.alias("last")
    )
    covered = F.aggregate(F.sort_array(with_value(placed, twice)), start, step, lambda a: a["words"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Pack the columns of ``docs`` as ``row`` and add the basic measures of its ``text``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; all 0 for null and blank texts. ``base_failed`` marks
    texts of fewer than ten words or with over a fifth of them repeated.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.struct("*").alias("row"), text.alias("text"))
    found = found.withColumn("words", words_of("text"))
    found = found.withColumn("windows", word_windows("words"))
    found = found.select(
        "row",
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines("text").cast("long").alias("n_dup_lines"),
        repeated_words("windows").cast("long").alias("n_repeat_words"),
    )
    return found.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))


def default_rules() -> dict[str, Column]:
    """Rules by name; each is true for texts to reject.

    They may use ``text``, its ``words`` and the basic measures.
    """
    said_twice = F.filter("words", lambda w, i: (i > 0) & (w == F.get("words", i - 1)))
    return {
        "many symbols": F.expr("10 * n_symbols > n_words"),
        "word length": F.expr("word_chars < 2 * n_words or word_chars > 15 * n_words"),
        "repeated lines": F.col("n_dup_lines") * 2 > F.size(F.split("text", "\n", -1)),
        "capitals": F.regexp_count("text", F.lit(r"\p{Lu}")) * 2 > F.col("word_chars"),
        "stuttering": F.size(said_twice) * 10 > F.col("n_words") * 3,
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Order rules by rejected texts for each second, measured on about ``sample_rows`` texts.

    Each rule judges every text ``REPEATS`` times within one job. What the same
    job takes without a rule is no cost of the rule.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(measure_texts(docs.sample(share, seed=1)).drop("row"), "rule-sample")
    repeated = sample.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def judge(rule: Column) -> tuple[int, float]:
        counted = repeated.agg(F.count_if(rule))
        counted.first()  # compiles the rule, so that the second run shows its cost
        start = time.perf_counter()
        return counted.first()[0], time.perf_counter() - start

    _, idle = judge(F.col("turn") < 0)
    worth = {}
    for name, rule in rules.items():
        rejected, seconds = judge(rule)
        worth[name] = rejected / max(seconds - idle, LEAST_SECONDS)
    return sorted(worth, key=lambda name: -worth[name])


def apply_quality_rules(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Returns ``row``, the basic measures, ``base_failed``, ``rejected_by`` (the
    first rule that rejected the text, null if none did) and ``kept``. A rule
    that is null for a text does not reject it.
    """
    rules = rules or default_rules()
    measured = measure_texts(docs)
    verdict = F.when(F.col("base_failed"), "basic measures")
    for name in order_rules(docs, rules):
        verdict = verdict.when(rules[name], name)
    return measured.withColumn("rejected_by", verdict).withColumn("kept", F.isnull("rejected_by")).drop("text", "words")
