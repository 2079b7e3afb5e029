"""Select texts that resemble a target corpus, by importance resampling.

Two generative models of hashed n-grams are estimated: one of the target
texts, one of all texts. A text's weight is how much likelier the target model
makes it. Sampling in proportion to the weights without replacement is done by
the Gumbel trick: add seeded Gumbel noise to each log weight and take the
largest values.

The n-grams are runs of four bytes and pairs of words. A word that repeats the
one before it counts as one and the same pair, whichever word it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.selection import cut_points
from barsmith.llm.tables import batch, row_schema, rows_with_text, stored, text_slices
from barsmith.llm.words import hash_words, mix, word_grams

BUCKETS = 1 << 16
BYTE_GRAM = 4
#: Most labelled texts that the target model is estimated from.
TARGET_TEXTS = 10_000
#: Log weights are averages for each n-gram, times this length, so that long texts do not win by length.
TYPICAL_GRAMS = 50
KEEP_SHARE = 0.85
COUNTS = "bucket int, every long, target long"


def gram_buckets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of each text; none for null and blank texts."""
    words = hash_words(texts)
    pairs = word_grams(words.hashes, 2)
    pairs[words.hashes[1:] == words.hashes[:-1]] = 0
    pairs = (pairs % np.uint64(BUCKETS)).astype(np.int64)
    for text, start, end in zip(texts, words.bounds[:-1], words.bounds[1:], strict=True):
        if start == end:
            yield np.zeros(0, dtype=np.int64)
            continue
        data = np.frombuffer(text, np.uint8).astype(np.uint64)
        n = max(len(data) - BYTE_GRAM + 1, 0)
        grams = sum((data[i : i + n] << np.uint64(8 * i) for i in range(BYTE_GRAM)), np.zeros(n, np.uint64))
        yield np.concatenate([(mix(grams) % np.uint64(BUCKETS)).astype(np.int64), pairs[start : max(end - 1, start)]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's n-gram counts, over all texts and over target texts."""
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for rows, texts in text_slices(batches, "text"):
        for own, target in zip(gram_buckets(texts), rows.column("target").to_pylist(), strict=True):
            found = np.bincount(own, minlength=BUCKETS)
            counts[0] += found
            if target:
                counts[1] += found
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BUCKETS), pa.int32()), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "every", "target"]
    )


def fit_importance(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Log ratio of the two models for each bucket.

    All texts are counted. The target model takes the ``TARGET_TEXTS`` of
    ``target_ids`` (a column ``doc_id``) with the smallest hashes.
    """
    picked = target_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_TEXTS)
    marked = docs.select("doc_id", "text").join(F.broadcast(picked.withColumn("target", F.lit(True))), "doc_id", "left")
    counted = marked.select("text", "target").mapInArrow(_count, COUNTS)
    rows = counted.groupBy("bucket").agg(F.sum("every"), F.sum("target")).toPandas().sort_values("bucket").to_numpy()
    if not len(rows) or not rows[:, 2].sum():
        return np.zeros(BUCKETS)
    share = rows[:, 1] + 1
    share = share / share.sum()
    # A prior of as many n-grams as there are buckets, spread like the whole corpus.
    target = (rows[:, 2] + BUCKETS * share) / (rows[:, 2].sum() + BUCKETS)
    return np.log(target / share)


def resample_by_importance(
    docs: DataFrame, target_ids: DataFrame, keep_share: float = KEEP_SHARE, seed: int = 23, carry: list[str] | None = None
) -> DataFrame:
    """Draw a share of the texts, those that resemble the target more likely.

    ``docs`` has ``doc_id`` and ``text``. Returns ``row`` (a struct of the input
    columns, or of those in ``carry``, which must include doc_id),
    ``log_weight`` and ``kept``. Null and blank texts have weight 0 and are
    drawn last. Equal rows are drawn together.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(fit_importance(docs, target_ids))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            means = [float(ratios.value[own].mean()) * TYPICAL_GRAMS if len(own) else None for own in gram_buckets(texts)]
            yield batch(rows.column("row"), log_weight=pa.array(means, pa.float64()))

    rows = rows_with_text(docs, carry)
    weighed = stored(rows.mapInArrow(weigh, row_schema(rows, "log_weight double")), "importance")
    chance = (F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    value = F.col("log_weight") - F.log(-F.log(chance))
    # Falls from 1 to 0 as the value grows, so that the largest values come first.
    place = F.coalesce(0.5 - F.atan(value / 4) / 3.1416, F.lit(0.9999999))
    ranked = weighed.withColumn("place", place)
    goal = ranked.groupBy(F.lit("all").alias("corpus")).agg((F.count("*") * keep_share).alias("goal"))
    cut = cut_points(ranked.select(F.lit("all").alias("corpus"), "place", F.lit(1).alias("size")), goal, "corpus").first()
    last = cut["cut"] if cut and cut["cut"] is not None else -1.0
    return ranked.select("row", F.coalesce("log_weight", F.lit(0.0)).alias("log_weight"), (F.col("place") <= last).alias("kept"))
