"""Score texts for toxicity with a small convolutional network.

A word's vector is the sum of hashed vectors of the word and of its first
bytes, so that inflected forms share what is learnt. Filters over one, two and
three words run over the whole text, their largest responses feed a logistic
output. The network is trained in numpy on a bounded sample of labelled texts.

Raw scores are not comparable between languages, so a threshold is fitted for
each language that is recognised by its function words, and every score is
shifted so that 0.5 is the threshold of its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import batch, row_schema, rows_with_text, text_slices
from barsmith.llm.words import NOT_ALPHANUMERIC, Words, hash_words

#: Labelled texts used for training: at most so many, half of them toxic where there are enough.
TRAINING_TEXTS = 6_000
TRAINING_CHARS = 20_000

BUCKETS = 1 << 17
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
HEADS = (4, 5, 6, 7, 8)
EPOCHS = 4
BATCH_TEXTS = 32
SEEN_IN_TEXTS = 3
#: Texts without a signal that are added to a word's counts, so that rare words start near zero.
PRIOR_TEXTS = 40
WORDS_AT_ONCE = 100_000

#: Frequent function words by which a text's language is recognised.
FUNCTION_WORDS = {
    "de": ["der", "die", "und", "das", "nicht", "mit", "den", "ein", "zu", "von"],
    "en": ["the", "and", "of", "to", "that", "is", "with", "was", "for", "this"],
    "es": ["el", "los", "que", "y", "las", "por", "con", "una", "del", "se"],
    "fr": ["le", "les", "des", "et", "dans", "est", "une", "pour", "du", "qui"],
}
LANGUAGES = [None, *FUNCTION_WORDS]


def read_words(texts: list[bytes | None]) -> Words:
    return hash_words(texts, NOT_ALPHANUMERIC, HEADS)


def word_buckets(words: Words) -> np.ndarray:
    """Rows of the vector table for every word, one column for the word and each head."""
    kinds = np.arange(len(HEADS) + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    hashes = np.concatenate([words.hashes[None, :], words.heads]) ^ kinds
    return (hashes % np.uint64(BUCKETS)).astype(np.int32).T


def guess_languages(words: Words) -> np.ndarray:
    """Index into ``LANGUAGES`` of each text: most function words win, 0 if it has none."""
    counts = [np.zeros(len(words.bounds) - 1)]
    for known in FUNCTION_WORDS.values():
        hits = np.isin(words.hashes, hash_words([w.encode() for w in known], NOT_ALPHANUMERIC).hashes)
        total = np.concatenate([[0], np.cumsum(hits)])
        counts.append(np.diff(total[words.bounds]))
    return np.where(np.max(counts, axis=0) > 0, np.argmax(counts, axis=0), 0)


@dataclass
class ToxicityModel:
    vectors: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))

    def responses(self, vectors: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter of one width at every position that has enough words."""
        n = len(vectors) - width + 1
        at = WIDTHS.index(width)
        out = np.tile(self.biases[at], (max(n, 0), 1))
        for k in range(width if n > 0 else 0):
            out += vectors[k : k + n] @ self.filters[at][k]
        return out

    def pooled(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Largest non-negative response of every filter in every text."""
        pooled = np.zeros((len(bounds) - 1, len(WIDTHS), FILTERS), dtype=np.float32)
        lengths = np.diff(bounds)
        text_of = np.repeat(np.arange(len(lengths)), lengths)
        for start in range(0, len(buckets), WORDS_AT_ONCE):
            end = min(start + WORDS_AT_ONCE + max(WIDTHS) - 1, len(buckets))
            vectors = self.vectors[buckets[start:end]].sum(axis=1)
            for at, width in enumerate(WIDTHS):
                found = self.responses(vectors, width)
                owner, last = text_of[start : start + len(found)], text_of[start + width - 1 : end]
                found[owner != last] = 0
                if len(found):
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    texts = owner[first]
                    pooled[texts, at] = np.maximum(pooled[texts, at], np.maximum.reduceat(found, first, axis=0))
        return pooled.reshape(len(lengths), -1)

    def logits(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self.pooled(buckets, bounds) @ self.weights + self.offset

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        words = read_words(texts)
        shifted = self.logits(word_buckets(words), words.bounds) - self.thresholds[guess_languages(words)]
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30).astype(np.float64)))


def _first_vectors(buckets: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Small random vectors whose first dimension is how much more often toxic texts have the bucket."""
    with_word = np.zeros((2, BUCKETS))
    for own, label in zip(buckets, toxic, strict=True):
        with_word[int(label), np.unique(own)] += 1
    share = max(toxic.mean(), 1e-6)
    toxic_rate, clean_rate = with_word[1] / share + PRIOR_TEXTS, with_word[0] / (1 - share) + PRIOR_TEXTS
    odds = np.log(toxic_rate / clean_rate)
    odds[with_word.sum(axis=0) < SEEN_IN_TEXTS] = 0
    vectors = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS))
    vectors[:, 0] = odds / 2
    return vectors.astype(np.float32)


class _Step:
    """Adagrad steps for one array of parameters."""

    def __init__(self, values: np.ndarray, rate: float) -> None:
        self.values, self.rate, self.squares = values, rate, np.full(values.shape, 1e-4, dtype=np.float32)

    def down(self, gradient: np.ndarray, at=...) -> None:
        self.squares[at] += gradient**2
        self.values[at] -= self.rate * gradient / np.sqrt(self.squares[at])


def train_toxicity(texts: list[bytes | None], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit the network and its thresholds; without texts of both kinds every score is the toxic share."""
    toxic = np.asarray(toxic, dtype=np.float64)
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.05, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for own in filters:
        own[:, 0, : FILTERS // 2] += 1 / len(own)
    share = np.clip(toxic.mean() if len(toxic) else 0.0, 0.01, 0.99)
    model = ToxicityModel(
        np.zeros((BUCKETS, DIMENSIONS), np.float32), filters, np.zeros((len(WIDTHS), FILTERS), np.float32),
        np.zeros(len(WIDTHS) * FILTERS, np.float32), float(np.log(share / (1 - share))),
    )
    if len(set(toxic.tolist())) < 2:
        return model
    buckets, languages = [], []
    for start in range(0, len(texts), BATCH_TEXTS):
        words = read_words(texts[start : start + BATCH_TEXTS])
        every = word_buckets(words)
        buckets += [every[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        languages.append(guess_languages(words))
    model.vectors[:] = _first_vectors(buckets, toxic, rng)
    model.weights[:] = 0.2
    _fit(model, buckets, toxic, rng)
    logits = [model.logits(own, np.array([0, len(own)]))[0] for own in buckets]
    _fit_thresholds(model, np.array(logits), toxic, np.concatenate(languages))
    return model


def _fit(model: ToxicityModel, buckets: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> None:
    offset = np.array([model.offset], dtype=np.float32)
    steps = {
        "vectors": _Step(model.vectors, 0.02), "biases": _Step(model.biases, 0.02), "weights": _Step(model.weights, 0.05),
        "offset": _Step(offset, 0.1), **{i: _Step(f, 0.02) for i, f in enumerate(model.filters)},
    }
    for _ in range(EPOCHS):
        order = rng.permutation(len(buckets))
        for start in range(0, len(order), BATCH_TEXTS):
            own = order[start : start + BATCH_TEXTS]
            model.offset = float(offset[0])
            _learn(model, [buckets[i] for i in own], toxic[own], steps)
    model.offset = float(offset[0])


def _learn(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray, steps: dict) -> None:
    """One step on a few texts; gradients reach only the words with the largest responses."""
    change = {i: np.zeros_like(f) for i, f in enumerate(model.filters)}
    biases, weights, offset = np.zeros_like(model.biases), np.zeros_like(model.weights), 0.0
    touched, pulls = [], []
    for own, label in zip(texts, toxic, strict=True):
        vectors = model.vectors[own].sum(axis=1)
        best, pooled = [], np.zeros((len(WIDTHS), FILTERS), np.float32)
        for at, width in enumerate(WIDTHS):
            found = model.responses(vectors, width)
            best.append(found.argmax(axis=0) if len(found) else None)
            if len(found):
                pooled[at] = np.maximum(found.max(axis=0), 0)
        logit = float(pooled.ravel() @ model.weights) + model.offset
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) / len(texts)
        offset += error
        weights += error * pooled.ravel()
        pull = error * model.weights.reshape(pooled.shape) * (pooled > 0)
        biases += pull
        for at, width in enumerate(WIDTHS):
            if best[at] is None:
                continue
            for k in range(width):
                change[at][k] += vectors[best[at] + k].T * pull[at]
                touched.append(own[best[at] + k])
                pulls.append(pull[at][:, None] * model.filters[at][k].T)
    if touched:
        rows, place = np.unique(np.concatenate(touched).ravel(), return_inverse=True)
        total = np.zeros((len(rows), DIMENSIONS), np.float32)
        np.add.at(total, place, np.repeat(np.concatenate(pulls), len(HEADS) + 1, axis=0))
        steps["vectors"].down(total, rows)
    steps["biases"].down(biases)
    steps["weights"].down(weights + 1e-4 * model.weights)
    steps["offset"].down(np.array([offset], np.float32))
    for at, gradient in change.items():
        steps[at].down(gradient)


def _fit_thresholds(model: ToxicityModel, logits: np.ndarray, toxic: np.ndarray, languages: np.ndarray) -> None:
    """For each language, the middle of the widest gap among the cuts with the fewest errors."""
    for language in range(len(LANGUAGES)):
        own = languages == language
        if len(set(toxic[own].tolist())) < 2:
            continue
        order = np.argsort(logits[own])
        values, labels = logits[own][order], toxic[own][order]
        errors = np.cumsum(labels)[:-1] + np.cumsum(1 - labels[::-1])[::-1][1:]
        gaps = np.diff(values)
        best = np.flatnonzero((errors == errors.min()) & (gaps > 0))
        if len(best):
            cut = best[np.argmax(gaps[best])]
            model.thresholds[language] = (values[cut] + values[cut + 1]) / 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on a bounded sample of the labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null; null is skipped).
    The sample holds the rows with the smallest hashes of doc_id, at most half
    of ``max_texts`` for each label, and skips texts above ``TRAINING_CHARS``.
    """
    half = max_texts // 2
    place = F.xxhash64("doc_id", F.lit(11))
    picked = [labels.where(F.col("toxic") == k).select("doc_id", "toxic").orderBy(place, "doc_id").limit(half) for k in (0, 1)]
    sample = picked[0].union(picked[1]).dropDuplicates(["doc_id"])  # at most max_texts rows of two numbers
    texts = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
    rows = texts.join(F.broadcast(sample), "doc_id").toPandas().sort_values(["doc_id", "text"])
    toxic, coded = rows["toxic"].to_numpy(), [t.encode() for t in rows.pop("text")]
    return train_toxicity(coded, toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str] | None = None) -> DataFrame:
    """Score every whole text between 0 and 1; 0.5 and above counts as toxic.

    Returns ``row`` (a struct of the input columns, or of those in ``carry``)
    and ``score``. Null and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            yield batch(rows.column("row"), score=pa.array(shared.value.scores(texts), pa.float64()))

    rows = rows_with_text(docs, carry)
    return rows.mapInArrow(score, row_schema(rows, "score double"))
