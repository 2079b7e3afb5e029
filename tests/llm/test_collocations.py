import random
import re
from collections import Counter

import numpy as np
import pytest

from barsmith.llm.collocations import TILE, TILES, Frequent, count_pairs, mine_collocations
from barsmith.plans.inputs import load
from tests.conftest import data_dir


def literal_phrases(rows, per_lang=2000):
    """Count every phrase of every piece in Python."""
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            found = counts.setdefault(lang, Counter())
            for n in range(1, 5):
                found.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        dropped = set()
        for longer, count in frequent.items():
            for n in range(2, len(longer)):
                for i in range(len(longer) - n + 1):
                    if 100 * count >= 80 * frequent[longer[i : i + n]]:
                        dropped.add(longer[i : i + n])
        scored = []
        for p in frequent.keys() - dropped:
            a = frequent[p]
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_lang], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(result)


def test_phrases_match_a_count_of_every_phrase(spark):
    rng = random.Random(3)
    vocabulary = ["New", "york", "city", "hall", "é", "a-b", "THE", "of", "\x00", "x"]
    texts = [rng.choice([" ", "\t", " \t "]).join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(600)]
    texts = [t.replace("city", "city" + rng.choice(["", "", ",", ".\n", "!"]), 2) for t in texts]
    rows = [(t, rng.choice(["en", "de", None, "und", "new language"]), "k") for t in [*texts, None, "", " . , ", *["of the x"] * 40]]
    rows.append(("tall tree house, " * 90_000, "long", "k"))  # longer than one part
    docs = spark.createDataFrame(rows, "text string, lang string, key string")
    assert sorted(map(tuple, mine_collocations(docs).collect())) == literal_phrases([r[:2] for r in rows])
    few = sorted(map(tuple, mine_collocations(docs, per_lang=3).collect()))
    assert few == literal_phrases([r[:2] for r in rows], per_lang=3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_of_the_documents(spark, folder):
    docs = load(spark, data_dir(folder), "documents")
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    assert sorted(map(tuple, mine_collocations(docs).collect())) == literal_phrases(rows)


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_pairs_in_full_tiles_thin_tiles_and_without_ranks_are_counted_alike():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 1 << 63, TILE * TILES + 500).astype(np.uint64)
    frequent = Frequent(keys[: TILE * TILES], np.zeros(1, dtype=np.uint64))
    near = rng.integers(0, TILE, (2, 100_000))
    far = rng.integers(0, len(keys), (2, 20_000))
    left, right = keys[np.concatenate([near, far], axis=1)]
    found = Counter()
    for part, (a, b, n) in enumerate(count_pairs(left, right, frequent)):
        for pair, count in zip(zip(a.tolist(), b.tolist(), strict=True), n.tolist(), strict=True):
            assert pair not in found
            found[pair] = count
    assert part > 0
    assert found == Counter(zip(left.tolist(), right.tolist(), strict=True))
