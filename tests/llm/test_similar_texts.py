import random

import numpy as np
import pytest

from barsmith.llm import tiles
from barsmith.llm.components import connected_components
from barsmith.llm.hyperminhash import find_near_duplicates
from barsmith.llm.similar_texts import connect_sets, group_similar_texts, keep_one_of_each_group
from tests.llm.samples import documents, frame, prose, words


def shingles(text, n):
    w = words(text)
    return {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()


def smallest_reachable(rows, n=5):
    """Compare every pair of texts and follow the links."""
    sets = {r[0]: shingles(r[1], n) for r in rows}
    label = {i: i for i in sets}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return {i: (len(sets[i]), label[i]) for i in sets}


def test_groups_match_a_comparison_of_all_pairs(spark):
    rows = documents()
    found = group_similar_texts(frame(spark)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == smallest_reachable(rows)


def test_one_text_of_each_group_stays(spark):
    kept = keep_one_of_each_group(frame(spark)).collect()
    groups = {component for _, component in smallest_reachable(documents()).values()}
    assert sorted(r.doc_id for r in kept) == sorted(groups)
    assert kept[0].asDict().keys() == frame(spark).first().asDict().keys()


def test_no_documents(spark):
    assert group_similar_texts(frame(spark, [])).collect() == []


def test_a_large_near_copy_group_is_connected_without_all_pairs():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[rng.permutation(300)[:285]], rng.integers(0, 2**63, 15).astype(np.uint64)])) for _ in range(300)]
    groups = connect_sets([*sets, np.unique(rng.integers(0, 2**63, 300).astype(np.uint64))])
    assert len(set(groups[:300].tolist())) == 1
    assert groups[300] == 300


@pytest.mark.parametrize("find, n", [(group_similar_texts, 5), (find_near_duplicates, 4)])
def test_tiles_split_into_many_blocks_lose_no_link(spark, monkeypatch, find, n):
    """Copies of copies: neighbours are similar, the ends of the chain are not."""
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 300)
    rng = random.Random(9)
    rows, text = [], prose(rng, 80).split()
    for i in range(60):
        rows.append((i, " ".join(text)))
        text = [*text]
        text[rng.randrange(len(text))] = prose(rng, 1)
    rng.shuffle(rows)
    shared = prose(rng, 50)
    rows += [(100 + i, f"{shared} {prose(rng, 20 + i)}") for i in range(40)]  # alike, but under the threshold
    found = find(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == smallest_reachable(rows, n)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(200, i) for i in range(100, 150)]
    found = connected_components(spark.createDataFrame([*path, *star, (7, 7)], "a long, b long")).collect()
    want = {i: 1 for i in range(2, 61)} | {i: 100 for i in [*range(101, 150), 200]}
    assert dict(map(tuple, found)) == want
