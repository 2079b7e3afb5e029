import numpy as np

from barsmith.llm.hyperminhash import BUCKETS, band_keys, estimated_similarity, find_near_duplicates, registers
from tests.llm.samples import documents, frame
from tests.llm.test_similar_texts import smallest_reachable


def test_groups_match_a_comparison_of_all_pairs(spark):
    rows = documents()
    found = find_near_duplicates(frame(spark)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == smallest_reachable(rows, 4)


def test_no_documents(spark):
    assert find_near_duplicates(frame(spark, [])).collect() == []


def _two_sets(rng, size, common):
    values = np.unique(rng.integers(0, 1 << 63, 2 * size - common).astype(np.uint64) << np.uint64(1))
    rng.shuffle(values)
    return np.sort(values[:size]), np.sort(values[size - common :])


def test_estimates_follow_the_similarity_of_sets_of_any_size():
    rng = np.random.default_rng(1)
    for size in (5, 20, 150, 2000):
        for share in (0.0, 0.5, 0.9):
            common = int(size * share)
            similarity = common / (2 * size - common)
            found = []
            for _ in range(60):
                one, other = registers(list(_two_sets(rng, size, common)))
                found.append(estimated_similarity(one, other[None], size, np.array([size]))[0])
            assert abs(np.mean(found) - similarity) < 0.03, (size, share, np.mean(found), similarity)


def test_similar_sets_meet_under_a_band():
    rng = np.random.default_rng(2)
    for size in (9, 45, 900):
        for _ in range(200):
            one, other = registers(list(_two_sets(rng, size, size * 8 // 9)))  # similarity 0.8
            assert np.any(band_keys(one[None]) == band_keys(other[None]))


def test_one_shingle_fills_every_bucket():
    sketch = registers([np.array([12345 << 40], dtype=np.uint64), np.zeros(0, dtype=np.uint64)])
    assert len(set(sketch[0].tolist())) == 1 and sketch.shape == (2, BUCKETS)
    assert not sketch[1].any()
