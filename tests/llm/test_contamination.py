import pytest

from barsmith.llm.contamination import find_benchmark_passages, index_benchmark, shared_windows
from barsmith.llm.words import NOT_ALPHANUMERIC, hash_words
from tests.llm.samples import documents, frame, words


def benchmark_rows():
    """Made-up items: passages of the documents, short ones, and odd rows."""
    texts = [r[1] for r in documents() if r[1] and len(r[1].split()) > 60]
    items = [(i, " ".join(t.split()[5 : 5 + n])) for i, (t, n) in enumerate(zip(texts, [9, 10, 11, 25, 40, 3, 1], strict=False))]
    return [*items, items[3], (None, texts[9].upper()), (90, None), (91, ""), (92, "one two"), (93, "no such words here at all in any of these texts")]


def expected(text, items):
    w, hit, found = words(text, letters_only=True), set(), set()
    for item, passage in items:
        p = words(passage, letters_only=True)
        n = min(len(p), 10)
        windows = {tuple(p[i : i + n]) for i in range(len(p) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found |= {str(item)} if item is not None else set()
    return len(w), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_words", [4_000_000, 60])
def test_hits_match_a_search_for_every_window(spark, block_words):
    items = benchmark_rows()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(frame(spark), benchmark, block_words=block_words).collect()
    assert len(found) == len(documents())
    for r in found:
        assert (r.n_words, r.hits, r.items) == expected(r.row.text, items), r.row.doc_id


def test_without_documents_or_benchmark(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(frame(spark, []), nothing).collect() == []
    assert all(r.hits == [] for r in find_benchmark_passages(frame(spark), nothing).collect())


def test_repeated_words_are_found_once_each():
    """A made-up text and item of one word each; their equal places make 4 * 10**10 pairs."""
    item, text = "so " * 200_000, "so " * 200_000
    found = hash_words([text.encode()], NOT_ALPHANUMERIC)
    [(n, starts, windows)] = shared_windows(found.hashes, found.bounds, index_benchmark([("a", item), ("b", item)]))
    assert (n, len(starts), set(windows)) == (10, 200_000 - 9, {0})


def test_all_items_with_a_common_window_are_listed(spark):
    common = "these ten words open every single question of the set"
    items = [(i, f"{common} {i} {i + 1}") for i in range(300)]
    docs = spark.createDataFrame([(1, f"x {common} y"), (2, "x y")], "doc_id long, text string")
    found = {r.row.doc_id: r for r in find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found[1].items == sorted(str(i) for i in range(300)) and found[1].hits == list(range(1, 11))
    assert found[2].items == [] and found[2].hits == []
