import numpy as np
import pytest

from barsmith.llm.repeated_passages import remove_repeats, string_ranks
from tests.llm.samples import documents, frame


def cut(rows):
    """Look at every 100-byte string in order and cut those seen before."""
    seen, kept = set(), {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows}):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            string = data[i : i + 100]
            if string in seen:
                gone[i : i + 100] = b"x" * 100
            seen.add(string)
        kept[doc_id] = bytes(b for b, x in zip(data, gone, strict=True) if not x)
    return kept


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_kept_bytes_match_a_search_for_every_string(spark, shard_bytes):
    rows = documents()
    found = remove_repeats(frame(spark), shard_bytes).collect()
    assert len(found) == len(rows)
    want = cut(rows)
    for r in found:
        assert bytes(r.kept) == want[r.row.doc_id], r.row.doc_id
        assert r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept)


def test_ranks_follow_the_order_of_strings():
    data = np.frombuffer(b"abracadabra" * 30 + b"abracad" * 20, np.uint8)
    strings = [(data.tobytes() + bytes(100))[i : i + 100] for i in range(len(data))]
    ranks = string_ranks(data)
    order = sorted(strings)
    assert ranks.tolist() == [order.index(s) for s in strings]


def test_no_documents(spark):
    assert remove_repeats(frame(spark, [])).collect() == []
