from collections import Counter

from pyspark.sql import functions as F

from barsmith.llm.quality_rules import apply_quality_rules, measure_texts, order_rules
from tests.llm.samples import documents, frame


def measures(text):
    text = text or ""
    words, word = [], ""
    for c in text + " ":
        if c not in " \t\n\x0b\x0c\r":
            word += c
        elif word:
            words.append(word)
            word = ""
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if count[w] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_counting_by_hand(spark):
    rows = [*documents(), (999, "a b c d e a b c d e f\x85 a b c d e\na b c d e\n a b c d e", None, None, None, None, None)]
    for r in measure_texts(frame(spark, rows)).collect():
        want = measures(r.row.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.row.doc_id
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_junk_goes_and_prose_stays(spark):
    kept = {r.row.text: r.kept for r in apply_quality_rules(frame(spark)).collect()}
    for text, is_kept in kept.items():
        assert is_kept == (len((text or "").split()) >= 10 and "$" not in text and "same line" not in text and "ü ß" not in text)


def test_rules_that_reject_more_come_first(spark):
    rules = {"rejects none": F.col("n_words") < 0, "rejects all": F.col("n_words") >= 0}
    assert order_rules(frame(spark), rules) == ["rejects all", "rejects none"]


def test_order_changes_no_verdict(spark):
    rules = {"long": F.col("n_words") > 100, "short": F.col("n_words") < 50}
    verdicts = [
        sorted((r.row.doc_id, r.kept) for r in apply_quality_rules(frame(spark), dict(order)).collect())
        for order in (rules.items(), reversed(rules.items()))
    ]
    assert verdicts[0] == verdicts[1]


def test_no_documents(spark):
    assert apply_quality_rules(frame(spark, [])).collect() == []
