import random

import corpus_pipeline
from barsmith.llm.secrets import MASK
from tests.llm.samples import prose


def test_every_stage_acts_and_clean_documents_pass(spark, scratch):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(300):
        text = prose(rng, 60) + (" snarkle grobbish" if i % 5 == 0 else "")  # invented insults
        rows.append([i, text, "en", "ab"[i % 2], len(text)])
        labels.append((i, 1, int(i % 5 == 0)))
    passage = prose(rng, 30)
    rows[1][1] += f" {passage}"
    rows[2][1] += ' token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"'  # made up for the test
    rows += [[1000 + i, rows[3][1], "en", "b", None] for i in range(20)] + [[2000, None, None, None, None]]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        kept[name] = {r.doc_id for r in docs.collect()}
    clean = {i for i in range(300) if i % 5} | {2000}
    assert len(kept["toxicity"] & clean) >= 0.99 * len(clean)
    assert len(kept["toxicity"] & set(range(0, 300, 5))) <= 2
    assert kept["near duplicates"] == kept["toxicity"] - set(range(1000, 1020))
    assert kept["decontamination"] == kept["near duplicates"] - {1}
    assert kept["secrets"] == kept["decontamination"]
    assert MASK in docs.where("doc_id = 2").first().text

    mixed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in mixed} <= kept["secrets"]
    assert all(1 <= r.repeats <= 3 for r in mixed)
