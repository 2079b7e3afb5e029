"""Turn a folder's documents into a training mix.

``STAGES`` lists the steps in order. Each takes the session, the documents the
step before kept and the data folder, and returns documents with the same
columns; the last adds how often a document enters the mix. ``run`` writes
every step's result to the shared checkpoint folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.contamination import find_benchmark_passages
from barsmith.llm.jobs import cycled_weights, word_count
from barsmith.llm.mixing import mix_sources
from barsmith.llm.secrets import scan_secrets, train_secret_model
from barsmith.llm.similar_texts import keep_one_of_each_group
from barsmith.llm.tables import stored
from barsmith.llm.toxicity import fit_toxicity, score_toxicity
from barsmith.plans.inputs import load


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled ones."""
    model = fit_toxicity(docs, load(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with similar word shingles."""
    return keep_one_of_each_group(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return find_benchmark_passages(docs, load(spark, sf_dir, "benchmark")).where(F.size("hits") == 0).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    scanned = scan_secrets(docs, train_secret_model())
    text = F.coalesce("masked", "row.text")
    changed = {"text": text, "n_chars": F.when(F.col("masked").isNull(), F.col("row.n_chars")).otherwise(F.length(text))}
    return scanned.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the mix; ``repeats`` says how often a document enters it, and those that never do go."""
    mixed = mix_sources(docs, cycled_weights(docs), word_count("text")).where("repeats > 0")
    return mixed.select(*(F.col(f"row.`{c}`") for c in docs.columns if c != "repeats"), "repeats")


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
