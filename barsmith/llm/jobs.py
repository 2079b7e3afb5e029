"""Jobs that apply the text operators to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.collocations import mine_collocations
from barsmith.llm.contamination import find_benchmark_passages
from barsmith.llm.hyperminhash import find_near_duplicates
from barsmith.llm.importance import resample_by_importance
from barsmith.llm.licenses import find_licenses, train_license_model
from barsmith.llm.mixing import mix_sources
from barsmith.llm.page_text import extract_page_text
from barsmith.llm.quality_rules import apply_quality_rules
from barsmith.llm.repeated_passages import remove_repeats
from barsmith.llm.secrets import scan_secrets, train_secret_model
from barsmith.llm.similar_texts import group_similar_texts
from barsmith.llm.toxicity import fit_toxicity, score_toxicity
from barsmith.llm.whitening import whiten
from barsmith.plans.inputs import load


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return group_similar_texts(load(spark, data_dir, "documents"))


def run_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each document the words and items it shares with the benchmark."""
    docs, benchmark = load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    found = find_benchmark_passages(docs, benchmark, carry=["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def run_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, trained on four fifths of the labelled ones."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)), carry=["doc_id"])
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def word_count(text: str) -> Column:
    """Number of runs of characters other than blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in order with null last, the weights in turn.

    Ranks one row per source; the sources are a catalogue that a person keeps.
    """
    sources = docs.groupBy("source").count()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")).alias("weight"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source with weights 1, 2, 3 in turn, at most three epochs each."""
    docs = load(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(sized, cycled_weights(docs))
    taken = F.col("row.size") * F.col("repeats")
    return mixed.select("row.doc_id", "row.size", "source_size", "target", taken.alias("taken"), "row.source", "repeats")


def run_secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every credential candidate of all documents with the probability that it is a secret."""
    scanned = scan_secrets(load(spark, data_dir, "documents"), train_secret_model(), carry=["doc_id"])
    return scanned.select("row.doc_id", F.inline("findings")).select(
        "doc_id", "start", "end", "probability", (F.col("probability") >= 0.5).alias("is_secret")
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all documents and say which pass the quality rules."""
    judged = apply_quality_rules(load(spark, data_dir, "documents").select("doc_id", "text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("row.doc_id", *measures)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents the 100-byte passages that occur earlier in the corpus."""
    cut = remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "row.doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 85 % of the documents by their likeness to those labelled as good."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    return resample_by_importance(docs, labels.where("quality = 1"), carry=["doc_id"]).select("row.doc_id", "log_weight", "kept")


def run_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence notices in all documents with their families."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = find_licenses(docs, train_license_model(spark, docs))
    return found.select("row.doc_id", "paragraph", "family", "probability", "overlap")


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all web pages."""
    found = extract_page_text(load(spark, data_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def run_whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings; one row for each vector and component."""
    white = whiten(load(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    parts = white.select("*", F.posexplode("whitened").alias("place", "value"))
    return parts.select(
        "row.vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", "place").alias("explained"),
        "identity_error",
    )


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the best phrases of two to four words of each language in all documents."""
    return mine_collocations(load(spark, data_dir, "documents"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by their four-word shingles; one document of each group is kept."""
    found = find_near_duplicates(load(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
