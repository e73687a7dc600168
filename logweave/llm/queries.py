"""Ready-made jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

They run an operator of this package with its production settings over a whole table and reduce long
values (texts, token ids, lists) to counts and digests that are easy to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.decontamination import contamination
from logweave.llm.infilling import fill_in_middle, restore
from logweave.llm.katz import katz_scores
from logweave.llm.language import identify_language
from logweave.llm.manifest import fold as fold_proof
from logweave.llm.manifest import leaf_digest, merkle_manifest, siblings
from logweave.llm.near_duplicates import near_duplicates
from logweave.llm.neighbours import best_matches
from logweave.llm.packing import pack
from logweave.llm.pages import extract_main_text
from logweave.llm.repeated_text import remove_repeats
from logweave.llm.repetition import quality_rules
from logweave.llm.resampling import resample
from logweave.llm.toxicity import toxicity
from logweave.session import materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by its id; rows without an id belong to part 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def tokenizer_file() -> str:
    """The rank file of the byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = fold("doc_id", 4) == 2
    # Stored once for the passes of the training; planned as a shuffle, as the labels grow with the corpus.
    labelled = materialize(docs.where(~held_out).select("doc_id", "text").join(labels.hint("merge"), "doc_id")
                           .select("text", "toxic"), "labelled-texts")
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity("text", labelled).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark phrases, and which items they come from."""
    found = contamination("text", table(spark, folder, "benchmark")).alias("found")
    return (table(spark, folder, "documents").select("doc_id", found)
            .select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), "found.contaminated"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    return (table(spark, folder, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document and whether it is the one to keep."""
    return near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed training sequences."""
    return (pack(table(spark, folder, "documents"), tokenizer_file())
            .select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also occurs elsewhere in strings of 400 bytes, and a digest of the rest."""
    return (remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                    F.sha2("repeats.kept", 256).alias("kept_sha256")))


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Four fifths of the documents, drawn by how much they resemble the ones labelled as good."""
    docs = table(spark, folder, "documents")
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return resample(docs, docs.select("doc_id", "text").join(good.hint("merge"), "doc_id").select("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    found = identify_language(docs, ~held_out).alias("found")
    return (docs.select("doc_id", held_out.alias("held_out"), found)
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length and repetition measures of each document, and whether it passes the quality rules."""
    return table(spark, folder, "documents").select("doc_id", quality_rules("text").alias("q")).select("doc_id", "q.*")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under a model of nine tenths of the corpus."""
    docs = table(spark, folder, "documents")
    scores = katz_scores(docs, fold("doc_id", 10) != 0)
    return scores.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for each document, and whether it still holds after line feeds were lost in half of them."""
    docs = table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    harmed = F.when(fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", leaf_digest([F.col(c) for c in (*fields, "text")]).alias("leaf"),
                         leaf_digest([*(F.col(c) for c in fields), harmed]).alias("found"))
    proven = merkle_manifest(leaves).withColumn("folded_root", fold_proof(F.col("row.found"), F.col("proof")))
    return proven.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of each document, with digests of the example and of the text rebuilt from it."""
    docs = table(spark, folder, "documents").select("doc_id", fill_in_middle("text", "doc_id").alias("fim"))
    return docs.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars", F.sha2("fim.output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one, among all others."""
    return best_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
