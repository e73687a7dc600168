"""Prepare a document table for training: filter, deduplicate, decontaminate and pack it.

Each stage takes ``(spark, docs, folder)`` and works on everything that the stage before it kept.  All
stages but the last return the columns of ``documents``; ``run`` writes each result once as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.decontamination import contamination
from logweave.llm.near_duplicates import near_duplicates
from logweave.llm.packing import pack
from logweave.llm.queries import table, tokenizer_file
from logweave.llm.repeated_text import remove_repeats
from logweave.llm.repetition import quality_rules
from logweave.session import materialize, scratch_tables

#: Bytes of a string that may occur only once: a passage of fifty short words, or of thirty long ones.
REPEAT_BYTES = 160


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short (so also null texts) or repeat themselves."""
    return (docs.select(F.struct("*").alias("row"), quality_rules("text").alias("quality"))
            .where("quality.kept").select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one of equal rows; rows without an id stay."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 160 bytes that occur more than once out of the texts; no document is dropped."""
    cut = remove_repeats(docs.select(F.struct("*").alias("row")), "row.text", as_text=True, length=REPEAT_BYTES)
    rest = F.when(F.col("row.text").isNotNull(), F.col("repeats.kept"))
    new = {"text": rest, "n_chars": F.char_length(rest).cast("long")}
    return cut.select(*((new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more consists of benchmark phrases."""
    found = contamination("text", table(spark, folder, "benchmark"))
    return (docs.select(F.struct("*").alias("row"), found.alias("found"))
            .where("not found.contaminated").select("row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the remaining documents, packed into full training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        with scratch_tables(spark):
            docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"), keep=True)
    return docs
