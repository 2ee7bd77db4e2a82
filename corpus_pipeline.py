"""Prepare a training corpus: filter, de-duplicate, decontaminate, mask personal data and pack.

Each stage takes (spark, docs, base folder) and works on what the stage before it kept. All but
the last return the columns of ``documents``; the last returns token pieces placed in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.contextual_pii import mask_private
from tessera.llm.jobs import tokenizer_file
from tessera.llm.line_labels import fit_line_model, keep_good_documents
from tessera.llm.overlap_join import one_of_each
from tessera.llm.pattern_packing import pack_documents
from tessera.llm.template_leaks import without_leaks
from tessera.session import job_dir
from tessera.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the base rules and the line model."""
    return keep_good_documents(docs, fit_line_model(docs, read_table(spark, base, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group with 80 % of its five-word shingles in common."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_leaks(docs, read_table(spark, base, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with personal data masked."""
    return mask_private(docs)


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces placed in sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates), ("decontamination", decontamination),
          ("personal data", personal_data), ("packing", packing)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents``; each result is written to a new shared folder and read again."""
    folder = job_dir(spark, "corpus", fresh=True)
    docs = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
