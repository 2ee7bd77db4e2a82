"""Runnable jobs over the tables of a training corpus: ``(spark, folder) -> DataFrame``.

``documents`` (doc_id, text, lang, ...), ``pages`` (page_id, url), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding) are Parquet tables in the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import block_repeats, contextual_pii, host_reputation, kd_shards, language_models, line_labels, notice_search, \
    overlap_join, pattern_packing, phrase_streams, spectral_whitening, suffix_repeats, template_leaks
from tessera.sources.tables import read_table


def tokenizer_file(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Host rules that hold whatever a host's reputation is.
HOST_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page's url; ``labels`` gives the quality of the pages with the same ids."""
    outcomes = read_table(spark, base, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return host_reputation.judge_urls(read_table(spark, base, "pages"), outcomes, HOST_RULES)


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, split by source, language and length."""
    docs = read_table(spark, base, "documents")
    dimensions = {"by_source": kd_shards.text_order("source"), "by_lang": kd_shards.text_order("lang"), "by_length": F.length("text")}
    return (kd_shards.kd_shards(docs, dimensions, shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts, base rules and the line model's verdict for every document."""
    docs = read_table(spark, base, "documents")
    model = line_labels.fit_line_model(docs, read_table(spark, base, "labels"))
    return line_labels.judge_lines(docs.select("doc_id", "text"), model).select("doc_id", "verdict.*")


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents with 85 % of their four-word shingles in common."""
    return overlap_join.near_duplicates(read_table(spark, base, "documents"), shingle=4, percent=85)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token pieces, placed in sequences of 4,096 tokens."""
    return pattern_packing.pack_documents(read_table(spark, base, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, as it stands or with exchanged values."""
    return (template_leaks.find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
            .drop("text_hash"))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return notice_search.search_notices(docs).select("doc_id", "licence.*")


def private_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by format, a digest of those spans, and all spans."""
    found = contextual_pii.find_private(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
                        contextual_pii.spans_text(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without passages of 20 words or more that occur earlier; the kept text as a digest."""
    found = block_repeats.remove_repeats(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """Every document without strings of 200 bytes or more that occur twice; the kept bytes as a digest."""
    found = suffix_repeats.remove_repeated_bytes(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by models that never see the quarter of the ids that is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, base, "documents")
    model = language_models.fit_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return (language_models.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of the documents."""
    return phrase_streams.collocations(read_table(spark, base, "documents"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding on the 16 leading components, one row a component."""
    found = spectral_whitening.whiten(read_table(spark, base, "embeddings"), offset=1_000_000)
    return (found.select("*", F.posexplode("whitened").alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                    F.col("explained")[F.col("place")].alias("explained"), "identity_error", "residual"))
