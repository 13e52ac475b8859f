"""The corpus operators applied to the tables of a folder, with the parameters of a full run.

Each query reads whole tables and adds digests, so that results stay small and
can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm import (
    chat_format, conversation_repair, importance_resampling, language_id, mixing, ngram_join, packing, personal_data, quality_classifier,
    quality_rules, secret_scan, vector_search, warc,
)
from vaultweave.llm.spans import count_of, span_list
from vaultweave.llm.tables import read, stored
from vaultweave.session import work_dir


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document; the digest covers the kinds that need no context."""
    found = personal_data.find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s.kind.isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", spans.alias("personal_data")).select(
        "doc_id", *(count_of(spans, k).alias(f"n_{k}") for k in personal_data.BASE_KINDS), _sha256(span_list(base)).alias("base_sha256"),
        span_list(spans).alias("spans"), *(count_of(spans, k).alias(f"n_{k}") for k in ("iban", "ssn")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the greatest inner products."""
    vectors = vector_search.whole_numbers(read(spark, folder, "embeddings"))
    return vector_search.search(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; of the ids, their checksums."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read(spark, folder, "documents"), path).drop("ids")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of documents that share three quarters of their 5-word n-grams."""
    return ngram_join.link_similar(read(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document, sources weighing 3, 1, 2 in turn."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, (3, 1, 2)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back from what was formatted."""
    chats = chat_format.format_chats(turns)
    read_back = chat_format.read_turns(F.col("formatted"))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select("*", read_back.alias("_turns"), chat_format.learned_text(F.col("segments")).alias("_learned")).select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), _sha256(lines).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"), _sha256(F.col("_learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document; the digest covers the known forms."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s.kind.isin(*secret_scan.KNOWN_KINDS))
    return found.select("doc_id", *(count_of(spans, k).alias(f"n_{k}") for k in secret_scan.KNOWN_KINDS),
                        _sha256(span_list(base)).alias("base_sha256"), span_list(spans).alias("spans"), count_of(spans, "random").alias("n_random"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back, equal payloads stored once."""
    archive = work_dir(spark, "archive")
    warc.write_pages(read(spark, folder, "pages"), archive)
    # Linking reads the records twice; the archives need to be read once only.
    captures = warc.assemble_captures(stored(warc.read_records(spark, archive, payloads=False)))
    # A revisit has no payload of its own; a response's is measured as it was read.
    answer, whole = F.col("answer"), F.col("answer.record_type") != "revisit"
    noted = F.regexp_extract("metadata.fields", r"payload-length: ([0-9]+)", 1).cast("long")
    page = lambda urn: F.regexp_extract(urn, r"^urn:page:(-?[0-9]+)$", 1).cast("long")
    return captures.select(
        page(F.col("capture_id")).alias("page_id"), F.when(whole, answer.payload_bytes).otherwise(noted).alias("payload_bytes"),
        F.when(whole, answer.payload_digest).otherwise(answer.declared_digest).alias("payload_digest"), answer.record_type.alias("record_type"), page(answer.refers_to).alias("refers_to"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality_rules.judge(read(spark, folder, "documents")).drop("removed_lines")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.learn_languages(docs.where(~F.col("held_out")))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labelled ones."""
    docs, held_out = read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_classifier.learn_quality(docs, read(spark, folder, "labels").where(~held_out))
    return quality_classifier.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts in their words."""
    return importance_resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repair_digests(turns: DataFrame, every: DataFrame) -> DataFrame:
    """The faults and cheapest repair of each conversation; of the repaired turns, a digest."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    return conversation_repair.repair_conversations(turns, every).withColumn("repaired_sha256", _sha256(lines)).drop("repaired")
