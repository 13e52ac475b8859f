"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it wrote, and works on all
of them: poor documents go, one of each group of near copies stays, personal
data is blacked out, sources are mixed to their weights, and what remains is
packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm import mixing, ngram_join, packing, personal_data, quality_rules
from vaultweave.llm.tables import read
from vaultweave.session import work_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as it is after a change of text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept, without their boilerplate lines."""
    return _recounted(quality_rules.clean(docs))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return ngram_join.drop_similar(docs)


def black_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _recounted(personal_data.redact(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One and a half times the words, shared by the sources' weights; a document may come twice."""
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, (3, 1, 2)))
    return mixing.take_copies(mixed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and their place in sequences of 2,048."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram join", keep_distinct),
    ("personal data", black_out),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` of ``folder``; each result is written to the shared work folder and read again."""
    docs = read(spark, folder, "documents")
    base = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
