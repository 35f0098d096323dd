"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import duplicates, mixing, packing, personal, quality
from stockyard.llm.samples import labelled_sample
from stockyard.llm.storage import stored
from stockyard.session import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects; it learns from the folder's labels."""
    model = quality.fit(*labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality"))
    return quality.passing_documents(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return duplicates.without_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind's name in place of personal data; `n_chars` follows the new text."""
    clean = personal.redact_documents(docs, personal.fitted(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by source weight, some of them twice, shuffled."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents table; returns the packed pieces with their token ids."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
