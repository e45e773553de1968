"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, and returns a DataFrame that is
written as Parquet and read again before the next one starts.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.jobs import VOCABULARY
from tidewater.llm.mixing import sample_mixture
from tidewater.llm.packing import pack_documents
from tidewater.llm.pii import redact_documents
from tidewater.llm.quality import keep_good_documents
from tidewater.llm.shared import stored
from tidewater.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or do not look like their language."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (four-word shingles, at most four differing bits)."""
    return drop_near_duplicates(docs, words_per_shingle=4, max_distance=4)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by placeholders."""
    return redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    return sample_mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), 1024)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
