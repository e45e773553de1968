"""Jobs over a folder of tables: each applies one operator to a whole table and returns its full result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import archive, attribution, codebooks, divergence, mixing, ngram, packing, pii, quality, repeats, simhash, site_style, topk
from tidewater.llm.shared import stored
from tidewater.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"


def vocabulary_path() -> str:
    """The encoder's ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of exact matches by kind, a digest of their places, and all spans as kind:start:end."""
    found = pii.personal_spans(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        """Spans as text, by kind in the order of ``pii.KINDS``, then by start."""
        kinds = F.array(*map(F.lit, pii.KINDS))
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("k"), s["start"], s["end"], s["kind"])))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(places(F.col("exact")), 256).alias("base_sha256"),
                        places(F.concat("exact", "added")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint (16 hexadecimal digits) and the smallest doc_id of its group."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words_per_shingle=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size, symbols, repetition, distance from its language, and whether it is kept."""
    return quality.quality_measures(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its place in the document and in a training sequence, with a checksum of its ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path(), 1024, with_ids=False)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its group, sampling rate and whether it is in the sample that meets the target shares."""
    return mixing.mixture(read_table(spark, tables_dir, "documents"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: what its record in the written web archive says of its payload."""
    records = archive.archive_pages(read_table(spark, tables_dir, "pages"))
    number = lambda name: F.substring_index(name, ":", -1).try_cast("long")
    return records.select(number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number(F.col("refers_to")).alias("refers_to"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others, on components in 64ths."""
    vectors = topk.whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return topk.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each line of each document, from one encoding of the whole text."""
    return attribution.section_tokens(read_table(spark, tables_dir, "documents"), vocabulary_path())


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    return site_style.main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them, by a checksum of the id, is held out from learning."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return ngram.score_documents(read_table(spark, tables_dir, "documents"), learn_from=fold != 2)


def vocabulary_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source of each language: its distance to every other source, and the terms it uses more than the language does."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them lie in 35-word passages that occur elsewhere too, and a digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: four bytes that stand for it, what they lose, the loss of all vectors of its label, and a digest of the codebooks."""
    codes, books = codebooks.compress(codebooks.scaled_vectors(read_table(spark, tables_dir, "embeddings")))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks.codebook_digest(books)).alias("codebooks_sha256"))
