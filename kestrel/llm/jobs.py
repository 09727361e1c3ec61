"""Jobs over the text tables: each applies one operator to its whole table.

Like every job of the library they take (spark, data_dir).  Tokenizer files come from the folder
named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import compression_quality, decontaminate, impact_search, language_crf, packing, passages, sections, simhash_links, token_files, warc, winnowing
from kestrel.llm.columns import free_name
from kestrel.session import scratch_path, short_lived_shuffles
from kestrel.sources import files

# A text is kept or called good from this chance on.
GOOD = 0.3


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, repeated payloads once, and list the records as read back."""
    return warc.archive_pages(files.read_table(spark, data_dir, "pages"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, to see which parts of a corpus cost most."""
    return sections.section_tokens(files.read_table(spark, data_dir, "documents"), word_tokenizer())


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the token ids of all documents in order and check what is read back."""
    stored = token_files.token_store(files.read_table(spark, data_dir, "documents"), word_tokenizer(), end_id=1)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents repeat from earlier ones."""
    return passages.repeated_passages(files.read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies, each named by its smallest doc_id."""
    found = simhash_links.near_duplicates(files.read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them never serves for learning."""
    docs = files.read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = language_crf.fit(docs.where(~held_out))
    return language_crf.with_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where training documents hold benchmark items."""
    return decontaminate.find_leaks(files.read_table(spark, data_dir, "documents"), files.read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents' tokens in training sequences of 4,096 and list the pieces with a checksum of their ids."""
    packed = packing.pack_documents(files.read_table(spark, data_dir, "documents"), word_tokenizer(), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far document fingerprints follow an edit of half the text."""
    return winnowing.edit_sensitivity(files.read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every 20th one, components rounded down to 64ths."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rounded = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = files.read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.when(finite, rounded).alias("vector"))
    found = impact_search.top_scores(vectors, vectors.where("id % 20 = 0"), k=20)
    return found.withColumnRenamed("id", "vec_id")


def quality_model(spark: SparkSession, data_dir: str) -> compression_quality.QualityModel:
    """The quality model learned from labelled documents; a fifth of them is left for checks."""
    labels = files.read_table(spark, data_dir, "labels").where(~in_fold(5, 0))
    return compression_quality.fit(files.read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    scored = compression_quality.with_score(files.read_table(spark, data_dir, "documents").select("doc_id", "text"), quality_model(spark, data_dir))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


# The stages of the corpus pipeline: each takes what the stage before it kept.


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents the quality model doesn't reject."""
    score = free_name("score", docs.columns)
    return compression_quality.with_score(docs, quality_model(spark, data_dir), score).where(F.col(score) >= GOOD).drop(score)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash_links.keep_one(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    path = scratch_path(spark, "passages")
    with short_lived_shuffles(spark):
        passages.repeated_passages(docs).write.parquet(path)
    return passages.without_passages(docs, spark.read.parquet(path))


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, files.read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of the remaining documents."""
    return packing.pack_documents(docs, word_tokenizer(), end_id=2)
