"""Every operator of this package applied to whole tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.chats import rendered_chats
from fraglens.llm.encoding import decoded, encoded
from fraglens.llm.importance import resampled
from fraglens.llm.languages import fit, held_out, with_language
from fraglens.llm.mixing import mixed
from fraglens.llm.near_duplicates import near_duplicates
from fraglens.llm.packing import packed_pieces
from fraglens.llm.passages import cut_repeated_passages
from fraglens.llm.quality import quality_verdicts
from fraglens.llm.shards import sharded
from fraglens.llm.storage import read_documents
from fraglens.llm.suffixes import cut_repeated_strings
from fraglens.llm.vectors import top_neighbours, whole_vectors


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures and whether it passes the rules of its language and source."""
    docs = read_documents(spark, tables_dir)
    return quality_verdicts(docs, ["doc_id", "lang", "source"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_documents(spark, tables_dir), size=4, percent=80)


def _words_digest(text: Column) -> Column:
    """SHA-256 of the words joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")), 256)


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words or more from earlier documents are cut."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return cut_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed",
                                              _words_digest(F.col("row.text")).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of nearly equal bytes."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return sharded(docs, 16, ["doc_id"]).select("row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                                                "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in random order."""
    return mixed(read_documents(spark, tables_dir)).select("row.*", F.col("copy").alias("repetition"))


def conversation_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that is no snapshot of a longer one, rendered for training."""
    return rendered_chats(spark.read.parquet(f"{tables_dir.rstrip('/')}/conversations.parquet"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every vector whose id is divisible by 20."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    return top_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 1,024 tokens."""
    pieces = packed_pieces(read_documents(spark, tables_dir), vocabulary_path(), carry=["doc_id"])
    return pieces.select("row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return with_language(docs, model, ["doc_id"]).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def document_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once every string of 400 bytes that occurs twice is cut."""
    cut = cut_repeated_strings(read_documents(spark, tables_dir), carry=["doc_id"])
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    tokens = decoded(encoded(read_documents(spark, tables_dir), vocabulary_path(), ["doc_id"]), vocabulary_path())
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twentieth of the documents that most resembles the benchmark texts, with every document's weight."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return resampled(read_documents(spark, tables_dir), benchmark, carry=["doc_id"]).select(
        "row.doc_id", "n_features", "weight", "score", "rank", "n_words")
