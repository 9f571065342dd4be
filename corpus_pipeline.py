"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept.  :func:`run` writes each stage's result to the cluster's
shared folder, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraglens.llm.jobs import vocabulary_path
from fraglens.llm.mixing import mixed_documents
from fraglens.llm.near_duplicates import without_near_duplicates
from fraglens.llm.packing import packed_pieces
from fraglens.llm.passages import without_repeated_passages
from fraglens.llm.quality import good_documents
from fraglens.llm.storage import read_documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the quality rules of their language and source."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds already."""
    return without_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay all tokens into sequences of 1,024 with the sources evenly mixed."""
    pieces = packed_pieces(docs, vocabulary_path(), carry=["doc_id", "source"])
    return pieces.select("row.*", "sequence_id", "offset", "start", "length", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_passages),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return STAGES[-1][1](spark, docs, tables_dir)
