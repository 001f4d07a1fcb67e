"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns what the next one reads:
documents with all their columns, and finally packed pieces. ``docs`` is a table
read from Parquet files, with the columns ``doc_id, text, lang`` and any others.

Stages decide about rows, not ids: rows that share a doc_id, or have none, are
kept or dropped each for itself. A row is recognised by its place in its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import decontaminate, exact_dedup, language, near_dedup, packing
from starlens.session import run_dir


def _identified(docs: DataFrame) -> DataFrame:
    """``doc_id, text, row``: the documents by an id of their own, and their other columns in ``row``.

    The new ids sort as the old ones do.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    return docs.select(F.struct("doc_id", place).alias("doc_id"), "text", F.struct("*").alias("row"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of identified ``docs`` whose id is not among the rejected ones."""
    return docs.select("doc_id", "row").join(rejected.select("doc_id"), "doc_id", "left_anti").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: null and empty texts, and those without letters.

    If no document names its language there is nothing to learn from, and all stay.
    Repeated rows are treated alike.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    return docs.where(language.identify(docs, model)["lang_pred"] != language.UNKNOWN)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: the one with the largest doc_id, any one of those if it repeats.

    Null texts count as empty, so one of all null and empty texts stays.
    """
    docs = _identified(docs)
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near-duplicates, chosen like that of exact copies.

    Texts without words, null and empty ones too, all stay.
    """
    docs = _identified(docs)
    return _without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are taken from benchmark items to a notable part, each repeated row too.

    Null and empty texts stay, and so does everything if the benchmark is empty.
    """
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    docs = _identified(docs)
    return _without(docs, decontaminate.benchmark_hits(docs, benchmark).where("contaminated"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences.

    Null texts count as empty and, like them, give one closing token. Repeated rows are packed each.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("benchmark passages", benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is stored in the session's checkpoint folder."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
