"""The text operators applied to a folder of tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import (
    clustering,
    decontaminate,
    exact_dedup,
    language,
    licenses,
    main_text,
    near_dedup,
    packing,
    personal_data,
    secrets,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another document's text, and which row of each group stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    docs = _table(spark, tables_dir, "documents")
    return docs.select("doc_id", licenses.scan_licenses().alias("found")).select("doc_id", "found.*")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    predicted = docs.select("doc_id", "held_out", language.identify(docs, model).alias("found"))
    return predicted.select("doc_id", "held_out", "found.*")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is taken from benchmark items."""
    return decontaminate.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share most of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of low quality, toxicity, and toxicity in otherwise good prose, for every document.

    The last category is what a quality filter would leave in the corpus.
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    labelled = docs.select("doc_id", "text").join(labels, "doc_id").select(
        "text",
        (1 - F.col("quality")).cast("int").alias("low_quality"),
        F.col("toxic").cast("int").alias("toxic"),
        (F.col("toxic") * F.col("quality")).cast("int").alias("toxic_prose"),
    )
    chain = toxicity.train(labelled, ["low_quality", "toxic", "toxic_prose"])
    rated = docs.select("doc_id", toxicity.rate_toxicity(docs, chain).alias("p"))
    return rated.select("doc_id", "p.*", (F.col("p.toxic") >= chain.thresholds[1]).alias("is_toxic"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 40 k-means centroids for every embedding."""
    return clustering.cluster_vectors(_table(spark, tables_dir, "embeddings"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its four main components, with unit variance."""
    return whitening.whiten_vectors(_table(spark, tables_dir, "embeddings"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_text(_table(spark, tables_dir, "pages"))
