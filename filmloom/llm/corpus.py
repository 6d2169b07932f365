"""Corpus table readers, fold assignment and bounded sampling of labelled documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from filmloom.frames import estimate_size_bytes
from filmloom.llm.arrays import text_or_empty
from filmloom.storage.scratch import materialize

# A file in this size range benefits from several tasks but usually has only one row group.
_UNSPLITTABLE_BYTES = range(2**22, 2**27)
_SAMPLE_TASKS = 8


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it is one small file."""
    documents = read_table(spark, corpus_dir, "documents")
    if (
        estimate_size_bytes(documents) in _UNSPLITTABLE_BYTES
        and len(documents.inputFiles()) == 1
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build the composite key ``document``, which distinguishes texts with null or equal ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    max_share: float = 1.0,
) -> DataFrame:
    """Return a stratified training sample with ``doc_id``, ``text``, ``label`` and ``weight``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. For each label,
    whole documents are sampled in id hash order until the sample reaches ``max_documents``,
    ``max_bytes`` of text or the fraction ``max_share``. ``weight`` is the number of documents that
    each sampled document represents.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = labels.groupBy("label").agg(count("*").alias("total"))
    hashed = labels.withColumn("draw", pmod(xxhash64("doc_id"), lit(2**53)) / 2**53)
    # Broadcast one row per label. Prefilter to the lowest hashes to keep the window input small.
    candidates = hashed.join(broadcast(label_counts), "label").filter(
        f"draw * total < {max_documents + 500}"
    )
    label_window = Window.partitionBy("label")
    cumulative_window = label_window.orderBy("draw").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sampled_ids = candidates.withColumn(
        "place", count("*").over(cumulative_window)
    ).filter(f"place <= least({max_documents}, ceil(total * {max_share}))")
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    texts = texts.join(broadcast(sampled_ids), "doc_id")
    bytes_before = F.sum(octet_length("text")).over(cumulative_window) - octet_length(
        "text"
    )
    sample = texts.withColumn("before", bytes_before).filter(col("before") < max_bytes)
    weight = (col("total") / count("*").over(label_window)).alias("weight")
    return materialize(
        sample.select("doc_id", "text", "label", weight).repartition(_SAMPLE_TASKS)
    )
