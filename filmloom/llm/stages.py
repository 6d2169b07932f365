"""Pipeline stages that turn raw documents into token IDs for training.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from filmloom.llm.bpe import ID_BYTES, BytePairCodec
from filmloom.llm.corpus import read_documents, read_table
from filmloom.llm.decontamination import decontaminate
from filmloom.llm.language_id import fit_language_identifier
from filmloom.llm.pii import mask_personal_data
from filmloom.llm.simhash import cluster_by_simhash
from filmloom.storage.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOKENIZER_FILE = "word_bpe_49k.json"


def load_default_codec() -> BytePairCodec:
    """Load the BPE codec from ``TOKENIZER_FILE`` in the ``$TOKENIZER_DIR`` directory."""
    return BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def run_stages(
    spark: SparkSession, corpus_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Run named stages on the corpus, materializing each result as Parquet in shared storage."""
    documents = read_documents(spark, corpus_dir)
    for _, stage in stages:
        documents = materialize(stage(spark, documents, corpus_dir), free_shuffles=True)
    return documents


def keep_known_languages(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language in the ``lang`` column.

    If no document has a language label, there is no training data, so all texts that contain a
    letter are kept.
    """
    identifier = fit_language_identifier(documents)
    if not identifier.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    return documents.filter(~identifier.identify("text")["rejected"])


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep all rows with the smallest ID in each SimHash cluster, plus rows with a null ID."""
    duplicates = materialize(
        cluster_by_simhash(documents).filter("doc_id != component_id").select("doc_id")
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return decontaminate(documents, read_table(spark, corpus_dir, "benchmark"))


def mask_pii(spark: SparkSession, documents: DataFrame, corpus_dir: str) -> DataFrame:
    """Mask PII in every text and recompute ``n_chars`` if present. Null texts remain null."""
    masked = mask_personal_data(documents)
    if "n_chars" not in masked.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(masked.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, documents: DataFrame, corpus_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens``, packed ``ids`` and ``decoded`` text."""
    encoded = documents.select(
        "doc_id", load_default_codec().round_trip("text").alias("coded")
    )
    return encoded.selectExpr(
        "doc_id", f"length(coded.ids) DIV {ID_BYTES} AS n_tokens", "coded.*"
    )
