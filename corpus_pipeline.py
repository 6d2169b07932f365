"""Corpus preprocessing: language filter, deduplication, decontamination, PII masking, tokenization."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.llm import stages

PIPELINE_STAGES = [
    ("language_id", stages.keep_known_languages),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("pii_masking", stages.mask_pii),
    ("bpe_tokenization", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tokens of each document in the directory ``sf_dir`` that passes all stages."""
    return stages.run_stages(spark, sf_dir, PIPELINE_STAGES)
