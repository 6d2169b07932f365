"""Queries that run each operator on a full corpus and return compact results for comparison.

Each function takes a Spark session and a directory containing the ``documents``, ``embeddings``,
``pages``, ``benchmark`` and ``labels`` tables. Large outputs, such as texts and token IDs, are
returned as digests.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, lpad

from filmloom.llm import stages
from filmloom.llm.corpus import document_key, in_fold, read_documents, read_table
from filmloom.llm.decontamination import find_contamination
from filmloom.llm.language_id import fit_language_identifier
from filmloom.llm.neighbours import find_nearest_neighbours
from filmloom.llm.pii import find_personal_data, group_spans_by_document
from filmloom.llm.pii_labelers import PATTERNS
from filmloom.llm.repeats import find_repeated_passages, remove_repeats
from filmloom.llm.simhash import cluster_by_simhash
from filmloom.llm.text_scores import score_texts
from filmloom.llm.toxicity import fit_toxicity_model
from filmloom.llm.warc import read_warc, write_warc
from filmloom.storage.scratch import new_scratch_folder


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the five nearest embeddings by cosine similarity for every 50th vector ID."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    return stages.tokenize(
        spark, read_documents(spark, corpus_dir), corpus_dir
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return contaminated documents with the matching benchmark item and the amount of overlap."""
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return find_contamination(read_documents(spark, corpus_dir), benchmark)


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize the PII spans in each document.

    Returns counts and a digest of the strict spans, plus all spans as ``kind:start:stop``.
    """

    def format_spans_sql(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.stop)))"

    documents = read_documents(spark, corpus_dir)
    spans_by_document = group_spans_by_document(find_personal_data(documents))
    strict_spans_sql = "coalesce(filter(spans, s -> s.is_strict), array()) AS strict"
    keyed = documents.select("doc_id", document_key())
    per_document = keyed.join(spans_by_document, "document", "left").selectExpr(
        "*", strict_spans_sql
    )
    kinds = [pattern.kind for pattern in PATTERNS if pattern.is_strict]
    return per_document.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(strict, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql('strict')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = read_documents(spark, corpus_dir)
    held_out = in_fold(2, folds=4)
    prediction = fit_language_identifier(documents.filter(~held_out)).identify("text")
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("it")
    ).selectExpr(
        "doc_id",
        "held_out",
        "it.language AS lang_pred",
        "it.confidence AS score",
        "it.cross_entropy",
        "it.rejected",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels from training."""
    documents = read_documents(spark, corpus_dir)
    held_out = in_fold(0, folds=5)
    model = fit_toxicity_model(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    score = model.score("text").alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out 20% of the documents from training."""
    held_out = in_fold(1, folds=5)
    scores = score_texts(read_documents(spark, corpus_dir), is_training=~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize the removal of repeated 400-byte substrings from each document.

    Returns removal counts and a digest of the remaining bytes. ``n_repeated_words`` counts the
    words in repeated passages longer than 50 words. These passages are reported regardless of byte
    length, but are removed only where a repeated 400-byte substring covers them.
    """
    documents = read_documents(spark, corpus_dir)
    passages = find_repeated_passages(documents, words=51).selectExpr(
        "doc_id",
        "aggregate(passages, 0L, (n, it) -> n + it.stop - it.start) AS n_repeated_words",
    )
    digests = remove_repeats(documents, length=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    return digests.join(passages, "doc_id", "left").fillna(0, "n_repeated_words")


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each page's record metadata."""
    warc_dir = new_scratch_folder(spark, "warc")
    write_warc(
        read_table(spark, corpus_dir, "pages"), warc_dir, captured_at=datetime.now(UTC)
    )
    records = read_warc(spark, warc_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its near-duplicate cluster.

    Clusters are connected components of documents linked by a Hamming distance of at most 2.
    """
    clusters = cluster_by_simhash(
        read_documents(spark, corpus_dir), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
