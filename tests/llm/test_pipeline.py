"""Test the pipeline end to end on a synthetic corpus with a case for each stage."""

import numpy as np
import pytest

import corpus_pipeline
from filmloom.llm.stages import load_default_codec
from filmloom.storage.scratch import materialize
from tests.llm.support import collect_by_id, generate_prose, with_conflicting_columns
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_prose(777, 25)


@pytest.fixture
def corpus(spark, tmp_path):
    create_df(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, corpus):
    texts = {
        doc_id: (generate_prose(doc_id, 90, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 30)
    }
    texts |= {
        100: (None, "north"),
        101: ("12 34", None),
        102: (generate_prose(0, 200, "east"), None),
        103: (texts[0][0].upper().replace(" ", "\n"), "north"),
        104: (f"{generate_prose(104, 40)} {BENCHMARK_ITEM}", "north"),
        105: (f"{generate_prose(105, 90)} kim@mail.example", "north"),
    }
    rows = [
        (doc_id, text, lang, None, text and len(text))
        for doc_id, (text, lang) in texts.items()
    ]
    docs_df = input_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows)
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [{100, 101, 102}, {103}, {104}, set()]
    ):
        before = collect_by_id(docs_df)
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_by_id(docs_df).keys() == before.keys() - dropped_ids

    masked_text = f"{generate_prose(105, 90)} [EMAIL]"
    assert collect_by_id(docs_df) == before | {
        105: before[105] | {"text": masked_text, "n_chars": len(masked_text)}
    }
    tokens_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, corpus)
    actual = collect_by_id(
        tokens_df.withColumn("words", load_default_codec().decode("ids", readable=True))
    )
    assert actual.keys() == before.keys()
    assert actual[105]["words"].endswith("[ email ] ")
    assert actual[105]["n_tokens"] == len(np.frombuffer(actual[105]["ids"], "<u4"))


def test_pipeline_handles_empty_corpus(spark, corpus):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{corpus}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus).count() == 0
