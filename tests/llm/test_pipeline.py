"""Tests that each corpus pipeline stage removes only the documents it is meant to filter out."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stayledger.llm.queries import read_table
from tests.compare import collect_rows, collect_sorted_values
from tests.llm.corpus import random_prose, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOC_COUNT = 120


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    """Write input tables with clean documents, then non-alphabetic, low-quality, duplicate and contaminated ones."""
    rng = Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = random_prose(rng, 4)
    texts = [
        (random_prose(rng, 30, language), language)
        for language in ["north", "south"] * (CLEAN_DOC_COUNT // 2)
    ]
    texts += [(None, None), ("", "north"), ("12 34", None)]
    texts += [(random_prose(rng, 30).replace(" ", "### "), "north") for _ in range(30)]
    texts += [
        texts[0],
        (texts[1][0] + " Lami.", "south"),
        (f"{random_prose(rng, 30)} {benchmark_item}", "north"),
    ]
    rows = [
        (doc_id, text, language, None, len(text or ""))
        for doc_id, (text, language) in enumerate(texts)
    ]
    labels = [
        (doc_id, int("#" not in text)) for doc_id, text, *_ in rows[::2] if text
    ] + [(None, 1), (1, None)]
    table(spark, SCHEMA, rows + rows[5:7]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(0, benchmark_item)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_encodes_only_clean_documents(spark, tables_dir):
    encoded_df = corpus_pipeline.run(spark, tables_dir)
    assert collect_sorted_values(encoded_df, "doc_id") == list(range(CLEAN_DOC_COUNT))
    assert (
        encoded_df.filter(
            "decodes_exactly AND n_tokens = size(token_ids) AND n_tokens > 0"
        ).count()
        == CLEAN_DOC_COUNT
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables_dir, tmp_path, monkeypatch
):
    def run_filter_stages(**conditions: str):
        stages = [
            (name, lambda _, df, __, condition=condition: df.filter(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, tables_dir, str(tmp_path / "stages[1]"))

    failing_condition = "assert_true(doc_id < 0, 'forced stop') IS NULL"
    with pytest.raises(Exception, match="forced stop"):
        run_filter_stages(first="doc_id < 3", second=failing_condition)
    assert collect_sorted_values(
        run_filter_stages(first=failing_condition, second="doc_id > 0"), "doc_id"
    ) == [1, 2]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_table_with_column_collisions(
    spark, tables_dir, name, stage
):
    extra_columns = dict.fromkeys(
        ["score", "node", "text_key", "token_ids"], F.lit("x")
    )
    empty_df = (
        read_table(spark, tables_dir, "documents")
        .withColumns(extra_columns)
        .filter("doc_id < 0")
    )
    result_df = stage(spark, empty_df, tables_dir)
    assert not collect_rows(result_df)
    assert result_df.dtypes == empty_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
