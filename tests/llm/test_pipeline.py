import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_bpe import encode_with_reference
from wardscore import cli
from wardscore.llm import queries
from wardscore.sources.store import Store


def make_documents_with_metadata(spark, rows):
    return documents(spark, rows).select(
        "*", lit("en").alias("lang"), length("text").cast("long").alias("n_chars")
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # This token is a dummy value, not a real credential.
    text_with_secret = f"{prose(8)} token=0123456789abcdef0123"
    rows_with_signature = [
        (doc_id, f"{prose(doc_id)}\nSent from phone {doc_id}") for doc_id in range(1, 5)
    ]
    rows = [
        *rows_with_signature,
        (5, "spam " * 50),
        (6, prose(6)),
        (7, prose(6)),
        (8, text_with_secret),
    ]
    make_documents_with_metadata(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    expected_texts = {
        1: rows_with_signature[0][1],
        8: f"{prose(8)} token=[REDACTED]",
    } | {doc_id: prose(doc_id) for doc_id in (2, 3, 4, 6)}
    cleaned_df = Store(spark, f"{tmp_path}/out").scan("secret_scans")
    assert_rows(
        cleaned_df,
        [(doc_id, text, "en", len(text)) for doc_id, text in expected_texts.items()],
    )
    token_counts = collect_rows(packed_df.groupBy("doc_id").sum("length"))
    assert dict(token_counts) == {
        doc_id: len(encode_with_reference(text)) + 1
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("name", ["line_dedup", "secret_scans"])
def test_rewriting_stages_preserve_edge_case_rows_and_extra_columns(spark, name):
    docs_df = with_conflicting_columns(
        make_documents_with_metadata(spark, make_edge_case_rows()),
        "row",
        "n_lines_dropped",
        "findings",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(result_df, collect_rows(docs_df))


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_with_metadata(spark, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_each_operator_is_a_subcommand(spark, sample_dir, tmp_path):
    assert len(cli.discover_jobs([queries])) == 10
    cli.main(["--save", f"{tmp_path}/found", "secret_findings", sample_dir], [queries])
    assert (
        spark.read.parquet(f"{tmp_path}/found").count()
        == Store(spark, sample_dir).scan("documents").count()
    )
