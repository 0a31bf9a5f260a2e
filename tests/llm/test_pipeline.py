"""End-to-end and per-stage tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from marginbook.sinks import materialize
from tests.llm.support import make_documents_df, edge_case_documents, run_sql
from tests.support import collect_values


def collect_doc_ids(df) -> set[int]:
    return {doc_id for (doc_id,) in collect_values(df, "doc_id")}


def test_pipeline_drops_rejected_documents_and_tokenizes_clean_ones(spark, sample_dir):
    def query_doc_ids(sql: str) -> set[int]:
        return set(run_sql(f"SELECT doc_id {sql}", sample_dir)["doc_id"].to_pylist())

    result_df = corpus_pipeline.run(spark, sample_dir)
    output_ids = collect_doc_ids(result_df)
    duplicate_ids = query_doc_ids(
        "FROM documents QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text)"
    )
    contaminated_ids = query_doc_ids(
        "FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    assert not output_ids & (duplicate_ids | contaminated_ids)
    for rejected_ids in (
        query_doc_ids("FROM labels WHERE quality = 0"),
        query_doc_ids("FROM labels WHERE toxic = 1"),
    ):
        assert len(output_ids & rejected_ids) <= 0.1 * len(rejected_ids)
    clean_ids = (
        query_doc_ids("FROM labels WHERE quality = 1 AND toxic = 0")
        - duplicate_ids
        - contaminated_ids
    )
    assert len(output_ids & clean_ids) >= 0.95 * len(clean_ids)
    assert result_df.where("n_tokens = size(ids) AND n_tokens > 0").count() == len(
        output_ids
    )


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_filters_preserve_schema(spark, sample_dir, rows):
    clean_docs = run_sql(
        "FROM documents JOIN labels USING (doc_id) WHERE quality > toxic", sample_dir
    )
    texts = clean_docs.sort_by("doc_id")["text"].to_pylist()[:5] if rows else []
    docs_df = materialize(
        make_documents_df(spark, [*rows, *((None, text) for text in texts)])
    )
    input_rows = set(collect_values(docs_df, *docs_df.columns))
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = stage(spark, docs_df, sample_dir)
        assert filtered_df.dtypes == docs_df.dtypes, name
        output_rows = set(collect_values(filtered_df, *filtered_df.columns))
        assert output_rows <= input_rows and set(texts) <= {
            row[1] for row in output_rows
        }, name
    assert tokenize(spark, docs_df, sample_dir).count() == docs_df.count()
