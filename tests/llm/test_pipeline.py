import json

import pytest
from pyspark.sql.functions import expr, length

import corpus_pipeline
from sheetfold.errors import StoreError
from sheetfold.scratch import stage
from tests.llm.corpus import assert_passes_through, make_corpus, prose
from tests.llm.test_quality import junk

BENCHMARK_ITEM = prose(1000, 30)
CLEAN_DOCS = [(i, prose(i, 20 + 40 * i)) for i in range(40)]
JUNK_DOCS = [(100 + i, junk(100 + i, 20 + 9 * i)) for i in range(30)]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[3][1]), (201, f"{CLEAN_DOCS[39][1]} kalo")]
CONTAMINATED_DOC = (202, f"{prose(202, 90)} {BENCHMARK_ITEM} {prose(203, 90)}")
# Fake password, used only for testing.
DOC_WITH_SECRET = (203, f"{prose(204, 300)} password=correct.horse.battery")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_corpus(
        spark,
        [*CLEAN_DOCS, *JUNK_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, DOC_WITH_SECRET],
    )
    labels_df = docs_df.filter("doc_id < 200").select(
        "doc_id", expr("int(doc_id < 100) AS quality")
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    make_corpus(spark, [(1, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_drops_bad_documents_redacts_secrets_and_keeps_clean_documents(
    spark, folder, tokenizer
):
    rows = corpus_pipeline.run(spark, folder).orderBy("doc_id").collect()
    redacted = (
        DOC_WITH_SECRET[0],
        DOC_WITH_SECRET[1].replace("correct.horse.battery", "[REDACTED]"),
    )
    assert [(row.doc_id, row.text) for row in rows] == [*CLEAN_DOCS, redacted]
    for row in rows:
        assert row.n_chars == len(row.text)
        assert row.token_ids == tokenizer.encode(row.text).ids


def test_resumes_from_failed_stage(folder, tmp_path, monkeypatch, capsys):
    applied_stages = []

    def make_filter_stage(name, condition):
        def apply(spark, docs, sf_dir):
            applied_stages.append(name)
            return docs.filter(condition)

        return name, apply

    argv = ["--data", folder, "--output", f"{tmp_path}/run [1]"]
    stages = [
        make_filter_stage("clean", "doc_id < 100"),
        make_filter_stage("even", "raise_error('stop') IS NULL"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.main(argv)
    stages[1] = make_filter_stage("even", "doc_id % 2 = 0")
    corpus_pipeline.main(argv)

    assert applied_stages == ["clean", "even", "even"]
    report = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(line["stage"], line["n_rows"]) for line in report] == [
        ("clean", 40),
        ("even", 20),
    ]


def test_rejects_resume_with_different_input(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    corpus_pipeline.run_stages(spark, folder, str(tmp_path))
    with pytest.raises(StoreError, match="holds a run over"):
        corpus_pipeline.run_stages(spark, f"{folder}/other", str(tmp_path))


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, folder, odd_docs, no_docs, name, apply
):
    added_cols = ["token_ids", "n_tokens"] if name == "bpe" else []
    result_df = stage(apply(spark, odd_docs, folder))
    assert_passes_through(result_df, odd_docs, added_cols)
    assert result_df.drop(*added_cols).dtypes == odd_docs.drop(*added_cols).dtypes
    assert result_df.drop(*added_cols).exceptAll(odd_docs.drop(*added_cols)).isEmpty()
    assert stage(apply(spark, no_docs, folder)).count() == 0
