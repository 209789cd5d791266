"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import corpus_pipeline
from hearthmark.llm.queries import read_corpus_table
from hearthmark.llm.tasks import materialize_table
from tests.compare import read_pandas_table, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, labels
from tests.llm.test_near_duplicates import compute_reference_groups
from tests.llm.test_packing import assert_valid_packing


def test_stage_outputs_on_default_dataset(spark, usual):
    docs_df = read_corpus_table(spark, usual, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_table(stage(spark, docs_df, usual))
        outputs.append(docs_df.toPandas())
    non_toxic, high_quality, deduplicated, plan = outputs
    assert all(
        list(output) == list(read_pandas_table(usual, "documents"))
        for output in outputs[:3]
    )

    ground_truth = read_pandas_table(usual, "labels")
    assert ground_truth.query("toxic == 1").doc_id.isin(non_toxic.doc_id).mean() <= 0.1
    assert (
        ground_truth.query("toxic == 0 and quality == 1")
        .doc_id.isin(high_quality.doc_id)
        .mean()
        >= 0.93
    )
    assert (
        ground_truth.query("quality == 0").doc_id.isin(high_quality.doc_id).mean()
        <= 0.2
    )
    assert sorted(deduplicated.doc_id) == [
        group[0]
        for group in compute_reference_groups(
            dict(zip(high_quality.doc_id, high_quality.text))
        )
        if group[3]
    ]
    assert_valid_packing(plan, list(zip(deduplicated.doc_id, deduplicated.text)))


def test_pipeline_handles_edge_cases(spark, odd_docs, tmp_path):
    odd_docs.union(odd_docs).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, [(None, 0, 1), (9, None, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_valid_packing(
        corpus_pipeline.run(spark, str(tmp_path)).toPandas(), [(9, EDGE_CASE_TEXTS[9])]
    )


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
