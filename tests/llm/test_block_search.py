"""Tests that block search matches brute-force search and prunes blocks where possible."""

from math import inf, nan
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from hearthmark.llm import block_search, queries, queries_sql
from hearthmark.llm.block_search import TopKCandidates, Segment, nearest_vectors
from tests.compare import assert_tables_equal, rows
from tests.llm.made_up import table

SCHEMA = "vec_id bigint, embedding array<float>"


def run_reference_sql(embeddings):
    return (
        duckdb.connect()
        .register("embeddings", embeddings)
        .sql(queries_sql.NEAREST_EMBEDDINGS)
        .to_arrow_table()
    )


def test_nearest_embeddings_matches_reference_sql(spark, usual):
    expected = run_reference_sql(pd.read_parquet(Path(usual, "embeddings.parquet")))
    assert_tables_equal(queries.nearest_embeddings(spark, usual).toArrow(), expected)


def test_handles_ties_and_edge_case_vectors_across_query_and_segment_groups(
    spark, monkeypatch
):
    for name, value in {
        "SEGMENT_VECTORS": 70,
        "GROUP_QUERIES": 4,
        "LANE_SEGMENTS": 3,
    }.items():
        monkeypatch.setattr(block_search, name, value)
    ternary_vectors = (
        np.random.default_rng(0).integers(-1, 2, (700, 4)).astype(float).tolist()
    )
    edge_cases = {
        0: [0.0] * 4,
        50: None,
        100: [nan, 1.0],
        150: [],
        200: [1.0],
        3: [None],
        4: [-inf],
        5: [1e12, -0.001],
    }
    vectors = table(
        spark,
        [
            *(dict(enumerate(ternary_vectors)) | edge_cases).items(),
            (7, ternary_vectors[7]),
            (None, [9.0]),
        ],
        SCHEMA,
    )
    actual = nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5)
    assert_tables_equal(
        actual.toArrow(),
        run_reference_sql(vectors.select("vec_id", "embedding").toArrow()),
    )


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    vectors_df = table(spark, [(0, [1.0]), (1, [-0.5])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert rows(nearest_vectors(vectors_df, vectors_df.union(vectors_df), 5)) == [
        (0, 1, 1, -32768),
        (1, 1, 0, -32768),
    ]
    assert (
        rows(nearest_vectors(vectors_df, empty_df, 5))
        == rows(nearest_vectors(empty_df, vectors_df, 5))
        == []
    )


@pytest.mark.parametrize(("spread", "k"), [(1, 5), (99, 1), (99, 40)])
def test_search_is_exact_for_unclustered_vectors_across_segments(spread, k):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-spread, spread + 1, (3001, 8))
    top_k = TopKCandidates(np.arange(200), vectors[:200], k, skip_own=True)
    for ids in np.array_split(rng.permutation(len(vectors)), 2):
        top_k.search(Segment.build(ids, vectors[ids]))
    scores = vectors[:200] @ vectors.T - 10**9 * np.eye(200, len(vectors), dtype=int)
    assert (top_k.ids == np.argsort(-scores, kind="stable")[:, :k]).all()


@pytest.mark.parametrize("noise", [0, 3])
def test_prunes_most_blocks_for_clustered_vectors(noise):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-99, 99, (16, 32))
    vectors = centroids[rng.integers(16, size=4096)] + rng.integers(
        noise + 1, size=(4096, 32)
    )
    top_k = TopKCandidates(np.arange(50), vectors[:50], 5, skip_own=False)
    top_k.search(Segment.from_bytes(bytes(Segment.build(np.arange(4096), vectors))))
    assert (
        top_k.ids == np.argsort(-vectors[:50] @ vectors.T, kind="stable")[:, :5]
    ).all()
    assert top_k.blocks_scored < 0.25 * 50 * 128
