"""Tests for sequence packing: each token is packed once, capacity limits hold and utilization is near optimal."""

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from hearthmark.llm import queries
from hearthmark.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack_chunks,
)
from tests.compare import rows
from tests.llm.made_up import library_ids
from tests.made_up import read_rows


def assert_valid_packing(plan: pd.DataFrame, docs: list[tuple]) -> None:
    expected = Counter()
    for doc_id, text in docs:
        token_ids = np.array([*library_ids(text), 1], "<u4")
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected[
                -1 if doc_id is None else doc_id,
                chunk_index,
                4096 * chunk_index,
                len(chunk),
                zlib.crc32(chunk),
            ] += 1
    assert (
        Counter(plan.fillna(-1).iloc[:, :5].itertuples(index=False, name=None))
        == expected
    )
    end_offsets = plan.sort_values("offset").groupby("sequence_id").length.cumsum()
    assert (
        (end_offsets - plan.length - plan.offset) == 0
    ).all() and end_offsets.max() <= 4096


def test_packing_is_near_optimal_on_default_dataset(spark, usual):
    plan = queries.packed_documents(spark, usual).toPandas()
    assert_valid_packing(
        plan, [(doc["doc_id"], doc["text"]) for doc in read_rows(usual, "documents")]
    )
    assert plan.sequence_id.nunique() <= math.ceil(plan.length.sum() / 4096) + 1


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_valid_packing(
        queries.build_packing_plan(odd_docs).toPandas(),
        rows(odd_docs.select("doc_id", "text")),
    )
    assert rows(queries.build_packing_plan(no_docs)) == []


def test_best_fit_respects_token_chunk_and_attention_cost_limits():
    lengths = np.random.default_rng(0).geometric(0.05, 2000).clip(max=100)
    by_sequence = pd.Series(lengths).groupby(
        best_fit(lengths, Capacity(100, 6, 0.4, (1, 1, 1)))[0]
    )
    costs = by_sequence.apply(lambda chunk_lengths: (chunk_lengths**2).sum())
    assert by_sequence.sum().max() == 100 and by_sequence.size().max() == 6
    assert costs[by_sequence.size() > 1].max() <= 4000 < costs.max()


def test_best_fit_uses_weights_to_choose_between_feasible_sequences():
    # The last chunk fits in either sequence: [7] or [4, 4].
    lengths = np.array([7, 4, 4, 1])
    assert best_fit(lengths, Capacity(10, weights=(1, 0, 0)))[0].tolist() == [
        0,
        1,
        1,
        1,
    ]
    assert best_fit(lengths, Capacity(10, weights=(0, 0, 1)))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    with pytest.raises(ValueError, match="0 to 5 tokens"):
        best_fit(lengths, Capacity(5))


def test_sequence_ids_do_not_collide_across_shards_or_duplicate_rows(spark):
    chunks_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "0 AS piece", "1 + doc_id % 7 AS length"
    )
    packed_df = pack_chunks(
        chunks_df.withColumn("offset", chunks_df.piece), Capacity(10), shard_pieces=50
    )
    plan = packed_df.toPandas()
    assert len(plan) == 900 and plan.groupby("sequence_id").length.sum().max() == 10
    assert rows(packed_df) == rows(
        pack_chunks(chunks_df.repartition(3), Capacity(10), shard_pieces=50)
    )


def test_assembled_sequences_contain_each_chunk_at_its_offset(odd_docs):
    packed_df = pack_chunks(chunk_documents(odd_docs, 512), Capacity(512))
    sequences = {
        sequence_id: token_ids
        for sequence_id, token_ids, _ in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        assert (
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            == chunk.token_ids
        )
