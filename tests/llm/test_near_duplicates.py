"""Tests for near-duplicate groups against an all-pairs reference, and for the set sketch's theoretical properties."""

import random
from itertools import combinations

import numpy as np
import pytest

from hearthmark.llm import near_duplicates, queries
from hearthmark.llm.components import Components
from hearthmark.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from hearthmark.llm.ragged import Ragged
from hearthmark.llm.set_sketch import JointEstimate, merge, sketch
from hearthmark.operators import skew
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.made_up import read_rows


def compute_reference_groups(texts: dict[int, str | None]) -> list[tuple]:
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for doc_id, w in words_by_doc.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (overlap := len(shingles[a] & shingles[b])) and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def make_edge_case_texts() -> dict[int, str | None]:
    """Build texts covering threshold ties, a long transitive chain, edited copies and a dominant shared passage."""
    rng = random.Random(1)
    chain = prose(1, 600)
    base = prose(2, 120)
    passage = prose(3, 80)
    word_lists = [
        prose(4, 104),
        prose(4, 79),
        prose(5, 104),
        prose(5, 78),
        ["Two", "words"],
        ["two", "WORDS"],
        ["É"],
        ["é"],
    ]
    word_lists += [chain[start : start + 100] for start in range(0, 500, 12)]
    word_lists += [
        [word if rng.random() > i / 2000 else "x" + word for word in base]
        for i in range(150)
    ]
    word_lists += [passage + prose(100 + i, rng.randint(9, 40)) for i in range(200)]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-50, 10**6), len(texts)), texts))


def test_groups_match_reference_on_default_dataset(spark, usual):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(usual, "documents")}
    assert rows(
        queries.near_duplicate_groups(spark, usual)
    ) == compute_reference_groups(texts)


def test_edge_cases_match_reference_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    assert rows(
        find_near_duplicates(documents(spark, make_edge_case_texts().items()))
    ) == compute_reference_groups(make_edge_case_texts())


def test_prefix_filter_finds_pairs_between_later_bucket_members(spark):
    docs_df = documents(
        spark,
        enumerate(" ".join(prose(3, 80) + prose(i, 5 + i)) for i in range(10, 70)),
    )
    shingles = near_duplicates.shingle_sets(
        docs_df.toArrow()["text"].combine_chunks(), 5
    ).view("i8")
    shingles_df = spark.createDataFrame(
        enumerate(shingles.to_lists().to_pylist()),
        "doc_id bigint, shingles array<bigint>",
    )
    singletons = Components.of_no_links(spark)
    candidates = rows(
        near_duplicates._PrefixFilter(shingles_df, singletons, 65).with_all_others(
            singletons
        )
    )
    sizes = shingles.lengths
    assert (
        candidates
        == [
            (a, b)
            for a, b in combinations(range(60), 2)
            if 165 * 76 >= 65 * (sizes[a] + sizes[b])
        ]
        != []
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(
    spark, odd_docs, no_docs
):
    duplicates_df = documents(
        spark, [(50, EDGE_CASE_TEXTS[9].upper()), (None, EDGE_CASE_TEXTS[9])]
    )
    assert rows(drop_near_duplicates(odd_docs.union(duplicates_df))) == rows(
        odd_docs.union(duplicates_df.offset(1)).distinct()
    )
    assert rows(find_near_duplicates(no_docs)) == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 600))]
    components = Components.of_no_links(spark).with_links(
        spark.createDataFrame(edges, "first bigint, second bigint")
    )
    assert dict(components.roots.collect()) == dict.fromkeys(
        range(1, 200), 0
    ) | dict.fromkeys([*range(501, 600), 999], 500)


def compute_sketches(elements: np.ndarray) -> np.ndarray:
    return sketch(
        Ragged.from_lengths(elements.ravel(), [elements.shape[1]] * len(elements))
    )


@pytest.mark.parametrize("size", [4, 400])
def test_sketches_merge_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        0, 2**64, (300, 2 * size), np.uint64
    )
    base, overlapping, disjoint = (
        compute_sketches(elements[:, start : start + size])
        for start in (0, size // 4, size)
    )
    assert (
        merge(base, disjoint) == compute_sketches(elements)
    ).all() and not compute_sketches(elements[:, :0]).any()
    similar, dissimilar = (
        JointEstimate(base, other, np.full(300, size), np.full(300, size))
        for other in (overlapping, disjoint)
    )
    assert (
        similar.similarity().mean() == pytest.approx(0.6, abs=0.01)
        and similar.similarity().std() < 0.04
    )
    assert similar.may_reach(0.6).all() and not dissimilar.may_reach(0.6).any()
