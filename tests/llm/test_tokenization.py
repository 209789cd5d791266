"""Tests that prefix-search BPE encoding produces the same token IDs as applying the merges in order."""

import hashlib
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from hearthmark.llm import queries
from hearthmark.llm.bpe import BytePairModel
from hearthmark.llm.ragged import Ragged
from hearthmark.llm.tokenization import (
    PLAIN_LETTERS,
    decode_documents,
    encode_documents,
    load_tokenizer,
)
from tests.compare import rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    library_ids,
    library_tokenizer,
    vocabulary,
)
from tests.made_up import read_rows

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    tokenizer = load_tokenizer(vocabulary(name))
    reference = library_tokenizer(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_lists().to_pylist() == expected
    assert tokenizer.decode(token_ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_edge_case_texts_match_reference(name):
    assert_matches_reference_tokenizer(name, [text or "" for text in EDGE_CASE_TEXTS])


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=100, derandomize=True)
@given(
    strategies.lists(strategies.text() | strategies.text("ab's .,<|É\n1"), max_size=5)
)
def test_arbitrary_texts_match_reference(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_all_fast_path_letters_match_reference():
    letters = re.findall(f"[{PLAIN_LETTERS}]", "".join(map(chr, range(0xD800))))
    assert_matches_reference_tokenizer(
        VOCABULARIES[0], [" ".join(f"{a}{b}!" for a, b in pairwise(letters))]
    )


@pytest.mark.parametrize("seed", range(10))
@pytest.mark.parametrize("count", [20, 600])
def test_random_merges_with_unreachable_tokens(seed, count):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = {}
    while len(merges) < 25:
        pair = rng.randrange(len(vocab)), rng.randrange(min(len(vocab), 6))
        if (symbols := vocab[pair[0]] + vocab[pair[1]]) not in vocab:
            merges[pair] = len(vocab)
            vocab.append(symbols)

    def apply_merges(tokens: list[int]) -> list[int]:
        while candidates := [
            (merges[pair], position)
            for position, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            merged_id, position = min(candidates)
            tokens = [*tokens[:position], merged_id, *tokens[position + 2 :]]
        return tokens

    words = sorted(rng.choices([0, 1], k=rng.randrange(30)) for _ in range(count))
    model = BytePairModel(
        {0: 0, 1: 1},
        [(*pair, merged_id) for pair, merged_id in merges.items()],
        len(vocab),
    )
    actual = model.encode(
        Ragged.from_lengths(np.concatenate(words).astype(int), list(map(len, words)))
    )
    assert actual.to_lists().to_pylist() == list(map(apply_merges, words))


def test_encodes_every_row_and_byte_level_round_trip_is_lossless(odd_docs, no_docs):
    input_rows = rows(odd_docs.select("doc_id", "text"))
    assert rows(encode_documents(odd_docs)) == [
        (doc_id, library_ids(text)) for doc_id, text in input_rows
    ]
    byte_vocab = vocabulary(VOCABULARIES[1])
    decoded_df = decode_documents(encode_documents(odd_docs, byte_vocab), byte_vocab)
    assert rows(decoded_df) == [(doc_id, text or "") for doc_id, text in input_rows]
    assert rows(decode_documents(encode_documents(no_docs))) == []


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = spark.sql(
        "FROM VALUES (1L, array(0, NULL, -5, 999999)), (2L, NULL) AS t(doc_id, token_ids)"
    )
    assert rows(decode_documents(encoded_df)) == [(1, "!"), (2, "")]


def test_round_trip_digests_match_reference(spark, small):
    def build_expected_row(doc: dict) -> tuple:
        token_ids = library_ids(doc["text"])
        texts = " ".join(map(str, token_ids)), library_tokenizer().decode(
            token_ids, skip_special_tokens=False
        )
        return (
            doc["doc_id"],
            len(token_ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert rows(queries.token_round_trip(spark, small)) == sorted(
        map(build_expected_row, read_rows(small, "documents"))
    )
