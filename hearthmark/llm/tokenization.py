"""Encode texts to token ids and decode them, matching the output of the ``tokenizers`` library.

That library is only used to normalise and pre-tokenize text outside the fast path. Token ids come from
``bpe.BytePairModel``. There is no shuffle, and the only broadcast is the vocabulary, whose size is independent of
the input.
"""

import json
import os
from collections.abc import Iterator
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from hearthmark.llm.bpe import WORD_END, BytePairModel
from hearthmark.llm.ragged import Ragged
from hearthmark.llm.tasks import Columns, map_batches, map_contents, sanitize_text
from hearthmark.llm.words import Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Byte-level vocabularies map these bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_UNICODE_TO_BYTE = {
    **{byte: byte for byte in _PRINTABLE_BYTES},
    **dict(enumerate(_NON_PRINTABLE_BYTES, 256)),
}

# Normalizer and pre-tokenizer steps, in tokenizer.json format, that lowercase words and drop whitespace.
_LOWER_CASE_WORDS = (
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
    [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
)
# Latin, Greek, Cyrillic, kana, Han and Hangul letters that are unchanged by NFC and stable across Unicode versions.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-ҁぁ-ゖァ-ヺ一-龥가-힣"
# ASCII punctuation, excluding characters that can start a contraction or a special token.
_PLAIN_PUNCTUATION = '!"#$%&()*+,-./:;=>?@[\\]^_`{|}~'
_PLAIN_CHUNK_PATTERN = rf"^[{PLAIN_LETTERS}]*[!-&(-/:;=-@\[-`{{-~]*$"
# This byte never occurs in UTF-8, so it distinguishes a special token from a word with the same text.
_SPECIAL_TOKEN_MARKER = b"\xff"


class Tokenizer:
    """Batch tokenizer for byte-level BPE vocabularies, with or without an end-of-word suffix."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or decoder not in (None, "ByteLevel")
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._specials = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token for token, token_id in {**vocab, **self._specials}.items()
        }
        self.size = max(id_to_token) + 1
        self.id_type = "<u2" if self.size <= 2**16 else "<u4"

        alphabet = {
            byte: vocab[chr(codepoint)] for codepoint, byte in _UNICODE_TO_BYTE.items()
        }
        if suffix:
            alphabet |= {
                byte + WORD_END: vocab[chr(codepoint) + suffix]
                for codepoint, byte in _UNICODE_TO_BYTE.items()
            }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._model = BytePairModel(
            alphabet, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], self.size
        )
        self._suffix = suffix or ""

        self._preparation = json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        )
        normalizer = config["normalizer"] or {}
        pre_tokenizer = config["pre_tokenizer"]
        steps = normalizer.get("normalizers"), pre_tokenizer.get("pretokenizers")
        self._by_chunk = steps == _LOWER_CASE_WORDS and all(
            regex.fullmatch(r"<\S+", token) for token in self._specials
        )

        self._joins_bytes = decoder == "ByteLevel"
        tokens = (id_to_token.get(token_id, "") for token_id in range(self.size))
        self._spellings = pa.array(
            [
                (
                    _token_to_bytes(token)
                    if self._joins_bytes and token not in self._specials
                    else token.encode()
                )
                for token in tokens
            ]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text to token ids. No special tokens are added, but any in the text map to their ids."""
        if not self._by_chunk:
            return self._encode_words(self._words_of_any(texts))
        chunks = Words.of(texts)
        is_plain = pc.match_substring_regex(chunks.distinct, _PLAIN_CHUNK_PATTERN)
        plain_idx = pc.indices_nonzero(is_plain)
        other_idx = pc.indices_nonzero(pc.invert(is_plain))
        words = [
            _split_plain_chunks(chunks.distinct.take(plain_idx)),
            self._words_of_any(chunks.distinct.take(other_idx)),
        ]
        inverse_order = np.argsort(
            np.concatenate([plain_idx, other_idx]), kind="stable"
        )
        return chunks.numbers.expand(
            self._encode_words(pa.concat_arrays(words)).take(inverse_order)
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to text. If the vocabulary has no decoder, tokens are joined with spaces."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < self.size))
        tokens = pa.LargeListArray.from_arrays(
            valid_ids.offsets, self._spellings.take(valid_ids.values)
        )
        if not self._joins_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in joined], pa.string()
        )

    def spelling_order(self) -> np.ndarray:
        """Return all ids sorted lexicographically by token, with end-of-word tokens last."""
        table = pa.table(
            {
                "ends": pc.ends_with(self._spellings, self._suffix),
                "spelling": self._spellings,
            }
        )
        return pc.sort_indices(
            table, [("ends", "ascending"), ("spelling", "ascending")]
        ).to_numpy()

    @cached_property
    def _splitter(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._preparation)

    def _words_of_any(self, texts: pa.Array) -> pa.ListArray:
        normalizer = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        special_pattern = regex.compile(r"(\L<names>)", names=list(self._specials))

        def pre_tokenize(text: str) -> Iterator[bytes]:
            for i, part in enumerate(
                special_pattern.split(text) if self._specials else [text]
            ):
                if i % 2:
                    yield _SPECIAL_TOKEN_MARKER + part.encode()
                elif part:
                    normalized = normalizer.normalize_str(part) if normalizer else part
                    yield from (
                        _token_to_bytes(word)
                        for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    )

        return pa.array(
            [list(pre_tokenize(text)) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    def _encode_words(self, word_lists: pa.ListArray) -> Ragged:
        words = Words.from_lists(word_lists)
        order = pc.sort_indices(words.distinct).to_numpy()
        word_bytes = Ragged.from_bytes(words.distinct.take(order))
        symbols = word_bytes.values.astype(np.int16)
        if self._suffix:
            symbols[word_bytes.offsets[1:][word_bytes.lengths > 0] - 1] += WORD_END
        encoded = self._model.encode(Ragged(symbols, word_bytes.offsets))

        special_ids = np.array(list(self._specials.values()), np.int32)
        lookup_table = encoded.followed_by(
            Ragged.from_lengths(special_ids, np.ones_like(special_ids))
        )
        word_to_row = np.empty(len(order), np.int64)
        word_to_row[order] = np.arange(len(order))
        for row, token in enumerate(self._specials, len(order)):
            word_to_row[
                pc.indices_nonzero(
                    pc.equal(words.distinct, _SPECIAL_TOKEN_MARKER + token.encode())
                )
            ] = row
        return Ragged(word_to_row[words.numbers.values], words.numbers.offsets).expand(
            lookup_table
        )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _split_plain_chunks(chunks: pa.Array) -> pa.ListArray:
    """Lowercase each chunk and split it into two words: its letters and its trailing punctuation."""
    lowercased = pc.utf8_lower(chunks)
    chunk_bytes = Ragged.from_bytes(lowercased)
    prefix_len = pc.binary_length(
        pc.ascii_rtrim(lowercased, _PLAIN_PUNCTUATION)
    ).to_numpy()
    parts = Ragged.from_lengths(
        chunk_bytes.values,
        np.column_stack([prefix_len, chunk_bytes.lengths - prefix_len]).ravel(),
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(parts) + 1, 2, dtype=np.int32), parts.to_bytes()
    )


@cache
def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``tokenizer.json`` file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    return Tokenizer(
        json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
    )


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the tokenizer so executors do not need access to the vocabulary file."""
    return spark.sparkContext.broadcast(load_tokenizer(path))


def encode_documents(
    docs: DataFrame, vocab_path: str | None = None, *, decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of the full ``text``, optionally with the ``decoded`` text of those ids.

    Each input row produces one output row, including duplicates and rows with a null id. Null and empty texts have no
    tokens. Runtime is linear in both text and word length. Other columns are ignored, and empty input produces empty
    output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, vocab_path)

    def encode(texts: pa.Array) -> Columns:
        ids = tokenizer.value.encode(texts)
        return (
            [ids.to_lists(), tokenizer.value.decode(ids)]
            if decoded
            else [ids.to_lists()]
        )

    result_schema = (
        "token_ids array<int>, decoded string" if decoded else "token_ids array<int>"
    )
    return map_contents(
        docs.select("doc_id", sanitize_text("text")), encode, result_schema
    )


def decode_documents(encoded_df: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of ``token_ids``. Null lists give ""; null/unknown ids are skipped."""
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, vocab_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            id_lists = batch["token_ids"]
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ids = Ragged.from_lengths(
                id_lists.flatten().fill_null(-1).to_numpy(), lengths
            )
            yield [batch["doc_id"], tokenizer.value.decode(ids)]

    return map_batches(
        encoded_df.select("doc_id", "token_ids"),
        decode,
        "doc_id bigint, decoded string",
    )
