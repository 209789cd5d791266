"""Dictionary-encoded tokens for a batch of texts, so each distinct token is processed only once."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthmark.llm.ragged import Ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. ``numbers`` holds one row of token IDs per text, indexing into the vocabulary ``distinct``."""

    numbers: Ragged
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> Self:
        """Dictionary-encode one token list per text, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        token_ids = Ragged.from_lengths(
            encoded.indices.to_numpy(), pc.list_value_length(token_lists).to_numpy()
        )
        empty_ids = np.flatnonzero(pc.binary_length(encoded.dictionary).to_numpy() == 0)
        return cls(
            (
                token_ids.where(token_ids.values != empty_ids[0])
                if len(empty_ids)
                else token_ids
            ),
            encoded.dictionary,
        )

    def split_further(self, subtoken_lists: pa.ListArray) -> "Words":
        """Replace each token with its subtokens, given as one list per vocabulary entry."""
        subtokens = Words.from_lists(subtoken_lists)
        return Words(self.numbers.expand(subtokens.numbers), subtokens.distinct)

    def hashes(self) -> Ragged:
        """Return one row of 64-bit token hashes per text. Hashes are stable across batches."""
        return Ragged(
            hash_strings(self.distinct).take(self.numbers.values), self.numbers.offsets
        )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute tabulation hashes: sum a pseudorandom value per (position, byte) pair, then mix the sum."""
    string_bytes = Ragged.from_bytes(strings)
    byte_keys = (string_bytes.places() * 256 + string_bytes.values + 1).view(np.uint64)
    return mix(string_bytes.sums(mix(byte_keys * GOLDEN_RATIO_64)))
