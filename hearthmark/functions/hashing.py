"""Deterministic sampling and row digests that depend only on row values.

``rand()`` and ``randomSplit`` depend on partitioning and row order, so a task retry or a different file size would
move rows between the train and holdout sets. Hashing the key keeps the split stable.
"""

from collections.abc import Iterable

from hearthmark.functions.sql import comma_join, text

SEED = 42


def uniform(key: str, salt: str, seed: int = SEED) -> str:
    """Hash a key to a deterministic uniform value in [0, 1). Different salts or seeds give independent values."""
    return f"(shiftrightunsigned(xxhash64({text(f'{salt}:{seed}')}, {key}), 11) / {2**53}D)"


def row_digest(values: Iterable[str]) -> str:
    """Compute a null-safe, 32-byte SHA-256 digest of the values, used to avoid shuffling wide rows."""
    fields = comma_join(f"'{index}', {value}" for index, value in enumerate(values))
    return f"unhex(sha2(to_json(named_struct({fields})), 256))"
