"""Byte-pair encoding by dynamic programming over prefixes, without replaying the merges.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*: encoding the text of
that pair yields the same two tokens. Every prefix of a word therefore has a unique last token: among the tokens ending
there, the one compatible with the last token of the preceding prefix. An Aho-Corasick automaton lists the tokens that
end at each byte, longest first, and the last tokens serve as back-pointers for recovering the ids.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from hearthmark.llm.ragged import Ragged

# A symbol is a byte value. This offset is added to a word's last byte if the vocabulary uses end-of-word markers.
WORD_END = 256
_SYMBOLS = 2 * WORD_END
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Below this many words, a vectorized step costs more than looping over the words.
_SMALL_BATCH_WORDS = 200


class _IntLookupTable:
    """An integer-to-integer map that supports scalar and vectorized lookups."""

    def __init__(self, entries: Mapping[int, int], missing: int) -> None:
        self._keys = pd.Index(list(entries), dtype=np.int64)
        self._values = np.array([*entries.values(), missing], np.int64)

    @cached_property
    def entries(self) -> dict[int, int]:
        return dict(zip(self._keys.tolist(), self._values.tolist(), strict=False))

    def find(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


class SuffixAutomaton:
    """Matches tokens that end the input so far. ``longest[state]`` is the longest; ``shorter[token]`` is the next."""

    def __init__(self, token_symbols: Mapping[int, Sequence[int]], size: int) -> None:
        edges: dict[int, int] = {}
        depths, token_by_state = [0], {}
        for token, symbols in token_symbols.items():
            state = 0
            for depth, symbol in enumerate(symbols, 1):
                state = edges.setdefault(state * _SYMBOLS + symbol, len(depths))
                if state == len(depths):
                    depths.append(depth)
            token_by_state[state] = token

        failure_links = [0] * len(depths)
        longest = [-1] * len(depths)
        shorter = [-1] * size
        for edge, state in sorted(edges.items(), key=lambda item: depths[item[1]]):
            suffix, symbol = divmod(edge, _SYMBOLS)
            while suffix and not failure_links[state]:
                suffix = failure_links[suffix]
                failure_links[state] = edges.get(suffix * _SYMBOLS + symbol, 0)
            longest[state] = token_by_state.get(state, longest[failure_links[state]])
            if state in token_by_state:
                shorter[token_by_state[state]] = longest[failure_links[state]]
        self._edges = _IntLookupTable(edges, missing=0)
        self._fallback = np.array(failure_links)
        self.longest = np.array(longest)
        self.shorter = np.array(shorter)

    def step(self, state: int, symbol: int) -> int:
        while (
            next_state := self._edges.entries.get(state * _SYMBOLS + symbol)
        ) is None:
            state = self._fallback.item(state)
        return next_state

    def step_all(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._edges.find(states * _SYMBOLS + symbols)
        unmatched = np.flatnonzero(next_states == 0)
        if len(unmatched):
            next_states[unmatched] = self.step_all(
                self._fallback[states[unmatched]], symbols[unmatched]
            )
        return next_states


class BytePairModel:
    """A BPE encoder. ``alphabet`` maps symbols to tokens; ``merges`` lists (left, right, merged) tokens by priority."""

    def __init__(
        self,
        alphabet: Mapping[int, int],
        merges: Sequence[tuple[int, int, int]],
        size: int,
    ) -> None:
        token_symbols = {token: (symbol,) for symbol, token in alphabet.items()}
        for left, right, merged in merges:
            if (
                left not in token_symbols
                or right not in token_symbols
                or merged in token_symbols
            ):
                raise ValueError(
                    f"token {merged} must come from exactly one merge, of tokens made before it"
                )
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        lefts, rights, new_ids = np.array(merges, np.int64).reshape(-1, 3).T
        self._size = size
        self._rank, self._left, self._right, self._length = np.full((4, size), -1)
        self._rank[new_ids], self._left[new_ids], self._right[new_ids] = (
            np.arange(len(new_ids)),
            lefts,
            rights,
        )
        self._length[list(token_symbols)] = [
            len(symbols) for symbols in token_symbols.values()
        ]
        self._merges = _IntLookupTable(
            {pair: rank for rank, pair in enumerate((lefts * size + rights).tolist())},
            _NO_MERGE_RANK,
        )

        # Drop unreachable tokens: a token whose own text encodes differently never appears in any encoding.
        reachable = self._all_compatible(lefts, rights, before=np.arange(len(new_ids)))
        for (left, right, merged), is_reachable in zip(merges, reachable, strict=True):
            if not (is_reachable and left in token_symbols and right in token_symbols):
                del token_symbols[merged]
        self._matches = SuffixAutomaton(token_symbols, size)

    def encode(self, words: Ragged) -> Ragged:
        """Encode each row of symbols as token ids. Sorted input is faster, as adjacent words reuse common prefixes."""
        lengths = words.lengths
        cutoff = (
            np.partition(lengths, -_SMALL_BATCH_WORDS)[-_SMALL_BATCH_WORDS]
            if len(words) >= _SMALL_BATCH_WORDS
            else 0
        )
        last_ids = np.zeros(len(words.values), np.int32)
        is_token_end = np.zeros(len(words.values), bool)

        short_words = np.flatnonzero((lengths <= cutoff) & (lengths > 0))
        starts = words.offsets[short_words]
        ends = words.offsets[short_words + 1]
        self._fill_last_tokens(last_ids, words.values, starts, ends)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self._length[last_ids[ends - 1]]
            active = np.flatnonzero(ends > starts)
            starts, ends = starts[active], ends[active]

        for word in np.flatnonzero(lengths > cutoff):
            start, end = words.offsets[word : word + 2].tolist()
            last_ids[start:end] = self._last_tokens(words[word].tolist())
            while end > start:
                is_token_end[end - 1] = True
                end -= self._length.item(last_ids.item(end - 1))
        return Ragged(last_ids, words.offsets).where(is_token_end)

    def _last_tokens(self, symbols: list[int]) -> list[int]:
        """Return the last token of every prefix of one word."""
        last_ids: list[int] = []
        state = 0
        for pos, symbol in enumerate(symbols):
            state = self._matches.step(state, symbol)
            token = self._matches.longest.item(state)
            while (
                prev := pos - self._length.item(token)
            ) >= 0 and not self._compatible(last_ids[prev], token):
                token = self._matches.shorter.item(token)
            last_ids.append(token)
        return last_ids

    def _fill_last_tokens(
        self,
        out: np.ndarray,
        symbols: np.ndarray,
        offsets: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Vectorized ``_last_tokens``: fill ``out`` for many words, advancing one byte per iteration."""
        prefixes = np.zeros(len(offsets), np.int64)
        states = np.zeros(1, np.int64)
        depth = 0
        while len(offsets):
            prefix_keys = prefixes * _SYMBOLS + symbols[offsets]
            is_new = np.concatenate([[True], prefix_keys[1:] != prefix_keys[:-1]])
            run_starts = np.flatnonzero(is_new)
            positions = offsets[run_starts]
            states = self._matches.step_all(
                states[prefixes[run_starts]], symbols[positions]
            )
            tokens = self._matches.longest[states]
            pending = np.flatnonzero(self._length[tokens] <= depth)
            # Exactly one candidate is compatible, so the shortest does not need to be checked.
            while len(pending := pending[self._length[tokens[pending]] > 1]):
                candidates = tokens[pending]
                pending = pending[
                    ~self._all_compatible(
                        out[positions[pending] - self._length[candidates]], candidates
                    )
                ]
                tokens[pending] = self._matches.shorter[tokens[pending]]
            prefixes = np.cumsum(is_new) - 1
            out[offsets] = tokens[prefixes]
            active = np.flatnonzero(offsets + 1 < ends)
            offsets = offsets[active] + 1
            ends = ends[active]
            prefixes = prefixes[active]
            depth = depth + 1

    def _compatible(self, left: int, right: int) -> bool:
        """Undo the merges at the token boundary, latest first, checking that no cross-boundary merge takes priority."""
        before = _NO_MERGE_RANK
        while (
            self._merges.entries.get(left * self._size + right, _NO_MERGE_RANK)
            >= before
        ):
            left_rank = self._rank.item(left)
            right_rank = self._rank.item(right)
            if left_rank > right_rank:
                before, left = left_rank, self._right.item(left)
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so a cross-boundary merge would win a tie with this one.
                before = right_rank + 1
                right = self._left.item(right)
            else:
                return True
        return False

    def _all_compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        before: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Vectorized ``_compatible``: return one boolean per token pair."""
        compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left = left.astype(np.int64)
        while len(pairs):
            valid = self._merges.find(left * self._size + right) >= before
            compatible[pairs] = valid
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            active = np.flatnonzero(valid & (np.maximum(left_rank, right_rank) >= 0))
            undo_left = (left_rank > right_rank)[active]
            before = np.maximum(left_rank, right_rank + 1)[active]
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return compatible
