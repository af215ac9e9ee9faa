"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
encoding the pair's bytes in isolation reproduces the same two tokens. Each prefix of a text therefore has exactly one
valid last token: the one compatible with the last token of the preceding prefix (van Antwerpen and Neubeck, "So many
tokens, so little time", 2024). These last tokens are stored in an append-only table with one entry per byte.
Backtracking from any position gives the encoding of that prefix.
"""

import base64
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

CACHED_PAIRS = 1 << 18
NO_TOKEN = -1


class Vocabulary:
    """A byte-level BPE vocabulary. A token's merge rank is also its id."""

    def __init__(self, rank_file_text: str):
        """Parse the contents of a rank file, which has one "<token in Base64> <rank>" line per token."""
        entries = (line.split() for line in rank_file_text.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self.lengths = {rank: len(token) for token, rank in self.ranks.items()}
        self._compatible = lru_cache(CACHED_PAIRS)(self._stay_apart)
        self._tokens = {rank: token for token, rank in self.ranks.items()}
        self._states = dict.fromkeys(
            token[:end] for token in self.ranks for end in range(len(token) + 1)
        )
        self._longest = max(self.lengths.values())
        self._start = self.state_after(b"")

    def last_tokens(self, piece: bytes, known: Sequence[int] = ()) -> list[int]:
        """Return the last token of every prefix of ``piece``. ``known`` holds any precomputed leading entries."""
        table = [NO_TOKEN, *known]
        is_compatible = self._compatible
        state = self.state_after(piece[: len(known)]) if known else self._start
        for byte in piece[len(known) :]:
            state = state[byte]
            for token, length in state.longer_endings:
                if is_compatible(table[-length], token):
                    break
            else:
                token = state.last_byte
            table.append(token)
        return table[1:]

    def walk_back(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a prefix table to get the token ids. Tables of consecutive pieces may be concatenated."""
        ids, end = [], len(table)
        while end > 0:
            ids.append(token := table[end - 1])
            end -= self.lengths[token]
        return ids[::-1]

    def state_after(self, data: bytes) -> "_Ending":
        suffix = data[-self._longest :]
        while suffix not in self._states:
            suffix = suffix[1:]
        if self._states[suffix] is None:
            self._states[suffix] = _Ending(self, suffix)
        return self._states[suffix]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether applying BPE merges to the bytes of two tokens, lowest rank first, reproduces those tokens."""
        pair = [self._tokens[token] for token in (left, right) if token != NO_TOKEN]
        parts = [bytes([byte]) for byte in b"".join(pair)]
        while merges := [
            (self.ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in self.ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == pair


class _Ending(dict):
    """A state in the vocabulary's Aho-Corasick automaton. Maps each byte to the next state, which is built lazily."""

    __slots__ = ("_vocabulary", "_suffix", "longer_endings", "last_byte")

    def __init__(self, vocabulary: Vocabulary, suffix: bytes):
        self._vocabulary = vocabulary
        self._suffix = suffix
        suffixes = (suffix[start:] for start in range(len(suffix) - 1))
        self.longer_endings = [
            (vocabulary.ranks[token], len(token))
            for token in suffixes
            if token in vocabulary.ranks
        ]
        self.last_byte = vocabulary.ranks.get(suffix[-1:])

    def __missing__(self, byte: int) -> "_Ending":
        state = self[byte] = self._vocabulary.state_after(self._suffix + bytes([byte]))
        return state
