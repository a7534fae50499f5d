"""An array-backed byte-level BPE vocabulary with vectorized batch encoding.

Encoding is speculative: greedy longest match proposes each word's tokens, which are then verified.
A sequence is the correct encoding if and only if every adjacent pair is the BPE encoding of its own
bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). All pairs are checked in
one batch, and only words with an invalid pair fall back to sequential merging.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from claimsift.llm.batches import offsets

_MISSING = np.iinfo(np.int32).max


class _IntLookupTable:
    """An integer-to-integer map with vectorized lookups."""

    def __init__(self, entries: Mapping[int, int]) -> None:
        sorted_entries = sorted({**entries, np.iinfo(np.int64).max: _MISSING}.items())
        self._keys, self._values = np.array(sorted_entries, np.int64).T.copy()

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._values[indices], _MISSING)


class Vocabulary:
    """A BPE vocabulary: token ``ids`` keyed by their bytes, and ``merges`` in priority order."""

    def __init__(
        self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        self._size = max(ids.values()) + 1
        self._of_byte = [ids[bytes([byte])] for byte in range(256)]
        merge_triples = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        left, right, merged = np.array(merge_triples, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged))
        self._made = merged.tolist()
        self._rank_of = dict(zip((left * self._size + right).tolist(), ranks.tolist()))
        self._ranks = _IntLookupTable(self._rank_of)

        # Each token's merge rank and its left and right parts. These are -1 for single bytes.
        self._born, self._left, self._right = np.full((3, self._size), -1)
        self._born[merged], self._left[merged], self._right[merged] = ranks, left, right
        max_part_ranks = np.maximum(self._born[left], self._born[right])
        if (self._born[merged] != ranks).any() or (max_part_ranks >= ranks).any():
            raise ValueError(
                "Each token must be made by one merge, of tokens made before it"
            )

        # A token is unreachable if its own bytes don't encode to it, so it is never proposed.
        reachable = set(self._of_byte)
        for (left_id, right_id, token), is_compatible in zip(
            merge_triples, self.compatible(left, right, ranks)
        ):
            if is_compatible and left_id in reachable and right_id in reachable:
                reachable.add(token)
        reachable_vocab = {
            token_bytes: token
            for token_bytes, token in ids.items()
            if token in reachable
        }
        self._edges, self._token_at = _build_trie(reachable_vocab)

    def encode(self, words: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids for each word. Words must be non-empty."""
        tokens, word_indices = self.propose(words)
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_compatible = self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
        failed_indices = np.unique(word_indices[pair_starts[~is_compatible]])
        fallback_tokens = [self.merge(words[i]) for i in failed_indices.tolist()]

        token_counts = [
            *np.bincount(word_indices, minlength=len(words)).tolist(),
            *map(len, fallback_tokens),
        ]
        tokens = np.concatenate(
            [tokens, np.fromiter(chain.from_iterable(fallback_tokens), np.int64)]
        )
        take_indices = np.arange(len(words))
        take_indices[failed_indices] = len(words) + np.arange(len(failed_indices))
        return pa.ListArray.from_arrays(
            offsets(token_counts), tokens.astype(np.int32)
        ).take(take_indices)

    def propose(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens in order, and the word index of each."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_offsets = offsets(lengths)
        word_indices = np.repeat(np.arange(len(words)), lengths)
        word_end = word_offsets[word_indices + 1]

        # Find the longest token at each byte offset by walking the trie from all offsets at once.
        token, token_end = np.zeros((2, len(data)), np.int64)
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        depth = 0
        while len(start):
            node = self._edges[node * 256 + data[start + depth]]
            depth = depth + 1
            start = start[node != _MISSING]
            node = node[node != _MISSING]
            is_token = self._token_at[node] != _MISSING
            token[start[is_token]] = self._token_at[node[is_token]]
            token_end[start[is_token]] = start[is_token] + depth
            is_active = start + depth < word_end[start]
            start, node = start[is_active], node[is_active]

        is_start = np.zeros(len(data), bool)
        start = word_offsets[:-1]
        while len(start):
            is_start[start] = True
            start = token_end[start[token_end[start] < word_end[start]]]
        return token[is_start], word_indices[is_start]

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _MISSING,
    ) -> np.ndarray:
        """Check, per token pair, that no merge ranked below ``rank_limit`` crosses the boundary.

        The merges that built the two tokens are undone in reverse order. At no step may the parts
        adjacent to the boundary have a merge that takes priority over the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._ranks[left * self._size + right] < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            # When ranks are equal, the leftmost merge is applied first.
            split_left = self._born[left] > self._born[right]
            rank_limit = np.where(split_left, self._born[left], self._born[right] + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Encode a word by exact BPE merging, in O(n log n) so that very long words stay cheap."""
        vocab_size = self._size
        get_rank = self._rank_of.get
        # Marks removed positions and both ends of the word. No pair containing it has a rank.
        sentinel = -(vocab_size**2)
        tokens = [*map(self._of_byte.__getitem__, word), sentinel]
        next_pos = [*range(1, len(tokens)), 0]
        prev_pos = list(range(-1, len(word)))
        ranks = (
            get_rank(left * vocab_size + right) for left, right in pairwise(tokens)
        )
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] * vocab_size + tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = self._made[rank], sentinel
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (
                    rank := get_rank(tokens[left] * vocab_size + tokens[next_pos[left]])
                ) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token != sentinel]


def _build_trie(ids: Mapping[bytes, int]) -> tuple[_IntLookupTable, np.ndarray]:
    """Return the trie's edges, mapping ``node * 256 + byte`` to a child, and each node's token."""
    edges, node_tokens = {}, [_MISSING]
    for token_bytes, token in ids.items():
        node = 0
        for byte in token_bytes:
            node = edges.setdefault(node * 256 + byte, len(node_tokens))
            if node == len(node_tokens):
                node_tokens.append(_MISSING)
        node_tokens[node] = token
    return _IntLookupTable(edges), np.array(node_tokens)
