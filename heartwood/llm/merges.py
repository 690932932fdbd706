"""Apply byte-pair encoding (BPE) merges within words, lowest rank first, breaking ties by leftmost position."""

import heapq
from array import array

import numpy as np

from heartwood.llm.arrays import Ragged, lengths_to_offsets
from heartwood.llm.lexicon import Arrays

NO_MERGE = 2**30
# Vectorized merging takes one iteration per byte of the longest word, so words above this size are merged sequentially.
SHORT_WORD_BYTES = 64


def merge_table(
    inner_ids: list[int], last_ids: list[int], merges: list[tuple[int, int, int]]
) -> Arrays:
    """Build the lookup table from word-internal and word-final byte ids and ``(left, right, merged)`` in rank order."""
    left, right, merged = np.array(merges, dtype=np.int64).reshape(-1, 3).T
    pairs = left << 32 | right
    ranks = np.argsort(pairs)
    return {
        "inner_ids": np.array(inner_ids),
        "last_ids": np.array(last_ids),
        "pairs": np.append(pairs[ranks], np.iinfo(np.int64).max),
        "ranks": np.append(ranks, NO_MERGE),
        "merged": merged.copy(),
    }


def _lookup_ranks(table: Arrays, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    pairs = left << 32 | right
    indices = table["pairs"].searchsorted(pairs)
    return np.where(table["pairs"][indices] == pairs, table["ranks"][indices], NO_MERGE)


def _merge_vectorized(
    table: Arrays, word_indices: np.ndarray, words: Ragged
) -> list[tuple[np.ndarray, Ragged]]:
    """Apply one merge per word in each iteration, collecting fully merged words with their indices."""
    (lengths, symbols), finished = words, []
    ranks = _lookup_ranks(table, symbols, np.roll(symbols, -1))
    ranks[lengths_to_offsets(lengths)[1:] - 1] = NO_MERGE
    while len(word_indices):
        offsets = lengths_to_offsets(lengths)
        best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1])
        active = best >> 32 < NO_MERGE
        keep = np.repeat(active, lengths)
        finished.append(
            (word_indices[~active], Ragged(lengths[~active], symbols[~keep]))
        )

        pos = best[active] & 0xFFFFFFFF
        symbols[pos], ranks[pos], keep[pos + 1] = (
            table["merged"][ranks[pos]],
            NO_MERGE,
            False,
        )
        with_next = pos[pos + 2 < offsets[1:][active]]
        with_prev = pos[pos > offsets[:-1][active]]
        ranks[with_next] = _lookup_ranks(
            table, symbols[with_next], symbols[with_next + 2]
        )
        ranks[with_prev - 1] = _lookup_ranks(
            table, symbols[with_prev - 1], symbols[with_prev]
        )
        word_indices = word_indices[active]
        lengths = lengths[active] - 1
        symbols = symbols[keep]
        ranks = ranks[keep]
    return finished


def _merge_by_heap(
    symbols: list[int], pair_ranks: dict[int, int], merged_ids: list[int]
) -> list[int]:
    """Merge one word of any length, using a linked list of symbols and a min-heap of candidate merges."""
    end = len(symbols)
    prev_pos = array("q", range(-1, end))
    next_pos = array("q", range(1, end + 1))
    ranks = [None] * end
    heap = []

    def push_candidate(left: int) -> None:
        ranks[left] = (
            pair_ranks.get(symbols[left] << 32 | symbols[next_pos[left]])
            if next_pos[left] < end
            else None
        )
        if ranks[left] is not None:
            heapq.heappush(heap, ranks[left] * end + left)

    for pos in range(end):
        push_candidate(pos)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), end)
        if rank == ranks[pos]:
            right = next_pos[pos]
            symbols[pos], symbols[right], ranks[right] = merged_ids[rank], None, None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            push_candidate(pos)
            if pos:
                push_candidate(prev_pos[pos])
    return [symbol for symbol in symbols if symbol is not None]


def _merge_sequentially(table: Arrays, words: Ragged) -> Ragged:
    pair_ranks = dict(zip(table["pairs"].tolist(), table["ranks"].tolist()))
    merged_ids = table["merged"].tolist()
    word_arrays = np.split(words.values, lengths_to_offsets(words.lengths)[1:-1])
    ids = [
        _merge_by_heap(word.tolist(), pair_ranks, merged_ids) for word in word_arrays
    ]
    return Ragged(np.array(list(map(len, ids))), np.concatenate(ids))


def merge_words(table: Arrays, words: Ragged) -> Ragged:
    """Return the token ids for each word. Words must be non-empty byte sequences."""
    if len(words.lengths) == 0:
        return Ragged(words.lengths, np.zeros(0, dtype=np.int64))
    offsets = lengths_to_offsets(words.lengths)
    symbols = table["inner_ids"][words.values]
    symbols[offsets[1:] - 1] = table["last_ids"][words.values[offsets[1:] - 1]]
    short = np.flatnonzero(words.lengths <= SHORT_WORD_BYTES)
    long = np.flatnonzero(words.lengths > SHORT_WORD_BYTES)
    unmerged = Ragged(words.lengths, symbols)
    parts = _merge_vectorized(table, short, unmerged.take(short))
    if len(long):
        parts.append((long, _merge_sequentially(table, unmerged.take(long))))
    return Ragged.interleave(*parts)
