"""Apply BPE merges to a batch of words within a single task.

Words are concatenated, and each token is identified by its starting byte offset. An inverted index
maps each mergeable token pair to the offsets where it occurs. Pairs are processed in rank order,
and a merge enqueues only the two pairs it forms with its neighbors. Words are therefore never
rescanned, and a word of length ``n`` takes ``O(n log n)`` time.
"""

from array import array
from collections.abc import Mapping, Sequence
from heapq import heappop, heappush
from itertools import accumulate, pairwise

_SENTINEL = -1


def apply_bpe_merges(
    words: Sequence[bytes], ranks: Mapping[bytes, int]
) -> list[list[int]]:
    """Encode each word as token ids, ranking pairs by their concatenated bytes (leftmost on ties).

    A word already in the vocabulary maps directly to its id, even if merges would not produce it.
    """
    data = b"".join(words)
    spans = list(pairwise(accumulate(map(len, words), initial=0)))
    token_ends = _compute_token_ends(data, spans, ranks)
    encoded = []
    for offset, stop in spans:
        token_ids = []
        while offset < stop:
            token_ids.append(ranks[data[offset : token_ends[offset]]])
            offset = token_ends[offset]
        encoded.append(token_ids)
    return encoded


def _compute_token_ends(
    data: bytes, word_spans: list[tuple[int, int]], ranks: Mapping[bytes, int]
) -> array:
    """Apply all merges and return an array mapping each token's start offset to its end offset."""
    token_ends = array("i", range(1, len(data) + 1))
    prev_starts = array("i", range(-1, len(data)))
    pair_ranks = array("i", [_SENTINEL]) * len(data)
    offsets_by_rank: dict[int, list[int]] = {}
    rank_heap: list[int] = []

    def enqueue_pair(offset: int, stop: int) -> None:
        rank = pair_ranks[offset] = ranks.get(data[offset:stop], _SENTINEL)
        if rank in offsets_by_rank:
            heappush(offsets_by_rank[rank], offset)
        elif rank != _SENTINEL:
            offsets_by_rank[rank] = [offset]
            heappush(rank_heap, rank)

    for start, stop in word_spans:
        prev_starts[stop] = _SENTINEL
        if data[start:stop] in ranks:
            token_ends[start] = stop
        else:
            for offset in range(start, stop - 1):
                enqueue_pair(offset, offset + 2)

    while rank_heap:
        # Re-read the minimum rank on every iteration, since a merge can enqueue a lower-ranked pair.
        rank = rank_heap[0]
        offsets = offsets_by_rank[rank]
        left = heappop(offsets)
        if not offsets:
            del offsets_by_rank[heappop(rank_heap)]
        if pair_ranks[left] != rank:
            continue
        right = token_ends[left]
        stop = token_ends[left] = token_ends[right]
        pair_ranks[left] = pair_ranks[right] = _SENTINEL
        if prev_starts[left] != _SENTINEL:
            enqueue_pair(prev_starts[left], stop)
        if prev_starts[stop] != _SENTINEL:
            prev_starts[stop] = left
            enqueue_pair(left, token_ends[stop])
    return token_ends
