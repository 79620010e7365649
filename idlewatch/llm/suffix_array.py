"""Executor-side routines for repeat detection: per-text anchors and per-shard suffix arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from idlewatch.llm.tasks import group_start_mask

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Sentinel for the byte preceding a suffix that cannot be extended to the left.
NO_BYTE = 256


class RepeatFamily(NamedTuple):
    """A top-level interval of the suffix array: all suffixes that begin with the same window.

    ``starts`` holds the offsets in suffix order. Each entry in ``repeats`` is a left-diverse node
    of the LCP interval tree, stored as (length, first suffix index, suffix count). ``longest``
    holds, for each suffix, the length of its deepest left-diverse ancestor.
    """

    starts: list[int]
    longest: list[int]
    repeats: list[tuple[int, int, int]]


def ngram_hashes(text: bytes, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``length`` bytes, using prefix doubling."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(text) - width + 1, f"<u{width}", text, strides=(1,))
    hashes = words * _HASH_MULTIPLIERS[0]
    while width < length:
        step = min(width, length - width)
        hashes ^= hashes >> 31
        hashes = (
            hashes[:-step] * _HASH_MULTIPLIERS[1] + hashes[step:]
        ) * _HASH_MULTIPLIERS[0]
        width += step
    return hashes


def find_anchors(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows of a text into segments that share an anchor.

    A window's anchor is its minimiser: the n-gram, a third of its length, with the smallest hash.
    It depends only on the window's bytes, so equal windows have equal anchors. Returns each
    segment's anchor hash, the start of its last window, and whether the anchor repeats within it.
    """
    ngram_length = max(window // 3, 1)
    hashes = ngram_hashes(text, ngram_length)
    minimisers = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = window - ngram_length + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        width += step
    first_starts = np.flatnonzero(group_start_mask(minimisers))
    anchors = hashes[minimisers[first_starts] & _LOW_32_BITS_MASK].view(np.int64)
    boundaries = np.flatnonzero(group_start_mask(anchors))
    last_starts = np.append(first_starts[boundaries[1:]], len(minimisers)) - 1
    return (
        anchors[boundaries],
        last_starts,
        np.append(boundaries[1:], len(anchors)) - boundaries > 1,
    )


def repeat_candidate_mask(hashes: np.ndarray, prev_bytes: np.ndarray) -> np.ndarray:
    """Flag windows that occur more than once and are not always preceded by the same byte.

    Maximal repeats start only at these windows, so the suffix array can omit the rest. Hash
    collisions only add a few false positives.
    """
    hash_prefixes = hashes >> 9
    keys = np.sort(hash_prefixes << 9 | prev_bytes.astype(np.uint64))
    prev_keys, next_keys = keys[:-1], keys[1:]
    is_left_diverse = (prev_keys >> 9 == next_keys >> 9) & (
        (prev_keys != next_keys) | (next_keys & 511 == NO_BYTE)
    )
    candidates = np.unique(next_keys[is_left_diverse] >> 9)
    if not len(candidates):
        return np.zeros(len(hash_prefixes), bool)
    return candidates[np.searchsorted(candidates[:-1], hash_prefixes)] == hash_prefixes


def scan_families(
    text: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    prev_bytes: np.ndarray,
    window: int,
) -> Iterator[RepeatFamily]:
    """Yield repeat families by traversing the suffixes' LCP interval tree bottom-up with a stack.

    The suffixes run from the ascending ``starts`` to their ``ends``. Whether a position is included
    must depend only on the window there. Each interval is a right-maximal repeat, and is maximal if
    the ``prev_bytes`` of its suffixes differ (Abouelhoda et al.,
    "Replacing suffix trees with enhanced suffix arrays", 2004).
    """
    order = _sort_suffixes(text, starts, ends, window)
    lcp = _build_lcp_array(text, starts.tolist(), ends.tolist(), order, window)
    prev_byte_changed = (
        group_start_mask(prev_bytes[order]) | (prev_bytes[order] == NO_BYTE)
    ).tolist()
    suffixes = starts[order].tolist()

    stack, repeats, pending, longest, last_change = [], [], [], [0] * len(order), 0
    for rank, depth in enumerate([*lcp[1:], 0]):
        pending.append(rank)
        if prev_byte_changed[rank]:
            last_change = rank
        first = rank
        while stack and stack[-1][0] > depth:
            length, first = stack.pop()
            if last_change > first:
                repeats.append((length, first, rank + 1 - first))
                while pending and pending[-1] >= first:
                    longest[pending.pop()] = length
        if depth > (stack[-1][0] if stack else 0):
            stack.append((depth, first))
        elif not stack and repeats:
            nodes = [(length, start - first, size) for length, start, size in repeats]
            yield RepeatFamily(
                suffixes[first : rank + 1], longest[first : rank + 1], nodes
            )
            repeats = []


def _sort_suffixes(
    text: bytes, starts: np.ndarray, ends: np.ndarray, window: int
) -> np.ndarray:
    """Build the sparse suffix array by prefix doubling over the phrases between suffix starts.

    A phrase extends through the first window of the next suffix. No phrase is then a prefix of
    another unless its text ends there, so suffixes sort in the order of their phrase sequences.
    """
    n = len(starts)
    has_next = np.append(ends[1:] == ends[:-1], False)
    stops = np.where(has_next, np.roll(starts, -1) + window, ends)
    phrase_to_id = {}
    phrase_ids = [
        phrase_to_id.setdefault(text[start:stop], len(phrase_to_id))
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    ranks = np.argsort([phrase_to_id[phrase] for phrase in sorted(phrase_to_id)])[
        phrase_ids
    ]
    successors = np.append(np.where(has_next, np.arange(1, n + 1), n), n)
    n_ranks, prev_n_ranks = len(phrase_to_id), 0
    while prev_n_ranks < n_ranks < n:
        pairs = ranks * (n + 1) + np.append(ranks + 1, 0)[successors[:-1]]
        unique_pairs, ranks = np.unique(pairs, return_inverse=True)
        successors, n_ranks, prev_n_ranks = (
            successors[successors],
            len(unique_pairs),
            n_ranks,
        )
    return np.argsort(ranks, kind="stable")


def _build_lcp_array(
    text: bytes, starts: list[int], ends: list[int], order: np.ndarray, window: int
) -> list[int]:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor.

    Lengths below ``window`` are reported as 0. Suffixes are visited in text order, so the remainder
    of one match is a lower bound for the next (Kasai et al.).
    """
    lcp = [0] * len(order)
    sorted_suffixes = order.tolist()
    match_end = 0
    for start, end, rank in zip(starts, ends, np.argsort(order).tolist()):
        if not rank:
            continue
        prev_suffix = sorted_suffixes[rank - 1]
        prev_start = starts[prev_suffix]
        limit = min(end - start, ends[prev_suffix] - starts[prev_suffix])
        n_matched = match_end - start if match_end - start >= window else 0
        step = 2 * window
        while n_matched < limit:
            stop = min(n_matched + step, limit)
            chunk = text[start + n_matched : start + stop]
            prev_chunk = text[prev_start + n_matched : prev_start + stop]
            if chunk != prev_chunk:
                diff_bits = int.from_bytes(chunk) ^ int.from_bytes(prev_chunk)
                n_matched = stop - (diff_bits.bit_length() + 7) // 8
                break
            n_matched, step = stop, 2 * step
        lcp[rank], match_end = (
            n_matched if n_matched >= window else 0
        ), start + n_matched
    return lcp
