"""Test maximal repeat detection and span removal against brute-force references."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from idlewatch.llm import suffix_array
from idlewatch.llm.repeats import find_maximal_repeats, list_occurrences, remove_repeats
from tests.helpers import sort_rows, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import prose, table

TWO_LETTER_TEXTS = st.text("ab", min_size=10, max_size=40).map(str.encode)


def generate_near_duplicates(seed: int, n_texts: int, n_words: int) -> list[str]:
    """Generate near-duplicate texts by randomly copying, editing and splicing earlier ones."""
    rng = random.Random(seed)
    texts = [prose(n, n_words, "de") for n in range(4)] + ["la " * n_words]
    while len(texts) < n_texts:
        base, other = rng.choices(texts, k=2)
        offset = rng.randrange(len(base))
        edited = f"{base[:offset]}{rng.choice('xyzé')}{base[offset + 1 :]}"
        texts.append(
            rng.choice([base, edited, edited, base[:offset] + other[len(other) // 2 :]])
        )
    return texts


@settings(deadline=None)
@given(st.lists(TWO_LETTER_TEXTS, min_size=1, max_size=4), st.integers(1, 10))
def test_stack_scan_finds_all_maximal_repeats_and_occurrences(texts, window):
    text, ends = b"".join(texts), np.cumsum([len(text) for text in texts])
    locations = {
        end - len(doc_text) + offset: (doc_id, offset)
        for doc_id, (doc_text, end) in enumerate(zip(texts, ends))
        for offset in range(len(doc_text) - window + 1)
    }
    starts = np.array(list(locations))
    prev_bytes = np.array(
        [text[s - 1] if locations[s][1] else suffix_array.NO_BYTE for s in starts]
    )
    is_candidate = suffix_array.repeat_candidate_mask(
        suffix_array.ngram_hashes(text, window)[starts], prev_bytes
    )
    stops = ends[[locations[start][0] for start in starts[is_candidate]]]
    families = suffix_array.scan_families(
        text, starts[is_candidate], stops, prev_bytes[is_candidate], window
    )
    actual = {
        (length, frozenset(map(locations.get, family.starts[first : first + size])))
        for family in (families if is_candidate.any() else [])
        for length, first, size in family.repeats
    }
    assert actual == brute_force.maximal_repeats(texts, window)


@settings(deadline=None)
@given(TWO_LETTER_TEXTS, st.integers(1, 10))
def test_equal_windows_have_equal_anchors(text, window):
    anchors, last_starts, _ = suffix_array.find_anchors(text, window)
    anchor_by_window = {}
    for start, anchor in enumerate(anchors.repeat(np.diff(last_starts, prepend=-1))):
        assert (
            anchor_by_window.setdefault(text[start : start + window], anchor) == anchor
        )
    assert last_starts[-1] == len(text) - window


def test_repeat_groups_are_complete_across_shards(spark):
    texts = generate_near_duplicates(0, n_texts=30, n_words=25)
    groups = defaultdict(set)
    for row in list_occurrences(
        find_maximal_repeats(table(spark, enumerate(texts)), 24)
    ).collect():
        groups[row.length, bytes(row.family_id), row.repeat_no].add(
            (row.doc_id, row.start)
        )
    expected = brute_force.maximal_repeats([text.encode() for text in texts], 24)
    assert {
        (key[0], frozenset(occurrences)) for key, occurrences in groups.items()
    } == expected
    assert len(groups) == len(expected) > 30


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(200, 1 << 20), (200, 4000), (30, 1500), (9, 200)]
)
def test_removal_is_exact_regardless_of_shard_size(spark, window, shard_bytes):
    texts = generate_near_duplicates(window, n_texts=80, n_words=150)
    docs = table(spark, enumerate(texts))
    encoded = [text.encode() for text in texts]
    result = remove_repeats(docs, find_maximal_repeats(docs, window, shard_bytes))
    assert collect_tuples(result, "doc_id", "spans", "kept") == [
        (doc_id, spans, brute_force.remove_spans(encoded[doc_id], spans))
        for doc_id, spans in enumerate(
            brute_force.find_duplicate_spans(encoded, window)
        )
    ]


def test_handles_edge_case_rows(spark):
    passage = prose(1, 99)[:200]
    unique_text = prose(2, 99)
    long_text = prose(3, 250_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "a" * 200, "a" * 200),
        (4, "b" * 201, ""),
        (None, passage, ""),
        (5, f"<{passage}>", "<>"),
        (5, passage[1:], passage[1:]),
        *[(6, unique_text, unique_text)] * 2,
        (7, long_text, ""),
        (8, f"é{long_text}", "é"),
        (9, "ab" * 50_000, ""),
    ]
    docs = table(spark, [case[:2] for case in cases])
    result = remove_repeats(docs, find_maximal_repeats(docs))
    assert collect_tuples(result, "doc_id", "kept") == sort_rows(
        (n, expected.encode()) for n, _, expected in cases
    )


def test_empty_input(spark):
    docs = table(spark, [])
    assert remove_repeats(docs, find_maximal_repeats(docs)).count() == 0
