"""Brute-force reference implementations in plain Python, written for clarity rather than speed."""

import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest


def deduplicate_lines(docs, min_length=20, min_documents=3) -> list[tuple]:
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        if len(normalize(line)) < min_length or len(doc_ids) < min_documents:
            return True
        return doc_id == max(doc_ids - {None})

    return [
        (i, [line for line in (text or "").split("\n") if should_keep(i, line)])
        for i, text in docs
    ]


def base_spans(text) -> list[tuple]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        doubled = (
            d * 2 if n % 2 else d for n, d in enumerate(reversed(extract_digits(value)))
        )
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda v: all(float(octet) <= 255 for octet in v.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def contamination(docs, benchmark_items, window=10) -> list[tuple]:
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - window + 1, 1) if item_tokens else 0):
            item_ids_by_ngram[item_tokens[start : start + window]].add(item_id)
    results = []
    for doc_id, text in docs:
        doc_tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_tokens) - size + 1):
                if item_ids := item_ids_by_ngram.get(doc_tokens[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(doc_tokens),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def simhash(text) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(fingerprints, max_distance) -> dict[int, int]:
    """Map each fingerprint to the smallest one in its connected component by Hamming distance."""
    unvisited, component_ids = set(fingerprints), {}
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for member in component:
            neighbors = {
                v
                for v in unvisited
                if ((v ^ member) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        component_ids |= dict.fromkeys(component, component[0])
    return component_ids


def find_duplicate_spans(texts: list[bytes], window: int) -> list[list[tuple]]:
    def hash_windows(text):
        return (
            hash(text[start : start + window])
            for start in range(len(text) - window + 1)
        )

    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    result = []
    for text in texts:
        spans = []
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window))
        result.append(spans)
    return result


def remove_spans(text: bytes, spans) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def maximal_repeats(texts: list[bytes], min_length: int) -> set[tuple]:
    """Return each maximal repeat as its length and its set of (text index, start) occurrences."""
    occurrences_by_substring = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences_by_substring[text[start:end]].add((text_index, start))

    def context_differs(occurrences, offset):
        positions = [(text_index, start + offset) for text_index, start in occurrences]
        return (
            len(
                {
                    texts[i][pos] if 0 <= pos < len(texts[i]) else (i,)
                    for i, pos in positions
                }
            )
            > 1
        )

    return {
        (len(substring), frozenset(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if context_differs(occurrences, -1)
        and context_differs(occurrences, len(substring))
    }
