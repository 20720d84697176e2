"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import itertools
import struct
import zlib
from collections import Counter

from tests.llm.samples import WORD_PATTERN

Texts = dict[int, str | None]


def shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_links(
    texts: Texts, width: int, threshold_pct: int
) -> dict[tuple[int, int], tuple[int, int]]:
    shingle_sets = {
        doc_id: shingle_set
        for doc_id, text in sorted(texts.items())
        if (shingle_set := shingles(text, width))
    }
    pair_sizes = {}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            intersection = len(left & right)
            pair_sizes[left_id, right_id] = (
                intersection,
                len(left) + len(right) - intersection,
            )
    return {
        pair: (intersection, union)
        for pair, (intersection, union) in pair_sizes.items()
        if 100 * intersection >= threshold_pct * union
    }


def jaccard_components(texts: Texts, width: int, threshold_pct: int) -> dict[int, int]:
    components = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in jaccard_links(texts, width, threshold_pct):
        min_label, max_label = sorted((components[left_id], components[right_id]))
        if min_label != max_label:
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return components


def without_repeated_lines(
    texts: Texts, min_lines: int, min_chars: int
) -> dict[int, str]:
    occurrences: dict[str, list[tuple[list[str], int]]] = {}
    result = {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = (text or "").split("\n"), set()
        for start, line in enumerate(lines):
            for prior_lines, prior_start in occurrences.get(line, []):
                pairs = zip(lines[start:], prior_lines[prior_start:])
                run = [
                    matched_line
                    for matched_line, _ in itertools.takewhile(
                        lambda pair: pair[0] == pair[1], pairs
                    )
                ]
                if (
                    len(run) >= min_lines
                    and sum(map(len, run)) >= min_chars
                    and any(map(WORD_PATTERN.search, run))
                ):
                    duplicate_indices.update(range(start, start + len(run)))
            occurrences.setdefault(line, []).append((lines, start))
        result[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in duplicate_indices
        )
    return result


def remove_repeated_bytes(
    texts: Texts, window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - window_size + 1):
            window = data[start : start + window_size]
            if window in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + window_size,
                    )
                )
            seen.add(window)
        boundaries = [0, *itertools.chain.from_iterable(spans), len(data)]
        result[doc_id] = spans, b"".join(
            data[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
        )
    return result


def basic_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def common_subsequence_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for index, right_word in enumerate(right):
            row.append(
                prev_row[index] + 1
                if left_word == right_word
                else max(row[-1], prev_row[index + 1])
            )
    return row[-1]


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(packed_ids(ids))
