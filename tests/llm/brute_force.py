"""Brute-force reference implementations of the operators, written for clarity over speed."""

import re
from collections import Counter
from itertools import combinations, groupby

from xxhash import xxh64_intdigest


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text, shingle_words=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(words) - shingle_words + 1)) if words else ()
    shingles = [" ".join(words[i : i + shingle_words]) for i in starts]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def group_fingerprints(fingerprints, max_distance=3):
    pairs = combinations(fingerprints.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    return components(fingerprints, edges)


def find_repeated_spans(texts, window):
    """Return each byte string's maximal spans covered by repeated windows and its remaining bytes."""
    counts = Counter(text[i : i + window] for text in texts for i in range(len(text)))
    results = []
    for text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                covered[i : i + window] = b"\1" * window
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        ]
        remaining = bytes(
            byte for byte, is_covered in zip(text, covered) if not is_covered
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def find_repeated_word_spans(texts, window):
    """Return each byte string's maximal spans covered by repeated word n-grams."""
    words_by_text = [list(re.finditer(rb"[^\x20\x09-\x0D]+", text)) for text in texts]
    ngrams_by_text = [
        list(zip(*([word[0] for word in words[i:]] for i in range(window))))
        for words in words_by_text
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    results = []
    for words, ngrams in zip(words_by_text, ngrams_by_text):
        covered = bytearray(len(words))
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                covered[i : i + window] = b"\1" * window
        groups = groupby(range(len(covered)), covered.__getitem__)
        spans = [list(span) for is_covered, span in groups if is_covered]
        results.append(
            [(words[span[0]].start(), words[span[-1]].end()) for span in spans]
        )
    return results


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    gap_counts, num_sequences = Counter(), 0
    for length in sorted(lengths, reverse=True):
        best_gap = next(
            (size for size in range(length, capacity) if gap_counts[size]), capacity
        )
        num_sequences += best_gap == capacity
        gap_counts[best_gap] -= 1
        gap_counts[best_gap - length] += 1
    return num_sequences
