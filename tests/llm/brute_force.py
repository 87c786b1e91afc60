"""Brute-force reference implementations of the operators, producing one result per document."""

import re
import string
from collections import Counter, defaultdict

import xxhash

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated_positions(sequences, length):
    """For each (id, sequence) pair, yield the positions covered by windows that also occur under a smaller id."""
    min_doc_ids = {}
    for doc_id, sequence in sorted(
        (pair for pair in sequences if pair[0] is not None), key=lambda pair: pair[0]
    ):
        for start in range(len(sequence) - length + 1):
            min_doc_ids.setdefault(sequence[start : start + length], doc_id)
    for doc_id, sequence in sequences:
        starts = range(len(sequence) - length + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if min_doc_ids[sequence[start : start + length]] < doc_id
        ]
        yield {
            position
            for start in duplicate_starts
            for position in range(start, start + length)
        }


def filter_common_lines(docs, min_documents, keep_first=False):
    def normalize(line):
        return line.strip(" \t\n\r\x0b\x0c").translate(LOWER)

    occurrences_by_line = defaultdict(set)
    for doc_id, text in docs:
        for position, line in enumerate((text or "").split("\n")):
            if doc_id is not None and normalize(line):
                occurrences_by_line[normalize(line)].add((doc_id, position))

    def should_keep(doc_id, position, line):
        occurrences = occurrences_by_line[normalize(line)]
        is_common = (
            doc_id is not None
            and len({other_id for other_id, _ in occurrences}) >= min_documents
        )
        return not is_common or (keep_first and (doc_id, position) == min(occurrences))

    for doc_id, text in docs:
        yield [
            line
            for position, line in enumerate((text or "").split("\n"))
            if should_keep(doc_id, position, line)
        ]


def simhash(text, shingle_words=3):
    words = split_words((text or "").translate(LOWER))
    starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64(
            " ".join(words[i : i + shingle_words]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(fingerprints, max_distance):
    """Map each distinct fingerprint to its connected component, linking pairs within the given Hamming distance."""
    unvisited, components = set(fingerprints), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        components |= dict.fromkeys(members, frozenset(members))
    return components


def simhash_components(docs, max_distance=2):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    with_ids = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    components = groups([fp for _, fp in with_ids], max_distance)
    for doc_id, fp in fingerprints:
        yield fp, (
            None
            if doc_id is None
            else min(
                other for other, other_fp in with_ids if other_fp in components[fp]
            )
        )


def benchmark_hits(docs, items, window=13):
    """Yield each document's word count, matched word positions and sorted ids of matching benchmark items."""

    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(max(len(item_words) - window + 1, min(len(item_words), 1))):
            item_ids_by_ngram[item_words[start : start + window]].add(item_id)
    for _, text in docs:
        doc_words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    doc_words[start : start + length]
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield len(doc_words), hit_positions, sorted(map(str, item_ids - {None}))


def text_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_high_confidence_pii(text):
    def get_digits(span):
        return [int(char) for char in span if char.isdigit()]

    def passes_luhn(span):
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(reversed(get_digits(span)))
        ]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda span: max(map(int, span.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda span: 13 <= len(get_digits(span)) <= 19 and passes_luhn(span),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda span: 9 <= len(get_digits(span)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
