"""Brute-force reference implementations of the operators, used to compute expected test results."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log10

import numpy as np
import tiktoken
from xxhash import xxh64_intdigest

from creaseline.llm.bpe import SPLIT_PATTERN

END = None


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def target_sizes(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped: dict[str | None, float] = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sources if source not in capped]
        shares = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def simhash(text: str | None) -> int:
    tokens = split_lowercase_words(text)
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def fingerprint_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    ids = sorted(fingerprints)
    bits = np.array([fingerprints[doc_id] for doc_id in ids], np.uint64)
    components = {}
    for start, component_id in enumerate(ids):
        stack = [start]
        while stack:
            if ids[i := stack.pop()] not in components:
                components[ids[i]] = component_id
                stack += np.flatnonzero(
                    np.bitwise_count(bits ^ bits[i]) <= max_distance
                ).tolist()
    return components


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, int, float]]:
    """Return (token count, known token count, training token count, add-one smoothed log10 score) for each text."""
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), END]
    )
    total, scores = counts.total(), []
    for text in texts:
        frequencies = [counts[token] for token in [*split_lowercase_words(text), END]]
        score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        scores.append(
            (len(frequencies), sum(count > 0 for count in frequencies), total, score)
        )
    return scores


def secret_spans(text: str | None) -> list[str]:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*match.span(), "assign")
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return [
        f"{kind}:{start}:{end}"
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


def byte_pair_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def count_greedy_pieces(word: bytes, vocabulary) -> int:
    """Count the greedy longest-match pieces of a space-prefixed word, or return 0 if it cannot be fully matched."""
    remaining, count = b" " + word, 0
    while remaining:
        length = next(
            (
                length
                for length in range(min(len(remaining), 64), 0, -1)
                if remaining[:length] in vocabulary
            ),
            0,
        )
        if not length:
            return 0
        remaining, count = remaining[length:], count + 1
    return count


def jaccard(left_text: str, right_text: str) -> float:
    left_shingles, right_shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in (split_words(left_text.lower()), split_words(right_text.lower()))
    ]
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def find_exact_duplicates(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int, bool, str]]:
    """Group texts ignoring ASCII whitespace and map each ID to (kept ID, group size, whether it is kept, digest)."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(split_words(text))].append(doc_id)
    decisions = {}
    for content, ids in groups.items():
        keep_id = min(ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        decisions |= {
            doc_id: (keep_id, len(ids), doc_id == keep_id, digest(content))
            for doc_id in ids
        }
    return decisions
