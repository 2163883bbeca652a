"""Detect secrets in text by pattern matching and by estimating the guess cost of values in credential contexts."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from creaseline.llm.batches import (
    chunk_slices,
    map_chunks,
    lengths_to_segment_ids,
    sanitize_utf8,
)
from creaseline.llm.guess_cost import GuessCostEstimator
from creaseline.llm.vocabulary import frequent_words
from creaseline.llm.words import LETTERS, split_words
from creaseline.operators.joins import IdBitmap
from creaseline.sources.workspace import work_table

# Secrets identified by format alone: kind -> (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Credential contexts: after a sensitive key, in an authorization header or in a URL. The last group captures the value.
CREDENTIAL_KEY_PATTERN = r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_-]?key)"
CONTEXT_PATTERNS = (
    CREDENTIAL_KEY_PATTERN
    + r"""["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"',;]+))""",
    r"""(?i:authorization["']?: *["']?(?:bearer|basic)) +([A-Za-z0-9+/_.=~-]+)""",
    r"://[^\s/:@]*:([^\s/@]+)@",
)
# Placeholders that reference a secret stored elsewhere, such as an environment or template variable.
PLACEHOLDER_PATTERN = re.compile(r"\$\{.*\}|\$[A-Z_]+|\{\{.*\}\}|<.*>|%[A-Z_]+%")
PREFILTER_PATTERN = "|".join(
    [*[pattern for pattern, _, _ in SECRET_PATTERNS.values()], *CONTEXT_PATTERNS]
)

GENERIC_CREDENTIAL_KIND = "credential"
SECRET_KINDS = (*SECRET_PATTERNS, GENERIC_CREDENTIAL_KIND)

# A dictionary word consists of letters, with optional hyphens, apostrophes or surrounding punctuation, and must appear
# in at least MIN_DOC_FREQUENCY distinct texts.
DICTIONARY_WORD_PATTERN = rf"^\p{{P}}*{LETTERS}+(?:['’-]{LETTERS}+)*\p{{P}}*$"
MIN_DOC_FREQUENCY = 3
LETTER_RUN = regex.compile(f"{LETTERS}+")


class Finding(NamedTuple):
    """A detected secret, with zero-based code point offsets (end exclusive).

    `log10_guesses` and `patterns` are set only for `credential` findings.
    """

    kind: str
    start: int
    end: int
    log10_guesses: float | None = None
    patterns: list[str] | None = None


FINDING_TYPES = (
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.float64(),
    pa.list_(pa.string()),
)
FINDINGS = pa.list_(pa.struct(dict(zip(Finding._fields, FINDING_TYPES))))


class SecretScanner:
    """Reports full matches of `SECRET_PATTERNS`, and hard-to-guess values in `CONTEXT_PATTERNS` as `credential`.

    Values scoring below `min_log10_guesses` are treated as placeholders or dictionary words. `words` is the
    dictionary, in descending order of frequency.
    """

    def __init__(self, words: Iterable[str] = (), min_log10_guesses: float = 6.0):
        self._guesser = GuessCostEstimator(words)
        self._min_cost = min_log10_guesses

    def findings(self, text: Column | str = "text") -> Column:
        """Return an array of `Finding`s sorted by start, then kind. Null or empty text yields an empty array."""

        def scan_chunk(texts: pa.Array) -> pa.Array:
            return pa.array(self._scan_all(texts), FINDINGS)

        return map_chunks(sanitize_utf8(text), scan_chunk, from_arrow_type(FINDINGS))

    def redacted(
        self, text: Column | str = "text", replacement: str = "[secret]"
    ) -> Column:
        """Replace each finding with `replacement`, merging overlapping spans. Null becomes an empty string."""

        def redact_chunk(texts: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), self._scan_all(texts))
            return pa.array(
                [_redact(text, findings, replacement) for text, findings in pairs],
                pa.string(),
            )

        return map_chunks(sanitize_utf8(text), redact_chunk, "string")

    def scan(self, text: str) -> list[Finding]:
        """Scan a single text and return its findings."""
        findings = [
            Finding(kind, *match.span())
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        spans = {
            match.span(match.lastindex)
            for pattern in CONTEXT_PATTERNS
            for match in re.finditer(pattern, text, re.ASCII)
        }
        for start, end in spans:
            if not PLACEHOLDER_PATTERN.fullmatch(text, start, end):
                cost, segments = self._guesser.cheapest(text[start:end])
                if cost >= self._min_cost:
                    findings.append(
                        Finding(
                            GENERIC_CREDENTIAL_KIND,
                            start,
                            end,
                            cost,
                            [segment.pattern for segment in segments],
                        )
                    )
        return sorted(
            findings,
            key=lambda finding: (
                finding.start,
                SECRET_KINDS.index(finding.kind),
                finding.end,
            ),
        )

    def _scan_all(self, texts: pa.Array) -> list[list[Finding]]:
        """Scan a batch, prefiltering with one combined regex so that only the few matching texts need a full scan."""
        candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        return [
            self.scan(texts[row].as_py()) if has_match else []
            for row, has_match in enumerate(candidate_mask)
        ]


def _redact(text: str, findings: list[Finding], replacement: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], replacement]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return distinct `text` values. If the duplicate hashes can be broadcast, only their texts are shuffled."""
    texts = docs.select(sanitize_utf8().alias("text"))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    duplicate_hashes = IdBitmap(
        hashed.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    if not duplicate_hashes.is_broadcast:
        return texts.distinct()
    return (
        duplicate_hashes.remove(hashed)
        .select("text")
        .union(duplicate_hashes.keep(hashed).select("text").distinct())
    )


def _extract_credential_words(text: str) -> set[str]:
    """Return the lowercased letter runs of all values found in credential contexts."""
    values = [
        match[match.lastindex]
        for pattern in CONTEXT_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
    ]
    return set(LETTER_RUN.findall(" ".join(values).lower()))


def _count_doc_frequencies(texts: pa.Array) -> pa.RecordBatch:
    """Count the document frequency of each candidate dictionary word, excluding texts that use it in a credential."""
    words = split_words(pc.ascii_lower(texts))
    pairs = np.sort(
        lengths_to_segment_ids(words.lengths).astype(np.int64) << 32 | words.codes
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    codes = pairs & 0xFFFFFFFF
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    counts = np.bincount(codes, minlength=len(words.distinct))
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(CONTEXT_PATTERNS))
    ).to_pylist():
        secret_words, doc_codes = (
            _extract_credential_words(texts[row].as_py()),
            codes[offsets[row] : offsets[row + 1]],
        )
        doc_words = words.distinct.take(doc_codes).to_pylist()
        counts[doc_codes] -= [
            secret_words.issuperset(LETTER_RUN.findall(word.lower()))
            for word in doc_words
        ]
    frequencies = pa.record_batch({"word": words.distinct, "occurrences": counts})
    return frequencies.filter(
        pc.match_substring_regex(words.distinct, DICTIONARY_WORD_PATTERN)
    )


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch[0]):
            yield _count_doc_frequencies(batch[0][chunk])


def corpus_dictionary(docs: DataFrame, max_words: int = 50_000) -> list[str]:
    """Return up to `max_words` words by descending document frequency, modeling a corpus-aware dictionary attack.

    To keep widely repeated secrets out of the dictionary, duplicate texts count once, and a text does not count toward
    a word that it uses in a credential context, even if the word also appears elsewhere in that text.
    """
    partial_counts = _deduplicate_texts(docs).mapInArrow(
        _count_chunks, "word string, occurrences bigint"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    vocabulary = work_table(
        counts.where(F.col("occurrences") >= MIN_DOC_FREQUENCY), "vocabulary"
    )
    return frequent_words(vocabulary, max_words)["word"].to_pylist()
