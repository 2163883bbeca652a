"""Password guess count estimation, based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016).

The attacker is assumed to try concatenations of words, dates, repeats, keyboard walks and arbitrary characters. The
cost of a value is that of its minimum-cost segmentation into these patterns. Costs are log10 of the number of guesses,
so they are additive.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from math import comb, inf, log10
from typing import NamedTuple

# Passwords and placeholders that are tried before any other word.
COMMON_WORDS = (
    "password",
    "123456",
    "qwerty",
    "admin",
    "secret",
    "test",
    "example",
    "changeme",
    "letmein",
    "welcome",
    "default",
    "token",
    "key",
    "api",
    "your",
    "here",
    "none",
    "null",
    "true",
    "false",
    "root",
    "user",
    "guest",
    "login",
    "pass",
    "dummy",
    "sample",
    "placeholder",
    "redacted",
    "hidden",
    "required",
    "string",
    "value",
    "todo",
    "foo",
    "bar",
    "master",
    "monkey",
    "dragon",
    "iloveyou",
    "football",
    "baseball",
    "sunshine",
    "princess",
    "hello",
    "hunter",
)
# US keyboard rows as (unshifted keys, shifted keys, left offset in half-key widths).
KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
KEY_POSITIONS = {
    key: (row, offset + 2 * column)
    for row, (*layers, offset) in enumerate(KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
SHIFTED_KEYS = frozenset("".join(shifted for _, shifted, _ in KEYBOARD))
DIRECTIONS = frozenset([(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)])
LEET_SUBSTITUTIONS = str.maketrans("@43!10$57", "aaeiiosst")

DAY = r"(?:0[1-9]|[12]\d|3[01])"
MONTH = r"(?:0[1-9]|1[0-2])"
YEAR = r"(?:19|20)\d\d"
# Date format regexes, mapped to the number of possible dates in each format.
DATE_PATTERNS = {
    YEAR: 200,
    rf"{DAY}{MONTH}\d\d|{MONTH}{DAY}\d\d|\d\d{MONTH}{DAY}": 3 * 366 * 100,
    rf"{DAY}{MONTH}{YEAR}|{MONTH}{DAY}{YEAR}|{YEAR}{MONTH}{DAY}": 3 * 366 * 200,
    rf"(?:{DAY}[-/.]{MONTH}|{MONTH}[-/.]{DAY})[-/.]{YEAR}|{YEAR}[-/.]{MONTH}[-/.]{DAY}": 9
    * 366
    * 200,
}

SHORTEST_WORD = 2
LONGEST_WORD = 24
SHORTEST_WALK = 3
LONGEST_REPEATED = 16
# Each segment after the first adds the cost of choosing among the five pattern types.
SEGMENT_JOIN_COST = log10(5)


class Segment(NamedTuple):
    """A span of a value (end exclusive) and the cost of guessing it as a single pattern."""

    start: int
    end: int
    pattern: str
    cost: float


def character_cost(character: str) -> float:
    """Return the cost of brute-forcing one character, based on the size of its character class."""
    if not character.isascii():
        return log10(100)
    return log10(
        10
        if character.isdigit()
        else 26 if character.islower() else 52 if character.isupper() else 33
    )


def _find_true_runs(flags: Iterable[bool]) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end of each maximal run of true values."""
    start = 0
    for flag, run in groupby(flags):
        end = start + sum(1 for _ in run)
        if flag:
            yield start, end
        start = end


def _variation_cost(num_changed: int, length: int) -> float:
    """Return the cost of guessing which characters of a known segment were capitalized, shifted or substituted."""
    return log10(2 * comb(length, num_changed)) if num_changed else 0.0


def _find_dates(value: str) -> Iterator[Segment]:
    for pattern, num_dates in DATE_PATTERNS.items():
        for match in re.finditer(f"(?=({pattern}))", value, re.ASCII):
            yield Segment(*match.span(1), "date", log10(num_dates))


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    positions = [KEY_POSITIONS.get(key, (inf, inf)) for key in value]
    moves = [
        (curr[0] - prev[0], curr[1] - prev[1]) for prev, curr in pairwise(positions)
    ]
    for start, last in _find_true_runs(move in DIRECTIONS for move in moves):
        if (length := last + 1 - start) >= SHORTEST_WALK:
            turns = sum(prev != curr for prev, curr in pairwise(moves[start:last]))
            base_cost = log10(len(SHIFTED_KEYS) * len(DIRECTIONS) * length)
            turn_cost = turns * log10(len(DIRECTIONS) - 1) + _variation_cost(
                turns, length - 2
            )
            shift_cost = _variation_cost(
                sum(key in SHIFTED_KEYS for key in value[start : last + 1]), length
            )
            yield Segment(start, last + 1, "walk", base_cost + turn_cost + shift_cost)


class GuessCostEstimator:
    """Estimates guess costs using a ranked dictionary of `COMMON_WORDS` followed by `words`."""

    def __init__(self, words: Iterable[str] = ()):
        ranked_words = dict.fromkeys(word.lower() for word in (*COMMON_WORDS, *words))
        self._costs = {word: log10(rank) for rank, word in enumerate(ranked_words, 1)}

    def patterns(self, value: str) -> list[Segment]:
        """Return all dictionary words and dates in a value, and all maximal keyboard walks and repeats."""
        return [
            *self._words(value),
            *_find_dates(value),
            *_find_keyboard_walks(value),
            *self._repeats(value),
        ]

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return a value's minimum cost and a segmentation achieving it, in linear time. An empty value costs 0."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)

        # best[n] holds the minimum cost and last segment for the first n characters. `brute_force` is the best
        # brute-force candidate for that last segment: at each step it is extended by one character or restarted.
        best: list[tuple[float, Segment | None]] = [(-SEGMENT_JOIN_COST, None)]
        brute_force = Segment(0, 0, "brute force", 0.0)
        for end, character in enumerate(value, 1):
            if best[-1][0] < best[brute_force.start][0] + brute_force.cost:
                brute_force = Segment(end - 1, end - 1, brute_force.pattern, 0.0)
            brute_force = Segment(
                brute_force.start,
                end,
                brute_force.pattern,
                brute_force.cost + character_cost(character),
            )
            candidates = [brute_force, *segments_by_end.get(end, ())]
            best.append(
                min(
                    (best[last.start][0] + SEGMENT_JOIN_COST + last.cost, last)
                    for last in candidates
                )
            )

        segments, last = [], best[-1][1]
        while last:
            segments.append(last)
            last = best[last.start][1]
        return max(best[-1][0], 0.0), segments[::-1]

    def _words(self, value: str) -> Iterator[Segment]:
        lowered = "".join(character.lower()[0] for character in value)
        for normalized in dict.fromkeys(
            [lowered, lowered.translate(LEET_SUBSTITUTIONS)]
        ):
            for start in range(len(value)):
                for end in range(
                    start + SHORTEST_WORD, min(start + LONGEST_WORD, len(value)) + 1
                ):
                    if (word := normalized[start:end]) in self._costs:
                        original = value[start:end]
                        num_changed = sum(
                            expected != actual
                            for expected, actual in zip(word, original)
                        )
                        is_title = num_changed and original == word.capitalize()
                        variation_cost = (
                            log10(2)
                            if is_title
                            else _variation_cost(num_changed, len(word))
                        )
                        yield Segment(
                            start, end, "word", self._costs[word] + variation_cost
                        )

    def _repeats(self, value: str) -> Iterator[Segment]:
        unit_costs: dict[str, float] = {}
        for period in range(1, min(LONGEST_REPEATED, len(value) // 2) + 1):
            for start, end in _find_true_runs(map(str.__eq__, value, value[period:])):
                if end - start >= period:
                    if (unit := value[start : start + period]) not in unit_costs:
                        unit_costs[unit] = self.cheapest(unit)[0]
                    yield Segment(
                        start,
                        end + period,
                        "repeat",
                        unit_costs[unit] + log10((end - start) / period + 1),
                    )
