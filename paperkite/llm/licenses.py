"""Detect license statements in text using ordered signature rules.

Text is normalized to words separated by single spaces, so matching ignores case, punctuation and
line breaks. Words are also Unicode-normalized (*folded*) to handle curly quotes, no-break spaces,
ligatures and adjacent Chinese text. Each rule is a regex over the normalized text with a keyword
prefilter: it runs only if the text contains one of its keywords, and most texts contain none. A
detection contained in another is suppressed unless it has a higher priority. Partial overlaps are
resolved by priority, then length, then rule order.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from importlib.resources import files
from itertools import accumulate, chain, count

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.llm.batches import Batches, map_partitions
from paperkite.llm.documents import texts_of
from paperkite.llm.words import ASCII_WORD_BYTES

_SCAN_RESULT_SCHEMA = """doc_id long, n_words long, detections array<struct<
    rule: string, label: string, priority: int, start: long, end: long, suppressed_by: string>>"""

# Matches the UTF-8 encoding of any character other than ASCII and lowercase Latin-1 letters.
_NEEDS_FOLDING = re.compile(rb"[\xc2\xc4-\xf4]|\xc3[\x80-\x9e\xb7]")
_CJK_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}"
_FOLDED_WORD = regex.compile(
    rf"(?V1)[{_CJK_SCRIPTS}]|[[\p{{L}}\p{{N}}\p{{M}}]--[{_CJK_SCRIPTS}]]+"
)
_SYMBOL = regex.compile(r"[\p{S}\u200b]")
_INVISIBLE = regex.compile(r"\p{Cf}")
_WORD_CACHE_SIZE = 1 << 16

# Priority of each rule kind, reflecting the confidence that the text itself is under the license.
PRIORITIES = {
    "denial": 100,
    "tag": 95,
    "text": 90,
    "notice": 85,
    "link": 75,
    "name": 60,
    "hint": 30,
}


@dataclass(frozen=True)
class Rule:
    """A license signature. Every match must contain one of the keywords as a whole word.

    A rule without a label reports no license and only suppresses the matches it covers. If
    ``folded`` is false, the rule matches the original words, with only A-Z lowercased.
    """

    name: str
    label: str | None
    priority: int
    keywords: tuple[str, ...]
    pattern: str
    folded: bool = True


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules in the format described in ``license_rules.txt``."""
    rules: list[Rule] = []
    macros: dict[str, str] = {}
    section, rule_counter = "", count(1)
    for line in map(str.strip, text.splitlines()):
        if not line or line.startswith("#"):
            continue
        line = re.sub(r"<([a-z-]+)>", lambda match: macros[match[1]], line)
        if line.startswith("["):
            section, rule_counter = line.strip("[]"), count(1)
        elif not section:
            name, pattern = line.split(" = ")
            macros[name] = f"(?:{pattern})"
        else:
            kind, keywords, pattern = line.split(maxsplit=2)
            label = None if kind == "denial" else section
            name = f"{section}/{kind}-{next(rule_counter)}"
            rules.append(
                Rule(name, label, PRIORITIES[kind], tuple(keywords.split(",")), pattern)
            )
    return tuple(rules)


RULES = parse_rules(
    files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters. ``detections`` lists every
    match in text order, with its word range and the rule that suppressed it, if any. ``labels``
    contains the sorted, distinct licenses of the unsuppressed matches, and ``score`` is their
    highest priority divided by 100.

    No shuffle is required. Texts are never truncated; a null text is treated as empty and scores 0.
    Null IDs and duplicate rows are preserved, other columns are ignored, and empty input gives an
    empty result.
    """

    def scan_partition(batches: Batches) -> Iterator[list[dict]]:
        scanner = Scanner(rules)
        for batch in batches:
            records = zip(
                batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
            )
            yield [{"doc_id": doc_id, **scanner.scan(text)} for doc_id, text in records]

    def is_active(detection: Column) -> Column:
        return detection["suppressed_by"].isNull() & detection["label"].isNotNull()

    active_detections = F.filter("detections", is_active)
    return map_partitions(
        texts_of(docs), scan_partition, _SCAN_RESULT_SCHEMA
    ).withColumns(
        {
            "labels": F.array_sort(F.array_distinct(active_detections["label"])),
            "score": F.coalesce(F.array_max(active_detections["priority"]), F.lit(0))
            / 100,
        }
    )


@dataclass
class _Detection:
    order: int
    rule: Rule
    start: int
    end: int
    suppressed_by: str | None = None

    def described(self, word_offsets: Sequence[int]) -> tuple:
        """Return the output tuple, mapping the span from folded to original word positions."""
        rule = self.rule
        start = bisect_right(word_offsets, self.start)
        end = bisect_left(word_offsets, self.end)
        return rule.name, rule.label, rule.priority, start - 1, end, self.suppressed_by


def fold(word: bytes) -> tuple[bytes, ...]:
    """Unicode-normalize a word and split it into tokens. Each CJK character is its own token."""
    if not _NEEDS_FOLDING.search(word):
        return (word,)
    # Strip symbols first, otherwise NFKC would expand a trademark sign into letters.
    text = _INVISIBLE.sub("", _SYMBOL.sub(" ", word.decode()))
    text = unicodedata.normalize("NFKC", text).lower()
    return tuple(map(str.encode, _FOLDED_WORD.findall(text)))


class Scanner:
    """Matches rules against text, compiling each pattern lazily on its first keyword hit."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._fold = lru_cache(_WORD_CACHE_SIZE)(fold)
        self._patterns: dict[int, re.Pattern] = {}
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> dict:
        words = folded_words = text.translate(ASCII_WORD_BYTES).split()
        # Start offset of each original word in the folded words, followed by the final end offset.
        word_offsets: Sequence[int] = range(len(words) + 1)
        matched_keywords = self._keywords.intersection(words)
        if not text.isascii() and _NEEDS_FOLDING.search(text):
            tokens_per_word = [
                (word,) if word.isascii() else self._fold(word) for word in words
            ]
            folded_words = list(chain.from_iterable(tokens_per_word))
            word_offsets = list(accumulate(map(len, tokens_per_word), initial=0))
            matched_keywords |= self._keywords.intersection(folded_words)
        candidate_ids = {
            rule_id for word in matched_keywords for rule_id in self._gated[word]
        }
        unfolded_ids = {
            rule_id for rule_id in candidate_ids if not self._rules[rule_id].folded
        }
        detections = list(self._detect(folded_words, candidate_ids - unfolded_ids))
        for detection in self._detect(words, unfolded_ids):
            detections.append(
                replace(
                    detection,
                    start=word_offsets[detection.start],
                    end=word_offsets[detection.end],
                )
            )
        detections.sort(key=lambda x: (x.start, -x.end, -x.rule.priority, x.order))
        _mark_suppressed(detections)
        return {
            "n_words": len(words),
            "detections": [x.described(word_offsets) for x in detections],
        }

    def _detect(self, words: list[bytes], rule_ids: set[int]) -> Iterator[_Detection]:
        padded_text = b" " + b" ".join(words) + b" " if rule_ids else b""
        space_offsets: list[int] = []
        for rule_id in rule_ids:
            rule = self._rules[rule_id]
            if rule_id not in self._patterns:
                self._patterns[rule_id] = re.compile(
                    f" (?:{rule.pattern})(?= )".encode()
                )
            for match in self._patterns[rule_id].finditer(padded_text):
                space_offsets = space_offsets or list(
                    accumulate((len(word) + 1 for word in words), initial=0)
                )
                start, end = (
                    bisect_left(space_offsets, offset) for offset in match.span()
                )
                yield _Detection(rule_id, rule, start, end)


def _mark_suppressed(detections: list[_Detection]) -> None:
    """Set ``suppressed_by`` on overlapping detections. Input must be sorted by start, longest first."""
    open_detections: list[_Detection] = []
    for detection in detections:
        open_detections = [
            other for other in open_detections if other.end > detection.start
        ]
        for other in open_detections:
            if (
                other.end >= detection.end
                and other.rule.priority >= detection.rule.priority
            ):
                detection.suppressed_by = other.rule.name
                break
        else:
            open_detections.append(detection)
    rule_by_position: dict[int, str] = {}
    unsuppressed = [x for x in detections if x.suppressed_by is None]
    unsuppressed.sort(key=lambda x: (-x.rule.priority, x.start - x.end, x.order))
    for detection in unsuppressed:
        positions = range(detection.start, detection.end)
        detection.suppressed_by = next(
            (rule_by_position[x] for x in positions if x in rule_by_position), None
        )
        if detection.suppressed_by is None:
            rule_by_position.update(dict.fromkeys(positions, detection.rule.name))
