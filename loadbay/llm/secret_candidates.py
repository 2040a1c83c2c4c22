"""Find candidate credentials in text and extract their features for classification."""

import math
import re
import string
from bisect import bisect_right
from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Published access key and token formats for widely used services.
KEY_FORMATS = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    r"AIza[\w-]{35}",
    r"gh[pousr]_[A-Za-z0-9]{30,}",
    r"github_pat_\w{30,}",
    r"glpat-[\w-]{20,}",
    r"xox[abprs]-[A-Za-z0-9-]{10,}",
    r"[sr]k_(?:live|test)_[A-Za-z0-9]{16,}",
    r"sk-[\w-]{20,}",
)

# Common suffixes of variable and key names that hold credentials.
CREDENTIAL_NAMES = "password|passwd|passphrase|pwd|secret|token|key|credentials?|auth"

# Each pattern captures the candidate in group 1. On overlap, the earlier rule takes precedence.
# A match with no capture consumes a non-candidate run, to avoid rescanning it from every hyphen.
DETECTION_RULES = {
    "private_key": (
        r"(-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\w\s+/=:,\\]|-\w)*-----END [A-Z ]*KEY-----"
        r"|-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})+)"
    ),
    "web_token": r"\b(?:(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})|eyJ[\w-]*)",
    "key_format": rf"\b({'|'.join(KEY_FORMATS)})",
    "url_password": r"://[^\s:/@]+:([^\s/@]{3,})@",
    "quoted_value": rf"""(?i)(?:{CREDENTIAL_NAMES})["']? *(?::=?|=>?) *["']([^"'\n]{{6,}})["']""",
    "bare_value": rf"""(?i)(?:(?:{CREDENTIAL_NAMES}) *[:=]|bearer ) *([^\s"',;&]{{6,}})""",
    "opaque": r"([\w+/-]{24,}={0,2})",
}

CONTEXT_WORDS = 3
CONTEXT_CHARS = 60

# Only dictionary words of these lengths count towards coverage.
WORD_LENGTHS = range(4, 17)

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CHAR_TO_CLASS = {
    char: class_id for class_id, chars in enumerate(_CHAR_CLASSES) for char in chars
}
_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[^\W\d_][^\W\d_A-Z]*")


class Candidate(NamedTuple):
    """A rule match at ``start`` (0-based code point offset), with its same-line context."""

    rule: str
    start: int
    value: str
    before: str
    after: str


CANDIDATE_SCHEMA = (
    "rule: string, start: bigint, value: string, before: string, after: string"
)


def extract_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Scan each text in full and return its non-overlapping candidates, sorted by position.

    Arrow's linear-time regex matcher prefilters the texts for each rule.
    """
    candidates = [[] for _ in range(len(texts))]
    for rule, pattern in DETECTION_RULES.items():
        has_match = pc.match_substring_regex(texts, pattern).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match):
            matches = _find_rule_matches(rule, texts[row].as_py(), candidates[row])
            candidates[row] = sorted(
                [*candidates[row], *matches], key=lambda c: c.start
            )
    return candidates


def shape_features(value: str, dictionary: Collection[str]) -> list[float]:
    """Compute a candidate's length, entropy, dictionary coverage and character transition rates.

    Rates are computed for each pair of character classes (lowercase, uppercase, digit, other),
    for class changes overall, and for repeated or sequential characters.
    """
    size = max(len(value), 1)
    num_classes = len(_CHAR_CLASSES) + 1
    transitions = [0] * num_classes**2
    num_changes = 0
    num_sequential = 0
    for char, next_char in zip(value, value[1:]):
        char_class = _CHAR_TO_CLASS.get(char, num_classes - 1)
        next_class = _CHAR_TO_CLASS.get(next_char, num_classes - 1)
        transitions[char_class * num_classes + next_class] += 1
        num_changes += char_class != next_class
        num_sequential += 0 <= ord(next_char) - ord(char) <= 1
    entropy = sum(
        count / size * math.log2(size / count) for count in Counter(value).values()
    )
    counts = (
        _count_dictionary_chars(value, dictionary),
        num_changes,
        num_sequential,
        *transitions,
    )
    return [len(value), entropy, *(count / size for count in counts)]


def context_terms(candidate: Candidate, path: str | None) -> set[str]:
    """Return the rule name, path words and surrounding words, each prefixed with its role."""
    before = _words(candidate.before)[-CONTEXT_WORDS:]
    words_by_role = {
        "rule": [candidate.rule],
        "path": _words(path or ""),
        "last": before[-1:],
        "before": before,
        "after": _words(candidate.after)[:CONTEXT_WORDS],
    }
    return {f"{role}:{word}" for role, words in words_by_role.items() for word in words}


def _find_rule_matches(
    rule: str, text: str, existing: list[Candidate]
) -> Iterator[Candidate]:
    ends = [candidate.start + len(candidate.value) for candidate in existing]
    for match in re.finditer(DETECTION_RULES[rule], text, re.ASCII):
        if match[1] is None:
            continue
        start, end = match.span(1)
        next_idx = bisect_right(ends, start)
        if next_idx == len(existing) or end <= existing[next_idx].start:
            before = text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2]
            after = text[end : end + CONTEXT_CHARS].partition("\n")[0]
            yield Candidate(rule, start, match[1], before, after)


def _count_dictionary_chars(value: str, dictionary: Collection[str]) -> int:
    """Count the characters of ``value`` that are part of a dictionary word."""
    num_covered = 0
    for letters in re.findall("[a-z]+", value.lower()):
        covered_end = 0
        for start in range(len(letters)):
            for end in (start + length for length in WORD_LENGTHS):
                if (
                    covered_end < end <= len(letters)
                    and letters[start:end] in dictionary
                ):
                    num_covered += end - max(start, covered_end)
                    covered_end = end
    return num_covered


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]
