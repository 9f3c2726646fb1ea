"""Rule-based PII detection, candidate span generation and feature extraction for the span classifier.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
EMAIL, IP, CARD, PHONE, SSN, IBAN, SECRET = range(len(KINDS))


class Span(NamedTuple):
    """A code point range ``[start, end)`` with an index into ``KINDS``. Spans sort by start and then kind."""

    start: int
    kind: int
    end: int


# Every certain span and every candidate contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = (
    r"[0-9@=:_]|[A-Z]{16}|(?i:[\[({<](at|dot)[\])}>]| dot | at [\pL_-]+\.[\pL_-])"
)

_CERTAIN_PATTERNS = {
    EMAIL: re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    IP: re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    CARD: re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    PHONE: re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}

_AT = r"(?: ?@ ?| ?[\[({<]at[\])}>] ?| at )"
_DOT = r"(?:\.| ?[\[({<]dot[\])}>] ?| dot )"
_LOOSE_EMAIL = rf"(?i)(?<![\w.%+-])([\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++)"
# High-recall candidate generators: (kind, cheap prefilter, pattern whose capture group is the span).
_CANDIDATE_PATTERNS = tuple(
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in (
        (EMAIL, r"[@\[({<]| (?i:at [\w-]++(?:\.[\w-]| dot ))", _LOOSE_EMAIL),
        (
            IP,
            r"[0-9][.\[]",
            r"(?<![0-9])([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9])",
        ),
        (IP, r":", r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
        (
            IBAN,
            r"[A-Z][0-9]",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}(?: ?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){1,6})\b",
        ),
        (SECRET, r"[=:]", r"""[=:] ?["']([^\s"']{6,}+)["']"""),
        (SECRET, r"[=:]", r"""[=:] ?(?=[^\s"',;]{6})((?:[^\s"',;.]++|\.(?=\w))++)"""),
        (
            SECRET,
            r"[0-9_]|[A-Z]{16}",
            r"(?a)(?<![\w+/-])(?=[\w+/-]{16})(?=[A-Z]{16}|[A-Za-z+/-]*+[0-9_])([\w+/-]++)",
        ),
    )
)
_DIGITS = re.compile(r"[0-9]+")
_NUMBER_RUN = re.compile(r"[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
# Maximum number of digit groups in a phone or card number.
_MAX_GROUPS = 6
_MIN_IBAN_CHARS = 15

# Context keywords for each kind, in KINDS order, followed by keywords that indicate non-PII identifiers.
_CONTEXT_CUES = tuple(
    re.compile(keywords)
    for keywords in (
        r"mail|contact|write to|reach|correo|courriel",
        r"\bip|host|server|address|client|login from",
        r"card|visa|amex|karte|carte|tarjeta|\bcc\b",
        r"phone|\bt[eé]l|call|mobil|m[oó]vil|\bfax|\bcell|handy|whatsapp",
        r"\bssn|social security|tax id",
        r"iban|account|konto|compte|cuenta",
        r"pass(?:word|wort|wd|e)?\b|\bpwd|secret|token|key\b|credential|bearer|contraseña",
    )
)
_NON_PII_CUE = re.compile(
    r"order|invoice|isbn|version|commit|\bsha-?[0-9]|md5|checksum|\bref\b|serial|total|tracking|\bsku|\bid\b"
)
_CONTEXT_CHARS = 32

_COUNTED_CHARS = (" ", "-", ".", "/", ":", "(", ")", "_", "@")
_SHAPE_PATTERNS = tuple(
    map(
        re.compile,
        (
            r"^\+",
            r"^[0-9a-fA-F]+$",
            r"\b(?:19|20)[0-9]{2}([-./])[01]?[0-9]\1[0-3]?[0-9]\b",
            r"\b[0-3]?[0-9]([-./])[0-3]?[0-9]\1(?:19|20)[0-9]{2}\b",
            r"^(?:1[5-9]|20)[0-9]{2}[- ](?:1[5-9]|20)[0-9]{2}\b",
            r"^(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|[sp]k[-_]|eyJ)",
            r"(?i)[\[({<](?:at|dot|\.)[\])}>]",
            r"(?i) dot ",
            r"(?i)\W(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$",
            r"::",
        ),
    )
)
_CHARACTER_RUNS = re.compile(r"[a-z]+|[A-Z]+|[0-9]+")
_LEFT_CONTEXT_PATTERNS = tuple(
    re.compile(rf"{suffix}\Z")
    for suffix in (
        r"\w",
        r"[\"']",
        r"= ?[\"']?",
        r"[$€£#]",
        r"[+(]",
        r"\w[-./]",
        r"[0-9] ",
        r"[0-9]\) ?",
    )
)
_RIGHT_CONTEXT_PATTERNS = tuple(
    re.compile(prefix)
    for prefix in (
        r"\w",
        r"[\"']",
        r"[-./,:]\w",
        r" \(?[0-9]",
        r"\) ?[0-9]",
        r" [0-9]{1,4}\b(?!\.[0-9])",
    )
)


def find_certain_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, as sorted spans.

    IP octets must be at most 255, card numbers must have 14 to 19 digits and pass the Luhn check, and phone
    numbers must start with + and have 10 to 15 digits. A match that fails validation is not retried.
    """
    kinds = (EMAIL, IP, CARD, PHONE) if "@" in text else (IP, CARD, PHONE)
    matches = (
        (kind, match)
        for kind in kinds
        for match in _CERTAIN_PATTERNS[kind].finditer(text)
        if match.lastindex
    )
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, match in matches
        if _is_certain(kind, match[0])
    )


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield possibly overlapping candidates: high-recall matches and all digit group runs of a plausible length."""
    for kind, prefilter, pattern in _CANDIDATE_PATTERNS:
        for match in pattern.finditer(text) if prefilter.search(text) else ():
            start, end = match.span(1)
            yield Span(start, kind, end)
            if kind == IBAN:
                # The greedy pattern consumes any number that follows, so also yield shorter spans.
                yield from (
                    Span(start, kind, pos)
                    for pos in range(start + _MIN_IBAN_CHARS, end)
                    if text[pos] == " "
                )
    for run in _NUMBER_RUN.finditer(text):
        groups = [group.span() for group in _DIGITS.finditer(text, *run.span())]
        for first_idx, (start, _) in enumerate(groups):
            digit_count = 0
            for group_start, end in groups[first_idx : first_idx + _MAX_GROUPS]:
                digit_count += end - group_start
                prev_char = text[start - 1 : start]
                has_prefix = prev_char == "+" or (
                    prev_char == "(" and text.find(")", start, end) >= 0
                )
                for kind, min_digits, max_digits in (
                    (CARD, 13, 19),
                    (PHONE, 7, 15),
                    (SSN, 9, 9),
                ):
                    if min_digits <= digit_count <= max_digits:
                        yield Span(start - has_prefix, kind, end)


def extract_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector, covering its kind, format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    lengths = [len(group) for group in groups]
    return [
        *(span.kind == kind for kind in range(len(KINDS))),
        *(
            len(value),
            len(digits),
            len(groups),
            lengths[0],
            lengths[-1],
            min(lengths),
            max(lengths),
        ),
        *(
            sum(map(predicate, value)) / len(value)
            for predicate in (str.isdigit, str.isupper, str.islower)
        ),
        len(set(value)) / len(value),
        len(_CHARACTER_RUNS.findall(value)) / len(value),
        int(digits[:1] or -1),
        _passes_validation(span.kind, value, groups),
        *map(value.count, _COUNTED_CHARS),
        *(bool(pattern.search(value)) for pattern in _SHAPE_PATTERNS),
        *(
            bool(pattern.search(left_context[-4:]))
            for pattern in _LEFT_CONTEXT_PATTERNS
        ),
        *(bool(pattern.match(text, span.end)) for pattern in _RIGHT_CONTEXT_PATTERNS),
        *(
            _distance_to_cue(cue, left_context)
            for cue in (_CONTEXT_CUES[span.kind], _NON_PII_CUE)
        ),
    ]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_certain(kind: int, value: str) -> bool:
    groups = _DIGITS.findall(value)
    digit_count = sum(map(len, groups))
    if kind == PHONE:
        return 10 <= digit_count <= 15
    if kind == CARD and not 14 <= digit_count <= 19:
        return False
    return kind == EMAIL or _passes_validation(kind, value, groups)


def _passes_validation(kind: int, value: str, groups: list[str]) -> bool:
    if kind == IP:
        return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
    if kind == CARD:
        return luhn_remainder("".join(groups)) == 0
    return kind == IBAN and iban_remainder(value) == 1


def _distance_to_cue(cue: re.Pattern, left_context: str) -> int:
    return min(
        (len(left_context) - match.end() for match in cue.finditer(left_context)),
        default=_CONTEXT_CHARS,
    )
