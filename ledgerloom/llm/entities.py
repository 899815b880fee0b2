"""Detect personally identifiable information (PII) and credentials in text."""

import ipaddress
from collections.abc import Callable, Container, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ledgerloom.llm import names

NUMBER_KINDS = ("card", "phone", "national_id")
NAME_KIND = "name"
# Maps a given name's gender to its role. The only other name role is 'surname'.
NAME_ROLES = {names.FEMALE: "female_name", names.MALE: "male_name", None: "given_name"}

# One- and two-digit country calling codes. All others have three digits.
_SHORT_CALLING_CODES = "7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"


class Mention(NamedTuple):
    """An entity's span in code points, with a canonical value shared by all its spellings."""

    start: int
    end: int
    kind: str
    value: str


class DetectedEntities(NamedTuple):
    """Detection results, with one list per input text in each field. Names are lowercased.

    Attributes:
        mentions: Sorted, non-overlapping mentions of all entity kinds except names.
        names: Person names identified from the text alone, each with its role.
        pairs: Remaining pairs of capitalised words, as (given name, surname) candidates.
    """

    mentions: list[list[Mention]]
    names: list[list[tuple[str, str]]]
    pairs: list[list[tuple[str, str]]]


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(number, 10)) for number in weighted)


def iban_remainder(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True


class _Detector(NamedTuple):
    """A regex detection rule for one entity kind.

    ``hint`` prefilters the whole batch in linear time; ``pattern`` runs only on matching texts.
    """

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[str], bool] = bool


# For matches with the same start, the longest takes precedence, with ties broken by detector order.
# \K excludes the preceding text from the match, so country codes and key prefixes are preserved.
_DETECTORS = (
    _Detector(
        "secret",
        r"(?i)(key|token|secret|password|passwd)[\"']? ?[:=]",
        r"(?i)(?:key|token|secret|password|passwd)[\"']? ?[:=] ?[\"']?\K[\w+/=-]{8,}+",
        lambda value: any(map(str.isdigit, value)),
    ),
    _Detector(
        "secret",
        r"(?i)passw(or)?d[\"']? ?[:=]",
        r"(?i)passw(?:or)?d[\"']? ?[:=] ?[\"']?\K[^\s\"']{7,127}\w",
        lambda value: not value.isalpha(),
    ),
    _Detector(
        "secret",
        r"AKIA|gh[pousr]_|sk-|xox[abp]-",
        r"\b(?:AKIA\K[A-Z0-9]{16}\b|(?:gh[pousr]_|sk-|xox[abp]-)\K[A-Za-z0-9_-]{20,}+)",
    ),
    _Detector("secret", "eyJ", r"(?a)\beyJ[\w-]{8,512}+\.\K[\w-]{8,}+\.[\w-]{8,}+"),
    _Detector("secret", "Bearer ", r"(?a)\bBearer \K[\w+/=-]{20,}+"),
    _Detector(
        "secret", r"://[^/]+:[^/]+@", r"://[^\s/:@]{1,64}+:\K[^\s/@]{1,128}+(?=@)"
    ),
    _Detector(
        "secret",
        "PRIVATE KEY-----",
        r"(?a)-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s++\K(?:\s*+[\w+/=]++)++(?=\s*-----END)",
    ),
    _Detector(
        "email", "@", r"\b\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}\p{L}{2,24}\b"
    ),
    _Detector(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        lambda value: iban_remainder(value) == 1,
    ),
    _Detector(
        "card",
        r"\d{4}[ -]?\d{4}",
        r"(?a)\b(?<!\d\.)[2-6]\d{3}(?:\d{9,15}|([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))\b",
        lambda value: luhn_sum(value) % 10 == 0,
    ),
    _Detector("national_id", r"\d-\d\d-\d", r"(?a)\b(?<!-)\d{3}-\d{2}-\d{4}\b(?!-)"),
    _Detector(
        "ip",
        r"\d\.\d+\.\d",
        r"(?a)\b(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}\b(?!\.\d)",
        _is_ip_address,
    ),
    _Detector(
        "ip",
        r"[[:xdigit:]]{4}:[[:xdigit:]]*:",
        r"(?i)\b(?<!:)(?!0000)[0-9a-f]{4}(?:::?[0-9a-f]{1,4}){1,7}\b",
        _is_ip_address,
    ),
    _Detector(
        "mac",
        r"([[:xdigit:]]{2}:){5}",
        r"(?i)\b(?<!:)[0-9a-f]{2}(?::[0-9a-f]{2}){5}\b(?!:[0-9a-f])",
    ),
    _Detector(
        "phone",
        r"\d{3}[ .-]?\d{4}",
        r"(?a)(?:\(\d{3}\) ?\d{3}[ .-]?|\b\d{3}[.-]\d{3}[.-])\d{4}\b",
    ),
    _Detector(
        "phone",
        r"\+\d",
        r"(?a)\B\+(?:1[ .-]?\K(?:\d{3}[ .-]?){2}\d{4}"
        rf"|(?:[2-9]\d?[ .-]|(?>{_SHORT_CALLING_CODES}|[2-9]\d\d)[ .-]?)\K\d(?:[ -]?\d){{6,11}})\b",
    ),
)

_CAPITALISED_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?\b"
_TITLE = "|".join(names.TITLES)
_GIVEN_NAME = "|".join(
    name.title()
    for script in names.SCRIPTS.values()
    for given_names in script.given_names.values()
    for name in given_names
)
_NOT_TITLE_LOOKAHEAD = rf"(?!(?:{_TITLE})\b)"
_NAME_OR_CAPITALS = rf"\b(?:{_CAPITALISED_WORD}|(?:\p{{Lu}}['’])?\p{{Lu}}{{3,31}}+\b)"
_INTRODUCTION = f"(?i:{'|'.join(names.INTRODUCTIONS)})"
_PARTICLE = "|".join(names.PARTICLES)
_SURNAME = rf"(?:(?:\p{{Lu}}\.|{_PARTICLE}) ){{0,3}}(?P<surname>{_CAPITALISED_WORD})"
_FULL_NAME = rf"\b(?P<given>{_CAPITALISED_WORD}) {_SURNAME}"
_PERSON_HINT = (
    rf"(({_TITLE})\.?|\p{{Lu}}[^\s.,]+|{_INTRODUCTION}) (({_PARTICLE}) )*\p{{Lu}}"
)
_PERSON = (
    rf"\b(?:(?P<title>{_TITLE})\.? (?:(?P<given>{_CAPITALISED_WORD}) )?{_SURNAME}"
    rf"|(?P<given>{_GIVEN_NAME}) {_SURNAME}"
    rf"|{_INTRODUCTION} {_NOT_TITLE_LOOKAHEAD}(?P<given>{_CAPITALISED_WORD})(?: {_SURNAME})?"
    rf"|(?i:{'|'.join(names.NAME_PREFIX_CUES)})\s{{1,4}}{_NOT_TITLE_LOOKAHEAD}{_FULL_NAME}"
    rf"|{_FULL_NAME} (?:{'|'.join(names.NAME_SUFFIX_CUES)})\b)"
)


def find_entities(texts: pa.Array) -> DetectedEntities:
    entities = DetectedEntities(
        *([[] for _ in range(len(texts))] for _ in DetectedEntities._fields)
    )
    for detector in _DETECTORS:
        for row, text in _iter_matching_texts(texts, detector.hint):
            for match in regex.finditer(detector.pattern, text):
                value = _canonicalize(detector.kind, match[0])
                if detector.is_valid(value):
                    entities.mentions[row].append(
                        Mention(*match.span(), detector.kind, value)
                    )
    for row, text in _iter_matching_texts(texts, _PERSON_HINT):
        matches = regex.finditer(_FULL_NAME, text, overlapped=True)
        pairs = {
            (match["given"].lower(), match["surname"].lower()) for match in matches
        }
        emails = [
            mention.value
            for mention in entities.mentions[row]
            if mention.kind == "email"
        ]
        roles = _infer_name_roles(text, sorted(pairs), emails)
        entities.names[row] += roles.items()
        entities.pairs[row] += sorted(
            pair for pair in pairs if not roles.keys() >= set(pair)
        )
    return entities._replace(
        mentions=[
            _drop_overlapping_mentions(mentions) for mentions in entities.mentions
        ]
    )


def add_name_mentions(
    mentions: list[Mention], text: str, known_names: Container[str]
) -> list[Mention]:
    """Add capitalised or uppercase occurrences of ``known_names``, dropping any overlaps."""
    words = regex.finditer(_NAME_OR_CAPITALS, text) if known_names else ()
    candidates = (Mention(*word.span(), NAME_KIND, word[0].lower()) for word in words)
    return _drop_overlapping_mentions(
        [
            *mentions,
            *(mention for mention in candidates if mention.value in known_names),
        ]
    )


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
        yield row, texts[row].as_py()


def _canonicalize(kind: str, raw_value: str) -> str:
    if kind in NUMBER_KINDS or kind == "iban":
        return "".join(filter(str.isalnum, raw_value))
    if kind == "ip" and _is_ip_address(raw_value):
        return ipaddress.ip_address(raw_value).compressed
    return raw_value if kind == "secret" else raw_value.lower()


def _infer_name_roles(
    text: str, pairs: list[tuple[str, str]], emails: list[str]
) -> dict[str, str]:
    """Infer name roles from titles, context phrases, known given names and email local parts."""
    matches = regex.finditer(_PERSON, text)
    people = (match.group("given", "surname", "title") for match in matches)
    local_part_tokens = {
        frozenset(regex.findall(r"[\p{L}-]+", email.partition("@")[0]))
        for email in emails
    }
    email_owners = ((*pair, None) for pair in pairs if set(pair) in local_part_tokens)
    roles = {}
    for given_name, surname, title in chain(people, email_owners):
        if given_name and roles.get(given_name.lower()) in (None, NAME_ROLES[None]):
            gender = names.infer_given_name_gender(given_name) or names.TITLES.get(
                title
            )
            roles[given_name.lower()] = NAME_ROLES[gender]
        if surname:
            roles.setdefault(surname.lower(), "surname")
    return roles


def _drop_overlapping_mentions(mentions: list[Mention]) -> list[Mention]:
    non_overlapping = []
    for mention in sorted(mentions, key=lambda m: (m.start, -m.end)):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping
