"""Generate format-preserving surrogate values for entities from a secret key.

Every attempt preserves the format. Early attempts also preserve the vowel/consonant pattern and map
each email domain to a single surrogate. Later attempts sample from all values of the format, or
generate increasingly long synthetic names.
"""

import hashlib
import hmac
import ipaddress
import re
import string
from collections.abc import Sequence

from ledgerloom.llm import names
from ledgerloom.llm.entities import (
    NAME_KIND,
    NAME_ROLES,
    NUMBER_KINDS,
    iban_remainder,
    luhn_sum,
)

SYNTHETIC_ATTEMPTS = 16

_SIMILAR_SURROGATE_ATTEMPTS = 5
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEX_LETTERS = "abcdef"
_GENDER_BY_ROLE = {role: gender for gender, role in NAME_ROLES.items()}


class _KeyedRandom:
    """Deterministic RNG seeded by an HMAC of the seed values; unpredictable without the key."""

    def __init__(self, key: bytes, *seed_values: object):
        self._state = hmac.digest(key, repr(seed_values).encode(), "sha256")

    def pick[T](self, options: Sequence[T]) -> T:
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]


def generate_surrogate(key: bytes, role: str, value: str, attempt: int) -> str:
    """Generate a surrogate for the canonical ``value``.

    ``role`` is an entity kind or a name role. Each ``attempt`` generates a new candidate.
    """
    rng = _KeyedRandom(key, role, value, attempt)
    keep_similar = attempt < _SIMILAR_SURROGATE_ATTEMPTS
    if role == "surname" or role in _GENDER_BY_ROLE:
        return _generate_name(role, value, rng, attempt // _SIMILAR_SURROGATE_ATTEMPTS)
    match role:
        case "email":
            local_part, _, domain = value.partition("@")
            host, _, tld = domain.rpartition(".")
            host = _substitute_characters(
                host, _KeyedRandom(key, domain) if keep_similar else rng, keep_similar
            )
            return (
                f"{_substitute_characters(local_part, rng, keep_similar)}@{host}.{tld}"
            )
        case "card":
            payload = value[0] + _substitute_characters(value[1:-1], rng, keep_similar)
            return f"{payload}{-luhn_sum(payload + '0') % 10}"
        case "iban":
            country = value[:2]
            account = _substitute_characters(value[4:], rng, keep_similar)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
            )
        case "ip" if "." in value:
            return ".".join(
                str(rng.pick(_OCTETS_BY_LENGTH[len(octet)]))
                for octet in value.split(".")
            )
        case "ip":
            return re.sub(
                r"[1-9a-f]\w*",
                lambda group: _random_hex_number(len(group[0]), rng),
                value,
            )
        case "mac":
            return re.sub(
                r"\w", lambda _: rng.pick(string.digits + _HEX_LETTERS), value
            )
        case "secret" if keep_similar and set(value) <= set(string.hexdigits + "-"):
            letters = _HEX_LETTERS.upper() if value.isupper() else _HEX_LETTERS
            return re.sub(
                "[a-zA-Z]",
                lambda _: rng.pick(letters),
                _substitute_characters(value, rng, True),
            )
    return _substitute_characters(value, rng, keep_similar)


def match_formatting(surrogate: str, kind: str, mention: str) -> str:
    """Format a surrogate with the separators, padding and case of the original mention."""
    if kind == "secret":
        return surrogate
    if kind in NUMBER_KINDS or kind == "iban":
        replacements = iter(surrogate)
        return "".join(
            next(replacements) if char.isalnum() else char for char in mention
        )
    if kind == "ip" and ":" in mention:
        surrogate = _match_ipv6_groups(mention, surrogate)
    if mention.isupper():
        return surrogate.upper()
    return surrogate.title() if kind == NAME_KIND else surrogate


def _random_hex_number(n_digits: int, rng: _KeyedRandom) -> str:
    return f"{rng.pick(range(16 ** (n_digits - 1), 16**n_digits)):x}"


def _match_ipv6_groups(mention: str, address: str) -> str:
    """Format ``address`` with the padding and ``::`` compression of ``mention``.

    A surrogate has zero groups in the same positions as the original, so it can omit the same ones.
    """
    numbers = [
        int(group, 16) for group in ipaddress.ip_address(address).exploded.split(":")
    ]
    groups = mention.split(":")
    gap_index = groups.index("") if "" in groups else len(groups)
    indices = (i if i < gap_index else i - len(groups) for i in range(len(groups)))
    return ":".join(groups[i] and f"{numbers[i]:0{len(groups[i])}x}" for i in indices)


def _substitute_characters(text: str, rng: _KeyedRandom, keeps_sound: bool) -> str:
    """Replace digits with random digits, and letters with letters of the same script and case."""

    def substitute(char: str) -> str:
        if not char.isalnum():
            return char
        script = names.detect_script(char)
        if not (
            keeps_sound
            and script
            and script.vowels[0] in names.get_alphabet(char.lower()[0])
        ):
            return rng.pick(names.get_alphabet(char))
        replacement = rng.pick(
            script.vowels if char.lower() in script.vowels else script.consonants
        )
        return replacement.upper() if char.isupper() else replacement

    return "".join(map(substitute, text))


def _generate_name(role: str, value: str, rng: _KeyedRandom, n_syllables: int) -> str:
    """Return a name of the same script and gender: synthetic if ``n_syllables`` > 0, else common."""
    if not (script := names.detect_script(value)):
        return _substitute_characters(
            value + value[-1] * n_syllables, rng, keeps_sound=False
        )
    letter_pattern = [
        script.consonants,
        *[script.vowels, script.consonants] * (n_syllables + 1),
    ]
    synthetic_stem = "".join(map(rng.pick, letter_pattern))
    if role == "surname":
        stem = synthetic_stem if n_syllables else rng.pick(script.surname_stems)
        return stem + script.surname_endings[names.infer_surname_gender(value)]
    gender = _GENDER_BY_ROLE[role] or rng.pick((names.FEMALE, names.MALE))
    if n_syllables:
        return synthetic_stem + script.given_endings[gender]
    return rng.pick(script.given_names[gender])
