"""PII entity types, with the logic to detect and normalize each one and to generate and format its surrogates."""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.llm.expressions import split_characters, let, total
from riskframe.llm.personal_names import GENDERED_ENDINGS

# The first matching character class selects the replacement alphabet; other letters fall back to Latin consonants.
_CONSONANTS = "bcdfghklmnprstvz"
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouyà-åè-ïò-öø-ý]": "aeiou",
    r"\p{IsLatin}": _CONSONANTS,
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζκλμνπρτφ",
    r"\p{IsArabic}": "بتجحدرزسشعفقكلمن",
    r"\p{IsHebrew}": "בגדזחטלמנסקרשת",
    r"\p{IsHan}": "".join(map(chr, range(0x5B50, 0x5BD0))),
    r"\p{L}": _CONSONANTS,
}

_START = r"(?<![A-Za-z0-9])(?<!\d[.-])"
_END = r"(?![A-Za-z0-9]|[.-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
# Public IPv6 addresses start with 2 or 3. Requiring this avoids false positives on times and scoped names in code.
_IPV6 = rf"[23]\p{{XDigit}}{{3}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})"
# A phone number's country code and trunk prefix identify a region, not a person.
_DIALLING_PREFIX = r"^(?:\+(?:\d{1,3}(?=\D)|[17]|\d\d))?\D*0?\D*"


@dataclass(frozen=True)
class EntityType:
    """Detection pattern and surrogate functions for one type of PII.

    `identity(mention)` normalizes a mention to its canonical form. `draft(identity, seed, slack)` generates a
    surrogate in the same format; a positive slack relaxes the format, for when all values that fit it are in use.
    `write(mention, surrogate)` formats the surrogate to match the original mention.
    """

    name: str
    pattern: str
    identity: Callable[[Column], Column]
    draft: Callable[[Column, Column, Column], Column]
    write: Callable[[Column, Column], Column]


def _random_int(upper_bound: Column | int, seed: Column, *salts: Column) -> Column:
    return F.pmod(F.xxhash64(seed, *salts), F.lit(upper_bound)).cast("int")


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Randomize digits and letters within their script, mapping vowels to vowels. Other characters are unchanged."""

    def randomize_char(char: Column, index: Column) -> Column:
        alphabet_cases = (
            F.when(char.rlike(pattern), alphabet)
            for pattern, alphabet in _ALPHABETS.items()
        )
        return let(
            F.coalesce(*alphabet_cases, char),
            lambda alphabet: F.substring(
                alphabet, _random_int(F.length(alphabet), seed, index) + 1, 1
            ),
        )

    return F.array_join(F.transform(split_characters(text), randomize_char), "")


def _random_digits(num_digits: Column, seed: Column) -> Column:
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), num_digits),
            lambda i: _random_int(10, seed, i).cast("string"),
        ),
        "",
    )


def _strip_separators(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^A-Z0-9]", "")


def _match_format(mention: Column, surrogate: Column) -> Column:
    """Replace the mention's digits and uppercase letters with the surrogate's characters, preserving separators."""
    parts = F.zip_with(
        F.split(mention, "[A-Z0-9]"),
        split_characters(surrogate),
        lambda sep, char: F.concat_ws("", sep, char),
    )
    return F.array_join(parts, "")


def _match_case(mention: Column, surrogate: Column) -> Column:
    """Uppercase the surrogate at each position where the mention is uppercase."""

    def apply_case(char: Column, index: Column) -> Column:
        return F.when(
            F.substring(mention, index + 1, 1).rlike(r"\p{Lu}"), F.upper(char)
        ).otherwise(char)

    return F.array_join(F.transform(split_characters(surrogate), apply_case), "")


def _generate_email(address: Column, seed: Column, slack: Column) -> Column:
    prefix = F.concat(
        F.repeat(F.lit("a"), slack), F.regexp_replace(address, r"[^.]*$", "")
    )
    return F.concat(
        _randomize_characters(prefix, seed), F.substring_index(address, ".", -1)
    )


def _generate_name(word: Column, seed: Column, slack: Column) -> Column:
    suffix_pattern = f"(?<=..)(?:{GENDERED_ENDINGS})$"
    stem = F.concat(
        F.repeat(F.substring(word, 1, 2), slack),
        F.regexp_replace(word, suffix_pattern, ""),
    )
    return F.concat(
        _randomize_characters(stem, seed), F.regexp_extract(word, suffix_pattern, 0)
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "123456789", "246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return total(F.transform(split_characters(F.reverse(number)), weight_digit))


def _generate_card_number(number: Column, seed: Column, slack: Column) -> Column:
    """Generate a card number with the same first digit (card network) and Luhn validity as the original."""
    return let(
        F.concat(
            F.substring(number, 1, 1),
            _random_digits(F.length(number) - 2 + slack, seed),
        ),
        lambda payload: F.concat(
            payload,
            F.pmod(
                _luhn_sum(number) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
            ),
        ),
    )


def _generate_iban(iban: Column, seed: Column, slack: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country_code = F.substring(iban, 1, 2)

    def update_mod97(acc: Column, char: Column) -> Column:
        return (
            acc * F.when(char > "9", 100).otherwise(10)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    def build_iban(account: Column) -> Column:
        remainder = F.aggregate(
            split_characters(F.concat(account, country_code, F.lit("00"))),
            F.lit(0),
            update_mod97,
        )
        return F.concat(
            country_code, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    account = F.concat(F.lower(F.substring(iban, 5, 64)), F.repeat(F.lit("0"), slack))
    return let(F.upper(_randomize_characters(account, seed)), build_iban)


def _generate_ipv4(address: Column, seed: Column, slack: Column) -> Column:
    """Generate a valid IPv4 address, preserving each octet's digit count unless `slack` is positive."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        width = F.when(slack > 0, 0).otherwise(F.length(octet))
        return F.get(F.lit([0, 1, 10, 100]), width) + _random_int(
            F.get(F.lit([256, 9, 90, 155]), width), seed, index
        )

    return F.array_join(
        F.transform(F.split(address, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _normalize_ipv6(mention: Column) -> Column:
    """Expand an IPv6 address to eight lowercase groups without leading zeros. All-zero groups become empty."""
    colons = F.repeat(
        F.lit(":"), F.greatest(10 - F.size(F.split(mention, ":")), F.lit(2))
    )
    return F.regexp_replace(
        F.replace(F.lower(mention), F.lit("::"), colons), ":0+", ":"
    )


def _generate_ipv6(groups: Column, seed: Column, slack: Column) -> Column:
    """Generate an IPv6 address with the same first digit. Zeros are never generated, which preserves group lengths."""

    def randomize_char(char: Column, index: Column) -> Column:
        alphabet = (
            F.when(slack > 0, "123456789abcdef")
            .when(char > "9", "abcdef")
            .otherwise("123456789")
        )
        replacement = F.substring(
            alphabet, _random_int(F.length(alphabet), seed, index) + 1, 1
        )
        return F.when((index == 0) | (char == ":"), char).otherwise(replacement)

    return F.array_join(F.transform(split_characters(groups), randomize_char), "")


def _format_ipv6(mention: Column, surrogate: Column) -> Column:
    separators = F.split(mention, r"[1-9a-fA-F]\p{XDigit}*")
    groups = F.split(surrogate, ":+")
    return _match_case(
        mention,
        F.array_join(
            F.zip_with(
                separators, groups, lambda sep, group: F.concat_ws("", sep, group)
            ),
            "",
        ),
    )


def _generate_number(number: Column, seed: Column, slack: Column) -> Column:
    """Generate a number of the same length plus `slack`, with a first digit of 2-8 (valid for phones and SSNs)."""
    return F.concat(
        (_random_int(7, seed) + 2).cast("string"),
        _random_digits(F.length(number) - 1 + slack, seed),
    )


def _strip_dialling_prefix(phone: Column) -> Column:
    return F.regexp_replace(phone, _DIALLING_PREFIX, "")


def _format_phone(phone: Column, surrogate: Column) -> Column:
    return F.concat(
        F.regexp_extract(phone, _DIALLING_PREFIX, 0),
        _match_format(_strip_dialling_prefix(phone), surrogate),
    )


EMAIL = EntityType(
    "email",
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    F.lower,
    _generate_email,
    _match_case,
)
NUMERIC_ENTITY_TYPES = (
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
        _strip_separators,
        _generate_iban,
        _match_format,
    ),
    EntityType(
        "card",
        r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _strip_separators,
        _generate_card_number,
        _match_format,
    ),
    EntityType(
        "ssn", r"\d{3}-\d\d-\d{4}", _strip_separators, _generate_number, _match_format
    ),
    EntityType(
        "ip",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        lambda address: address,
        _generate_ipv4,
        lambda _, surrogate: surrogate,
    ),
    EntityType("ipv6", _IPV6, _normalize_ipv6, _generate_ipv6, _format_ipv6),
    EntityType(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){7,14}|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}",
        lambda phone: _strip_separators(_strip_dialling_prefix(phone)),
        _generate_number,
        _format_phone,
    ),
)
# Name detection depends on document context, so this pattern only distinguishes names from the other entity types.
NAME = EntityType("name", r"[^\d@]+", F.lower, _generate_name, _match_case)
ENTITY_TYPES = (EMAIL, *NUMERIC_ENTITY_TYPES, NAME)

NUMBER_PATTERN = rf"(?=[\d+(]|[A-Z]{{2}}\d){_START}(?:{'|'.join(entity.pattern for entity in NUMERIC_ENTITY_TYPES)}){_END}"


def detect_entity_type(mention: Column) -> Column:
    """Return the name of the first entity type whose pattern matches the entire mention."""
    return F.coalesce(
        *(
            F.when(mention.rlike(rf"\A(?:{entity.pattern})\z"), entity.name)
            for entity in ENTITY_TYPES
        )
    )


def dispatch_by_entity_type(
    type_name: Column, build_expr: Callable[[EntityType], Column]
) -> Column:
    """Return the result of `build_expr` for the entity type given by each row's `type_name`."""
    return F.coalesce(
        *(
            F.when(type_name == entity.name, build_expr(entity))
            for entity in ENTITY_TYPES
        )
    )
