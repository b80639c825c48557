"""PII formats: detection patterns, validation and format-preserving permutations.

A permutation depends on the value and not on its formatting, so `4111 1111 1111 1111` and `4111111111111111`
map to the same card number. Permutation functions return None for invalid candidates.
"""

import re
import string
from collections.abc import Callable
from datetime import date
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

from starmart.llm.feistel import FeistelCipher

# Dates are permuted within this year range; dates outside it are not treated as PII.
VALID_YEARS = range(1900, 2100)
_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_MONTH_NAME = rf"(?P<month>(?ai:{'|'.join(_MONTHS + _SHORT_MONTHS)}))"
_DAY = r"(?P<day>[0-9]{1,2})(?P<suffix>st|nd|rd|th)?"
# Supported date formats. Ambiguous dates are parsed with the first pattern that yields a valid date.
_DATE_PATTERNS = (
    r"(?P<year>[0-9]{4})[/-](?P<month>[0-9]{2})[/-](?P<day>[0-9]{2})",
    r"(?P<month>[0-9]{1,2})[/-](?P<day>[0-9]{1,2})[/-](?P<year>[0-9]{4})",
    r"(?P<day>[0-9]{1,2})[./-](?P<month>[0-9]{1,2})[./-](?P<year>[0-9]{4})",
    rf"{_MONTH_NAME}\.? {_DAY},? (?P<year>[0-9]{{4}})",
    rf"{_DAY}(?: of |[ -]){_MONTH_NAME}[ -](?P<year>[0-9]{{4}})",
)
_VALID_SSN = re.compile(r"(?!000|666|9)\d{3}(?!00)\d{2}(?!0000)\d{4}")
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SIGNIFICANT_HEX = re.compile(r"[1-9A-Fa-f][0-9A-Fa-f]*")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class PiiFormat(NamedTuple):
    """A PII type. `permute` generates the replacement for the `value` capture group of `pattern`."""

    kind: str
    pattern: re.Pattern
    permute: Callable[[str, FeistelCipher], str | None]


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit that makes `digits` a valid card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits that follow the country code in an IBAN."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _permute_card_number(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number, preserving the first digit, which identifies the card network."""
    digits = _strip_separators(value)
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + cipher.permute_text(digits[1:-1], f"card {digits[0]}")
    return _restore_separators(value, payload + luhn_check_digit(payload))


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    stripped = _strip_separators(value)
    country = stripped[:2]
    check_digits = stripped[2:4]
    account = stripped[4:]
    if len(stripped) < 15 or iban_check_digits(country, account) != check_digits:
        return None
    account = cipher.permute_text(account, f"iban {country}")
    return _restore_separators(
        value, country + iban_check_digits(country, account) + account
    )


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    def is_valid_ssn(digits: list[str] | str) -> bool:
        return bool(_VALID_SSN.fullmatch("".join(digits)))

    if not is_valid_ssn(_strip_separators(value)):
        return None
    return _restore_separators(
        value,
        "".join(
            cipher.permute_places(
                _strip_separators(value), [string.digits] * 9, "ssn", is_valid_ssn
            )
        ),
    )


def _permute_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute at most the last ten digits, so a number maps consistently with or without a country code."""
    digits = _strip_separators(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_length = max(len(digits) - 10, value.startswith("+"))
    return _restore_separators(
        value,
        digits[:prefix_length] + cipher.permute_text(digits[prefix_length:], "phone"),
    )


def _permute_ipv4_address(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(part) for part in value.split(".")]
    octet_ranges = [_OCTETS_BY_WIDTH[len(part)] for part in value.split(".")]
    if not all(
        octet in valid_range for octet, valid_range in zip(octets, octet_ranges)
    ):
        return None
    return ".".join(map(str, cipher.permute_places(octets, octet_ranges, "ip")))


def _permute_ipv6_address(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IPv6 host address. Fewer than three non-zero groups implies a network or a slice like `1000::2`."""
    try:
        IPv6Address(value)
    except AddressValueError:
        return None
    return (
        _permute_hex_groups(value, cipher)
        if len(_SIGNIFICANT_HEX.findall(value)) >= 3
        else None
    )


def _permute_hex_groups(value: str, cipher: FeistelCipher) -> str:
    """Permute hex groups, preserving character class and case. Leading zeros may be omitted, so they are skipped."""
    alphabets = {
        index: (
            "abcdef"
            if value[index].isalpha()
            else string.digits[index == group.start() :]
        )
        for group in _SIGNIFICANT_HEX.finditer(value)
        for index in range(*group.span())
    }
    permuted = cipher.permute_places(
        [value[index].lower() for index in alphabets], list(alphabets.values()), "hex"
    )
    characters = list(value)
    for index, new in zip(alphabets, permuted):
        characters[index] = new.upper() if value[index].isupper() else new
    return "".join(characters)


def _permute_date_string(value: str, cipher: FeistelCipher) -> str | None:
    for pattern in _DATE_PATTERNS:
        if (match := re.fullmatch(pattern, value)) and (parsed := _parse_date(match)):
            return _format_date(match, _permute_date(parsed, cipher))
    return None


def _parse_date(match: re.Match) -> date | None:
    year = int(match["year"])
    month = match["month"].lower()
    try:
        parsed = date(
            year,
            int(month) if month.isdigit() else _SHORT_MONTHS.index(month[:3]) + 1,
            int(match["day"]),
        )
    except ValueError:
        return None
    return (
        parsed
        if year in VALID_YEARS
        and match.groupdict().get("suffix") in (None, _ordinal_suffix(parsed))
        else None
    )


def _permute_date(value: date, cipher: FeistelCipher) -> date:
    """Permute a date to one that round-trips the same way in every supported format.

    The result preserves the digit counts and whether the day could be mistaken for a month. May maps to May, because
    its full and abbreviated names are indistinguishable.
    """
    start = date(VALID_YEARS.start, 1, 1).toordinal()
    end = date(VALID_YEARS.stop, 1, 1).toordinal()

    def get_format_flags(day_offset: int) -> tuple[bool, ...]:
        candidate = date.fromordinal(start + day_offset)
        return (
            candidate.month < 10,
            candidate.month == 5,
            candidate.day < 10,
            candidate.day <= 12,
        )

    offset = value.toordinal() - start
    return date.fromordinal(
        start
        + cipher.permute(
            offset,
            end - start,
            "date",
            lambda x: get_format_flags(x) == get_format_flags(offset),
        )
    )


def _format_date(match: re.Match, value: date) -> str:
    text = match.string
    for name in sorted(
        filter(match.group, match.groupdict()), key=match.start, reverse=True
    ):
        old = match[name]
        if name == "suffix":
            new = _ordinal_suffix(value)
        elif old.isdigit():
            new = str(getattr(value, name)).zfill(len(old))
        else:
            month = (_SHORT_MONTHS if len(old) == 3 else _MONTHS)[value.month - 1]
            new = (
                month
                if old.islower()
                else month.upper() if old.isupper() else month.title()
            )
        text = text[: match.start(name)] + new + text[match.end(name) :]
    return text


def _ordinal_suffix(value: date) -> str:
    return (
        "th"
        if 11 <= value.day <= 13
        else {1: "st", 2: "nd", 3: "rd"}.get(value.day % 10, "th")
    )


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    """Permute an email address, preserving the top-level domain and letter case."""
    address, dot, tld = value.rpartition(".")
    permuted = cipher.permute_text(address.translate(_ASCII_LOWER), "email")
    cased = (
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(address, permuted)
    )
    return "".join(cased) + dot + tld


def _permute_secret(value: str, cipher: FeistelCipher) -> str:
    return cipher.permute_text(value, "secret")


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, stripped: str) -> str:
    """Reinsert the spaces and punctuation of `value` into `stripped`."""
    characters = iter(stripped)
    return "".join(
        next(characters) if character.isalnum() else character for character in value
    )


def _compile_with_boundaries(pattern: str, or_before: str = "$") -> re.Pattern:
    """Compile `pattern` so that it does not match inside a longer word or decimal number."""
    return re.compile(
        rf"(?<![0-9A-Za-z])(?<!\d\.)(?P<value>{pattern})(?:(?![0-9A-Za-z]|\.\d)|(?={or_before}))",
        re.A,
    )


_SECRET_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api[_-]?key)["']?[ \t]*+[=:][ \t]*+"""
    r"""(?:["']|(?=[^\s"']{0,64}[0-9]))(?P<value>[^\s"']{6,})""",
    re.IGNORECASE,
)
_EMAIL = re.compile(r"(?<![\w.%+-])(?P<value>[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})")
_NORTH_AMERICAN_PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_INTERNATIONAL_PHONE = r"\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
_IPV6 = r"[1-9A-Fa-f][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}+(?!::?[0-9A-Fa-f])"
_MAC = r"(?<!\b[0-9A-Fa-f]{2}[:-])[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}(?![:-][0-9A-Fa-f])"
_ANY_DATE = re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_PATTERNS))

# Ordered by priority: when matches overlap, the earlier format takes precedence.
PII_FORMATS = (
    PiiFormat("secret", _SECRET_ASSIGNMENT, _permute_secret),
    PiiFormat(
        "access_key",
        re.compile(r"\b(?:AKIA|ASIA|ghp_|gho_)(?P<value>[A-Za-z0-9]{16,})"),
        _permute_secret,
    ),
    PiiFormat("email", _EMAIL, _permute_email),
    PiiFormat("ipv6", _compile_with_boundaries(_IPV6), _permute_ipv6_address),
    PiiFormat("mac", _compile_with_boundaries(_MAC), _permute_hex_groups),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
        ),
        _permute_iban,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _permute_card_number,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d{2}-\d{4}"), _permute_ssn),
    PiiFormat(
        "ip",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _permute_ipv4_address,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(_ANY_DATE, or_before=r"T\d\d:"),
        _permute_date_string,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}"),
        _permute_phone,
    ),
)
# Any text that contains one of the PII formats also matches this prefilter.
PII_PREFILTER_PATTERN = "[0-9@=:_]|A[KS]IA"
