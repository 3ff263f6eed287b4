"""PII formats: the pattern, validation and format-preserving pseudonymization for each type.

Punctuation is excluded from the permutation, so a value gets the same pseudonym regardless of formatting.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date
from ipaddress import IPv6Address
from string import ascii_lowercase, digits
from typing import NamedTuple

from starledger.llm.feistel import FeistelCipher

_MONTHS = "January February March April May June July August September October November December".split()
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
# Valid area, group and serial numbers of a US Social Security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_LATIN = "A-Za-zÀ-ÖØ-öø-ſ"
# Letters with no one-to-one uppercase mapping, such as ß, cannot preserve case, so they are not permuted.
_ACCENTED = "".join(
    char
    for char in map(chr, range(0xE0, 0x180))
    if char.upper() != char == char.upper().lower()
)
_ALPHABET_BY_CHAR = {
    char: alphabet
    for alphabet in (digits, ascii_lowercase, _ACCENTED)
    for char in alphabet
}
_PERMUTABLE_CHAR_PATTERN = re.compile(f"[A-Za-z0-9{_ACCENTED}{_ACCENTED.upper()}]")


class PiiFormat(NamedTuple):
    """A PII format. ``replace`` returns the pseudonym for a match of ``pattern``, or None if it fails validation."""

    kind: str
    pattern: re.Pattern
    replace: Callable[[re.Match, FeistelCipher], str | None]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_preserving_format(text: str, replacements: Iterable[str]) -> str:
    """Replace the letters and digits in ``text``, preserving case and punctuation."""
    chars = iter(replacements)
    return _PERMUTABLE_CHAR_PATTERN.sub(
        lambda match: next(chars).upper() if match[0].isupper() else next(chars), text
    )


def _permute_characters(text: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute each character within its own alphabet: digits, ASCII letters or accented letters."""
    chars = [char.lower() for char in _PERMUTABLE_CHAR_PATTERN.findall(text)]
    alphabets = [_ALPHABET_BY_CHAR[char] for char in chars]
    return _replace_preserving_format(
        text, cipher.permute_symbols(chars, alphabets, tweak)
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    number = _extract_digits(match[0])
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_characters(number[1:-1], cipher, f"card {number[0]}")
    return _replace_preserving_format(match[0], payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _iban_pattern() -> str:
    """Build the IBAN regex. Known countries use their exact length to avoid consuming a trailing number or word."""
    country_patterns = [
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ]
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join([*country_patterns, fallback_pattern])})"


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    iban = match[0].replace(" ", "")
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(account, cipher, f"iban {country}")
    return _replace_preserving_format(
        match[0], country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.permute_symbols(parts, _SSN_PARTS, "ssn"))


def _pseudonymize_north_american_phone(
    match: re.Match, cipher: FeistelCipher
) -> str | None:
    """Pseudonymize a phone number, preserving its validity under the North American Numbering Plan (NANP).

    Numbers without a ``+1`` prefix are rejected unless they are NANP-valid.
    """

    def is_valid_nanp(number: int) -> bool:
        return bool(re.match(r"[2-9]\d\d[2-9]", f"{number:010}"))

    raw_digits = _extract_digits(match[0])
    number = int(raw_digits[-10:])
    if not is_valid_nanp(number) and not match[0].startswith("+"):
        return None
    pseudonym = cipher.permute(
        number, 10**10, "phone 1", lambda x: is_valid_nanp(x) == is_valid_nanp(number)
    )
    return _replace_preserving_format(match[0], f"{raw_digits[:-10]}{pseudonym:010}")


def _pseudonymize_international_phone(
    match: re.Match, cipher: FeistelCipher
) -> str | None:
    number = _extract_digits(match[0])
    if not 8 <= len(number) <= 15:
        return None
    return _replace_preserving_format(
        match[0],
        number[:2] + _permute_characters(number[2:], cipher, f"phone {number[:2]}"),
    )


def _pseudonymize_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    raw_octets = match[0].split(".")
    octets = [int(octet) for octet in raw_octets]
    alphabets = [_OCTETS_BY_WIDTH[len(octet)] for octet in raw_octets]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ip address")))


def _pseudonymize_ipv6(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv6 address.

    The first group and all leading zeros are preserved, so compressed and expanded forms map to the same address.
    """
    try:
        IPv6Address(match[0])
    except ValueError:
        return None
    prefix, *parts = re.split(r"(?<=:)(0*)([1-9a-f][0-9a-f]*)", match[0].lower())
    groups = parts[1::3]
    alphabets = [range(16 ** (len(group) - 1), 16 ** len(group)) for group in groups]
    parts[1::3] = map(
        "{:x}".format,
        cipher.permute_symbols([int(group, 16) for group in groups], alphabets, "ipv6"),
    )
    pseudonym = prefix + "".join(parts)
    return pseudonym.upper() if match[0].isupper() else pseudonym


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    mailbox, _, host = match[0].partition("@")
    *labels, tld = host.split(".")
    labels = [_permute_characters(label, cipher, "host") for label in labels]
    return (
        f"{_permute_characters(mailbox, cipher, 'mailbox')}@{'.'.join([*labels, tld])}"
    )


def _pseudonymize_date(
    match: re.Match, cipher: FeistelCipher, first_day_of_month: int = 1
) -> str | None:
    """Map a date to another between 1900 and 2099, preserving field order and formatting."""
    has_month_name = match["month"] in _MONTHS
    month = _MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        date_value = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None

    def is_allowed_day(day_offset: int) -> bool:
        return date.fromordinal(_FIRST_DAY + day_offset).day >= first_day_of_month

    day_offset = cipher.permute(
        date_value.toordinal() - _FIRST_DAY,
        _LAST_DAY - _FIRST_DAY + 1,
        "date",
        is_allowed_day,
    )
    date_value = date.fromordinal(_FIRST_DAY + day_offset)
    is_padded = (
        match["day"].startswith("0")
        if has_month_name
        else len(match["day"]) == len(match["month"]) == 2
    )
    fields = {
        "year": str(date_value.year),
        "month": (
            _MONTHS[date_value.month - 1]
            if has_month_name
            else str(date_value.month).zfill(1 + is_padded)
        ),
        "day": str(date_value.day).zfill(1 + is_padded),
    }
    field_order = iter(sorted(fields, key=match.start))
    return re.sub(r"\w+", lambda _: fields[next(field_order)], match[0])


def _pseudonymize_day_first_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a day-first date, keeping the day above 12 so the field order stays unambiguous."""
    return _pseudonymize_date(match, cipher, first_day_of_month=13)


def _compile_with_boundaries(pattern: str, after: str = r"(?!\w|[.]\d)") -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a longer word or dotted number."""
    return re.compile(rf"(?<!\w)(?<!\d[.])(?:{pattern}){after}", re.ASCII)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(_MONTHS)})"
_MAILBOX_PATTERN = rf"(?<![{_LATIN}])[{_LATIN}\d_][{_LATIN}\d_.%+-]{{0,63}}"
_HOST_PATTERN = rf"(?:[{_LATIN}\d-]{{1,63}}[.]){{1,8}}[A-Za-z]{{2,24}}"

# In priority order: when valid matches overlap, the earlier format takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        _compile_with_boundaries(f"{_MAILBOX_PATTERN}@{_HOST_PATTERN}", after=""),
        _pseudonymize_email,
    ),
    PiiFormat("iban", _compile_with_boundaries(_iban_pattern()), _pseudonymize_iban),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))"
        ),
        _pseudonymize_card,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "ip_address",
        _compile_with_boundaries(r"\d{1,3}(?:[.]\d{1,3}){3}"),
        _pseudonymize_ipv4,
    ),
    PiiFormat(
        "ip_address",
        _compile_with_boundaries(r"[23][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        _pseudonymize_ipv6,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(
            rf"{_YEAR}[-/]{_MONTH}[-/]{_DAY}", after=r"(?:(?=T\d)|(?!\w))"
        ),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}[.]{_MONTH}[.]{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"(?P<day>1[3-9]|[23]\d)/{_MONTH}/{_YEAR}"),
        _pseudonymize_day_first_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME_PATTERN} {_DAY}, {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
        ),
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[2-9](?:[ -]?\d){7,14}"),
        _pseudonymize_international_phone,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[2-9]\d{0,2} ?\(\d{1,4}\)(?:[ -]?\d){4,10}"),
        _pseudonymize_international_phone,
    ),
)
