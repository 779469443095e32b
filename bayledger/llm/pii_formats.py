"""PII formats: how each is detected, validated, parsed into cells and formatted back into text.

Cells depend on the value rather than its formatting, so a number gets the same pseudonym with or without separators,
and a date gets the same pseudonym in any supported layout.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from bayledger.llm.feistel import cell

# Match only standalone numbers, not parts of a word or of a longer dotted or dashed number.
_BEFORE = r"(?<![\w+])(?<!\d[.-])"
_AFTER = r"(?!\w|[.-]\d)"
_ALPHANUMERIC = (("0", "9"), ("a", "z"), ("A", "Z"))
# The ranges are split so that hexadecimal and base32 keys remain valid in their encoding.
_KEY_ALPHABETS = (
    ("0", "1"),
    ("2", "7"),
    ("8", "9"),
    ("a", "f"),
    ("g", "z"),
    ("A", "F"),
    ("G", "Z"),
)
# A credential is preceded by an assignment to a sensitive name or by a well-known key prefix.
_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key) {0,3}(?:= {0,3}["']?|: {0,3}["'])"""
)
_SECRET_LABEL = rf"(?:{_ASSIGNMENT}|A[KS]IA(?=[A-Z\d]{{16}})|gh[pos]_(?=\w{{20}}))"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+1 ?\d{3} ?\d{3} ?\d{4}"
)
# Countries whose IBAN ends in a full group of four, keyed by length. Only the length separates it from the next word.
_IBAN_LENGTHS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN = "|".join(
    [
        *(
            rf"(?:{countries})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}"
            for length, countries in _IBAN_LENGTHS.items()
        ),
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
    ]
)
# The years 1900 through 2099 span exactly 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_BLOCKS = 17
_DAYS_PER_BLOCK = 4297


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``write(found, values)`` renders new values for ``cells(found)`` in the matched text's layout."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    cells: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _always_valid(_: Column) -> Column:
    return F.lit(True)


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<bigint>")


def _range_preserving_cell(value: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a cell limited to the inclusive range containing ``value``, or a fixed cell if no range contains it."""
    cases = [
        F.when(value.between(low, high), cell(value, low, high - low + 1))
        for low, high in ranges
    ]
    return F.coalesce(*cases, cell(value, value, 1))


def _character_cells(text: Column, alphabets: Sequence[tuple[str, str]]) -> Column:
    ranges = [(ord(first), ord(last)) for first, last in alphabets]
    return F.transform(
        _split_characters(text),
        lambda character: _range_preserving_cell(F.ascii(character), ranges),
    )


def _replace_characters(text: Column, codes: Column) -> Column:
    characters = F.zip_with(
        _split_characters(text),
        codes,
        lambda old, new: F.when(new < 128, F.char(new)).otherwise(old),
    )
    return F.concat_ws("", characters)


def _digit_cells(digits: Column, fixed: int = 0) -> Column:
    """Build one cell per digit, preserving the first ``fixed`` digits."""
    return F.transform(
        digits,
        lambda digit, i: F.when(i < fixed, cell(digit, digit, 1)).otherwise(
            cell(digit, 0, 10)
        ),
    )


def _replace_digits(found: Column, digits: Column) -> Column:
    """Replace each digit in the matched text with the corresponding element of ``digits``."""
    return F.concat_ws(
        "",
        F.zip_with(
            F.split(found, r"\d"),
            digits,
            lambda separator, digit: F.concat_ws("", separator, digit),
        ),
    )


def _luhn_sum(digits: Column) -> Column:
    doubled = F.transform(F.reverse(digits), lambda digit, i: digit * (1 + i % 2))
    return F.aggregate(
        doubled,
        F.lit(0).cast("bigint"),
        lambda acc, value: acc + value % 10 + F.floor(value / 10),
    )


def _card_cells(found: Column) -> Column:
    """Build cells for all digits except the check digit, preserving the first (the major industry identifier)."""
    return _digit_cells(_extract_numbers(found, r"\d(?!$)"), fixed=1)


def _format_card(found: Column, body: Column) -> Column:
    check_digit = F.pmod(
        -_luhn_sum(F.array_append(body, F.lit(0).cast("bigint"))), F.lit(10)
    )
    return _replace_digits(found, F.array_append(body, check_digit))


def _iban_remainder(iban: Column) -> Column:
    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(....)(.*)", "$2$1")
    values = F.transform(
        _split_characters(rotated),
        lambda character: F.conv(character, 36, 10).cast("int"),
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: (acc * F.when(value > 9, 100).otherwise(10) + value) % 97,
    )


def _iban_cells(found: Column) -> Column:
    return _digit_cells(_extract_numbers(F.substring(found, 5, 64)))


def _format_iban(found: Column, digits: Column) -> Column:
    country = F.substring(found, 1, 2)
    account = _replace_digits(F.substring(found, 5, 64), digits)
    check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _social_security_cells(found: Column) -> Column:
    area, group, serial = (_extract_numbers(found, r"\d+")[i] for i in range(3))
    return F.array(
        _range_preserving_cell(area, [(1, 665), (667, 899)]),
        cell(group, 1, 99),
        cell(serial, 1, 9999),
    )


def _north_american_phone_cells(found: Column) -> Column:
    """Build cells for the ten national digits. A leading 2-9 in the area code or exchange stays in that range."""

    def build_digit_cell(digit: Column, i: Column) -> Column:
        return F.when(
            i.isin(0, 3), _range_preserving_cell(digit, [(0, 1), (2, 9)])
        ).otherwise(cell(digit, 0, 10))

    return F.transform(F.slice(_extract_numbers(found), -10, 10), build_digit_cell)


def _format_north_american_phone(found: Column, digits: Column) -> Column:
    return _replace_digits(
        found, F.concat(_extract_numbers(found, r"(?<=^\+)1"), digits)
    )


def _international_phone_cells(found: Column) -> Column:
    """Build one cell per digit, preserving the first three because they contain the country code."""
    return _digit_cells(_extract_numbers(found), fixed=3)


def _ip_address_cells(found: Column) -> Column:
    """Build one cell per octet, preserving its number of digits."""
    return F.transform(
        _extract_numbers(found, r"\d+"),
        lambda octet: _range_preserving_cell(octet, [(0, 9), (10, 99), (100, 255)]),
    )


def date_format(layout: str) -> PiiFormat:
    """Build a format for dates from 1900 through 2099, given a layout of ``yyyy``, ``MM`` and ``dd``."""
    pattern = (
        re.escape(layout)
        .replace("dd", "[0-3][0-9]")
        .replace("MM", "[01][0-9]")
        .replace("yyyy", r"(?:19|20)\d\d")
    )

    def parse_date(found: Column) -> Column:
        return F.try_to_date(found, layout)

    def build_cells(found: Column) -> Column:
        days = F.datediff(parse_date(found), F.lit(_FIRST_DAY))
        return F.array(
            cell(days / _DAYS_PER_BLOCK, 0, _DAY_BLOCKS),
            cell(days % _DAYS_PER_BLOCK, 0, _DAYS_PER_BLOCK),
        )

    def write(_: Column, values: Column) -> Column:
        iso_date = F.date_add(
            F.lit(_FIRST_DAY), (values[0] * _DAYS_PER_BLOCK + values[1]).cast("int")
        ).cast("string")
        replacement = (
            layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return F.regexp_replace(iso_date, r"(\d+)-(\d+)-(\d+)", replacement)

    standalone_pattern = rf"{_BEFORE}{pattern}(?:(?=T\d)|{_AFTER})"
    return PiiFormat(
        "date",
        standalone_pattern,
        lambda found: parse_date(found).isNotNull(),
        build_cells,
        write,
    )


def _make_partial_format(
    name: str, pattern: str, groups_pattern: str, alphabets: Sequence[tuple[str, str]]
) -> PiiFormat:
    """Build a format that replaces only the second of the three capture groups in ``groups_pattern``."""

    def extract_group(found: Column, index: int) -> Column:
        return F.regexp_extract(found, groups_pattern, index)

    def write(found: Column, codes: Column) -> Column:
        return F.concat(
            extract_group(found, 1),
            _replace_characters(extract_group(found, 2), codes),
            extract_group(found, 3),
        )

    return PiiFormat(
        name,
        pattern,
        _always_valid,
        lambda found: _character_cells(extract_group(found, 2), alphabets),
        write,
    )


# If two patterns match at the same position, the one listed first takes precedence.
WORD_FORMATS = (
    _make_partial_format(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z\d-]{1,63}(?:\.[A-Za-z\d-]{1,63}){1,8}",
        r"^()([^@]*)(.*)",
        _ALPHANUMERIC,
    ),
    _make_partial_format(
        "secret",
        rf"(?<![A-Za-z\d]){_SECRET_LABEL}[\w+/-]{{6,}}+",
        rf"^({_SECRET_LABEL})(.*)()",
        _KEY_ALPHABETS,
    ),
)
NUMBER_FORMATS = (
    PiiFormat(
        "iban",
        rf"(?<!\w)(?=[A-Z]{{2}}\d\d)(?:{_IBAN})(?!\w)",
        lambda found: (_iban_remainder(found) == 1)
        & ~F.substring(found, 3, 2).isin("00", "01", "99"),
        _iban_cells,
        _format_iban,
    ),
    PiiFormat(
        "card",
        rf"{_BEFORE}[2-6]\d{{3}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}){_AFTER}",
        lambda found: _luhn_sum(_extract_numbers(found)) % 10 == 0,
        _card_cells,
        _format_card,
    ),
    PiiFormat(
        "social_security",
        rf"{_BEFORE}\d{{3}}-\d\d-\d{{4}}{_AFTER}",
        lambda found: ~found.rlike("^(?:000|666|9)|-00-|-0000"),
        _social_security_cells,
        lambda _, values: F.format_string(
            "%03d-%02d-%04d", values[0], values[1], values[2]
        ),
    ),
    PiiFormat(
        "phone",
        rf"{_BEFORE}(?:{_NORTH_AMERICAN_PHONE}){_AFTER}",
        _always_valid,
        _north_american_phone_cells,
        _format_north_american_phone,
    ),
    PiiFormat(
        "phone",
        rf"{_BEFORE}\+[2-9](?:[ .-]?\d){{7,14}}{_AFTER}",
        _always_valid,
        _international_phone_cells,
        _replace_digits,
    ),
    PiiFormat(
        "ipv4",
        rf"{_BEFORE}(?:(?:0|[1-9]\d{{0,2}})\.){{3}}(?:0|[1-9]\d{{0,2}}){_AFTER}",
        lambda found: F.array_max(_extract_numbers(found, r"\d+")) <= 255,
        _ip_address_cells,
        lambda _, octets: F.concat_ws(".", octets.cast("array<string>")),
    ),
    *map(
        date_format,
        ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "dd-MM-yyyy", "MM/dd/yyyy"),
    ),
)
FORMATS = (*WORD_FORMATS, *NUMBER_FORMATS)
# Any text matching a format also matches this regex, which is far cheaper to evaluate than the full patterns.
PII_PREFILTER_REGEX = r"[\d@=:_]|A[KS]IA"
