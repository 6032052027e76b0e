"""Format-preserving, keyed pseudonymization of PII using built-in Spark functions.

Each value is encoded as mixed-radix digits, such that every combination is a valid value of its
format. A keyed Feistel network permutes these combinations. The mapping is therefore consistent
across documents and collision-free, and needs no lookup table.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    format_string,
    left,
    lit,
    lower,
    month,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    year,
    zip_with,
)

from cartlift.llm.corpus import let, expand_struct

FEISTEL_ROUNDS = 10

# Boundaries that prevent matching a number continued by a letter, digit or separator.
NUMBER_START = r"(?<![\w+])(?<!\d[./-])"
NUMBER_END = r"(?!\w|[./-]\d)"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Supported date formats, keyed by separator.
DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
BASE_DATE = date(1900, 1, 1)
# The product of these radices is 73,049, the number of days in the years 1900 to 2099.
DAY_RADICES = (17, 4297)
YEAR = r"(?:19|20)\d\d"

# European country codes, keyed by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT",
    28: "CY|HU|PL",
    31: "MT",
}


@dataclass(frozen=True)
class PiiFormat:
    """Detection and encoding rules for one kind of PII.

    ``read`` encodes a match of ``pattern`` as an array of ``_symbol`` structs, and ``write``
    substitutes new values into the match. ``context`` extracts the preserved part, which is used
    as a tweak for the key.
    """

    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda match: lit(True)
    context: Callable[[Column], Column] = lambda match: lit("")


def pseudonymize(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add the kind of each detected value as ``pii_kinds``.

    =========  ====================================================  =========================
    kind       matches                                               preserves
    =========  ====================================================  =========================
    ``email``  an ASCII address                                      domain, punctuation, case
    ``ipv4``   four octets up to 255                                 width of each octet
    ``date``   a valid date from 1900 to 2099 in ``DATE_FORMATS``    format
    ``ssn``    a US social security number that could be issued      dashes
    ``phone``  a North American format, or ``+`` and 8 to 15 digits  format, country code
    ``card``   13 to 19 digits with a valid Luhn check digit         format, first digit
    ``iban``   one of ``IBAN_COUNTRIES`` with valid check digits     format, all letters
    =========  ====================================================  =========================

    Pseudonyms are valid values of the same length and are independent of formatting. With the same
    ``key``, ``reverse`` restores the original values. A value maps to itself only by chance. The
    query plan contains a digest of the key, so anyone who can read it can also reverse the mapping.

    All other text is unchanged. Null and empty texts pass through with empty ``pii_kinds``. Rows
    are processed independently, without a shuffle.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    pattern = "|".join(f"(?:{fmt.pattern})" for fmt in PII_FORMATS.values())
    text = col("text")

    def build_result(new_text: Column, kinds: Column) -> Column:
        return struct(new_text.alias("text"), kinds.alias("pii_kinds"))

    def apply_replacements(replacements: Column) -> Column:
        segments = split(text, pattern)
        parts = zip_with(
            segments,
            replacements["text"],
            lambda segment, new: concat_ws("", segment, new),
        )
        return build_result(array_join(parts, ""), array_compact(replacements["kind"]))

    matches = regexp_extract_all(text, lit(pattern), 0)
    replacements = transform(
        matches, lambda match: _pseudonymize_match(match, key_digest, reverse)
    )
    # Fast path: most texts contain no digit or "@", which is much cheaper to check than the pattern.
    pseudonymized = when(text.rlike("[0-9@]"), let(replacements, apply_replacements))
    return expand_struct(
        docs, pseudonymized.otherwise(build_result(text, array().cast("array<string>")))
    )


def feistel_permute(symbols: Column, key: Column, reverse: bool = False) -> Column:
    """Apply a keyed permutation to an array of ``_symbol`` structs and return the decoded numbers.

    The even-indexed and odd-indexed symbols form the two halves. Each round shifts one half by
    offsets derived from the SHA-256 of the key, the round number and the other half.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        def is_active(index: Column) -> Column:
            return (index + round_num) % 2 == 0

        def shift(symbol: Column, index: Column, seed: Column) -> Column:
            digest = sha2(concat_ws("|", seed, index), 256)
            offset = conv(left(digest, lit(12)), 16, 10).cast("long")
            digit = pmod(
                symbol["digit"] + (-offset if reverse else offset), symbol["radix"]
            )
            shifted = symbol.withField("digit", digit.cast("int"))
            return when(is_active(index), shifted).otherwise(symbol)

        fixed_half = F.filter(state["digit"], lambda _, index: ~is_active(index))
        seed = concat_ws(
            "|",
            key,
            round_num,
            state["radix"].cast("string"),
            fixed_half.cast("string"),
        )
        return let(seed, lambda seed: transform(state, lambda x, i: shift(x, i, seed)))

    rounds = lit(sorted(range(FEISTEL_ROUNDS), reverse=reverse))
    return transform(
        aggregate(rounds, symbols, apply_round), lambda x: x["lowest"] + x["digit"]
    )


def _pseudonymize_match(match: Column, key_digest: str, reverse: bool) -> Column:
    """Return a match's ``kind`` and new ``text``, or a null kind and the original text if invalid."""

    def replace(kind: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(
                    when(kind == name, build_expr(fmt))
                    for name, fmt in PII_FORMATS.items()
                )
            )

        key = concat_ws(
            "|", lit(key_digest), kind, dispatch(lambda fmt: fmt.context(match))
        )
        symbols = dispatch(lambda fmt: fmt.read(match))
        values = let(key, lambda key: feistel_permute(symbols, key, reverse))
        pseudonym = let(
            values, lambda values: dispatch(lambda fmt: fmt.write(match, values))
        )
        return struct(kind.alias("kind"), coalesce(pseudonym, match).alias("text"))

    kinds = [
        when(match.rlike(rf"\A(?:{fmt.pattern})\z"), when(fmt.is_valid(match), kind))
        for kind, fmt in PII_FORMATS.items()
    ]
    return let(coalesce(*kinds), replace)


def _symbol(number: Column, *ranges: range) -> Column:
    """Encode a number as a ``digit`` within its range. Numbers outside all ranges stay fixed."""

    def encode(lower_bound: Column | int, radix: int) -> Column:
        fields = {
            "lowest": lit(lower_bound),
            "radix": lit(radix),
            "digit": number - lower_bound,
        }
        return struct(
            *(value.cast("int").alias(name) for name, value in fields.items())
        )

    cases = [when(number.between(r[0], r[-1]), encode(r[0], len(r))) for r in ranges]
    return coalesce(*cases, encode(number, 1))


def _extract_digits(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\d"), 0).cast("array<int>")


def _extract_numbers(text: Column) -> Column:
    return split(text, r"\D").cast("array<int>")


def _replace_last_digits(match: Column, digits: Column) -> Column:
    """Replace the trailing digits of a match, preserving all non-digit characters."""
    reversed_parts = regexp_extract_all(F.reverse(match), lit(r"\D*\d\D*"), 0)
    replaced = zip_with(
        reversed_parts,
        F.reverse(digits),
        lambda part, digit: coalesce(
            regexp_replace(part, r"\d", digit.cast("string")), part
        ),
    )
    return F.reverse(array_join(replaced, ""))


def _read_email(match: Column) -> Column:
    char_ranges = [range(ord("a"), ord("z") + 1), range(ord("0"), ord("9") + 1)]
    local_part = split(lower(substring_index(match, "@", 1)), "")
    return transform(
        local_part, lambda character: _symbol(F.ascii(character), *char_ranges)
    )


def _write_email(match: Column, codes: Column) -> Column:
    def restore_case(original: Column, code: Column) -> Column:
        return when(original.between("A", "Z"), upper(char(code))).otherwise(char(code))

    local_part = zip_with(
        split(substring_index(match, "@", 1), ""), codes, restore_case
    )
    return concat_ws("@", array_join(local_part, ""), substring_index(match, "@", -1))


def _read_ipv4(match: Column) -> Column:
    octet_ranges = [range(10), range(10, 100), range(100, 256)]
    return transform(
        _extract_numbers(match), lambda octet: _symbol(octet, *octet_ranges)
    )


def _dispatch_date_format(match: Column, build_expr: Callable[[str], Column]) -> Column:
    formats = DATE_FORMATS.items()
    return coalesce(
        *(when(match.contains(sep), build_expr(fmt)) for sep, fmt in formats)
    )


def _day_number(match: Column) -> Column:
    """Return the number of days since ``BASE_DATE``, or null for an invalid date."""

    def parse(fmt: str) -> Column:
        parts = [
            substring(match, fmt.index(x) + 1, len(x)) for x in ("yyyy", "MM", "dd")
        ]
        return concat_ws("-", *parts).try_cast("date")

    return datediff(_dispatch_date_format(match, parse), lit(BASE_DATE))


def _read_date(match: Column) -> Column:
    day, (high_radix, low_radix) = _day_number(match), DAY_RADICES
    return array(
        _symbol(floor(day / low_radix), range(high_radix)),
        _symbol(day % low_radix, range(low_radix)),
    )


def _write_date(match: Column, digits: Column) -> Column:
    new_date = date_add(lit(BASE_DATE), digits[0] * DAY_RADICES[1] + digits[1])
    # Format manually: Spark's date formatting uses the session time zone, which may skip a day.
    placeholders = {"yyyy": "%1$04d", "MM": "%2$02d", "dd": "%3$02d"}

    def format_date(fmt: str) -> Column:
        for field, placeholder in placeholders.items():
            fmt = fmt.replace(field, placeholder)
        return format_string(fmt, year(new_date), month(new_date), dayofmonth(new_date))

    return _dispatch_date_format(match, format_date)


def _read_ssn(match: Column) -> Column:
    area, group, serial = (_extract_numbers(match)[part] for part in range(3))
    area_without_666 = area - (area > 666).cast("int")
    return array(
        _symbol(area_without_666, range(1, 899)),
        _symbol(group, range(1, 100)),
        _symbol(serial, range(1, 10_000)),
    )


def _write_ssn(match: Column, numbers: Column) -> Column:
    area = numbers[0] + (numbers[0] >= 666).cast("int")
    return format_string("%03d-%02d-%04d", area, numbers[1], numbers[2])


def _read_phone(match: Column) -> Column:
    """Encode the digits after the country code, taken as one digit for 1 and 7, otherwise two."""
    national_digits = _extract_digits(
        regexp_replace(match, r"\A(?:\+?1|\+7|\+\d\D*\d)", "")
    )
    # Area codes never start with 0 or 1. Separate ranges preserve whether a number is plausible.
    return transform(
        national_digits,
        lambda digit, index: when(
            index == 0, _symbol(digit, range(2), range(2, 10))
        ).otherwise(_symbol(digit, range(10))),
    )


def _luhn_digit(digits: Column) -> Column:
    """Compute the Luhn check digit for the given payload digits."""

    def compute_term(digit: Column, index: Column) -> Column:
        return when(
            index % 2 == 0, (2 * digit) % 10 + (digit >= 5).cast("int")
        ).otherwise(digit)

    terms = transform(F.reverse(digits), compute_term)
    return pmod(-aggregate(terms, lit(0), lambda total, term: total + term), 10)


def _is_luhn_valid(match: Column) -> Column:
    payload = _extract_digits(left(match, F.length(match) - 1))
    return _luhn_digit(payload).cast("string") == right(match, lit(1))


def _read_card(match: Column) -> Column:
    inner = _extract_digits(substring(match, 2, F.length(match) - 2))
    # Card numbers never start with 20, and pseudonyms must not either: it could be read as a year.
    return transform(
        inner,
        lambda digit, index: when(
            (index == 0) & match.startswith("2"), _symbol(digit, range(1, 10))
        ).otherwise(_symbol(digit, range(10))),
    )


def _write_card(match: Column, inner: Column) -> Column:
    check_digit = _luhn_digit(concat(_extract_digits(left(match, lit(1))), inner))
    return _replace_last_digits(match, concat(inner, array(check_digit)))


def _iban_pattern() -> str:
    patterns = [
        rf"(?:{x})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, x in IBAN_COUNTRIES.items()
    ]
    return rf"(?=[A-Z][A-Z]\d)(?<!\w)(?:{'|'.join(patterns)})(?!\w)"


def _extract_bban(iban: Column) -> Column:
    return substr(iban, lit(5))


def _iban_check_digits(iban: Column) -> Column:
    """Compute the two mod-97 check digits from the BBAN and country code, mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return concat_ws("", remainder, conv(character, 36, 10)).cast("int") % 97

    rotated = concat(_extract_bban(iban), left(iban, lit(2)), lit("00"))
    characters = regexp_extract_all(rotated, lit(r"\w"), 0)
    return format_string("%02d", 98 - aggregate(characters, lit(0), update_remainder))


def _read_iban(match: Column) -> Column:
    return transform(
        _extract_digits(_extract_bban(match)), lambda digit: _symbol(digit, range(10))
    )


def _write_iban(match: Column, digits: Column) -> Column:
    return let(
        _replace_last_digits(match, digits),
        lambda iban: overlay(iban, _iban_check_digits(iban), 3),
    )


def _number_pattern(*patterns: str) -> str:
    return f"{NUMBER_START}(?:{'|'.join(patterns)}){NUMBER_END}"


PII_FORMATS = {
    "email": PiiFormat(
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z])",
        _read_email,
        _write_email,
        context=lambda match: lower(substring_index(match, "@", -1)),
    ),
    "ipv4": PiiFormat(
        rf"(?<![\w+])(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)",
        _read_ipv4,
        lambda match, octets: array_join(octets.cast("array<string>"), "."),
    ),
    "date": PiiFormat(
        rf"{NUMBER_START}(?:{YEAR}-\d\d-\d\d|\d\d\.\d\d\.{YEAR}|\d\d/\d\d/{YEAR})"
        rf"(?:(?=T\d)|{NUMBER_END})",
        _read_date,
        _write_date,
        is_valid=lambda match: _day_number(match).isNotNull(),
    ),
    "ssn": PiiFormat(
        _number_pattern(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
        _read_ssn,
        _write_ssn,
    ),
    "phone": PiiFormat(
        _number_pattern(
            r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}",
            r"\(\d{3}\) ?\d{3}[ .-]\d{4}",
            r"(?:1[.-])?[2-9]\d\d[.-]\d{3}[.-]\d{4}",
            r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        ),
        _read_phone,
        _replace_last_digits,
    ),
    "card": PiiFormat(
        _number_pattern(
            r"\d{13,19}",
            # Don't match a year preceding a card number as the first of its four groups.
            r"(?!(?:1\d|20)\d\d \d{4}(?:[ -]\d{4}){3})\d{4}(?:[ -]\d{4}){3}",
            r"\d{4}[ -]\d{6}[ -]\d{4,5}",
        ),
        _read_card,
        _write_card,
        is_valid=_is_luhn_valid,
        context=lambda match: left(match, lit(1)),
    ),
    "iban": PiiFormat(
        _iban_pattern(),
        _read_iban,
        _write_iban,
        is_valid=lambda match: _iban_check_digits(match) == substring(match, 3, 2),
        context=lambda match: regexp_replace(match, r"[\d ]", ""),
    ),
}
