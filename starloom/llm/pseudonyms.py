"""Format-preserving pseudonymization of personal identifiers (PII) in native Spark expressions.

A value that passes its format's validation is encoded as digits, permuted with a secret key and
written back in place, with the same notation, separators and case, and with valid check digits.
The mapping is one-to-one and consistent across documents, and needs no lookup table or shuffle.
Anyone with the key can restore the original values.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    find_in_set,
    flatten,
    floor,
    format_string,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from starloom.llm.documents import bind, with_struct_fields
from starloom.llm.feistel import Feistel


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d+"), 0).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `value` with the next element of `replacements`."""
    segments = split(value, pattern)
    replacement_strings = replacements.cast("array<string>")
    return array_join(
        flatten(zip_with(segments, replacement_strings, lambda a, b: array(a, b))), ""
    )


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


class IdentifierFormat(ABC):
    """Base class defining how an identifier is matched, validated and converted to and from digits."""

    name: str
    pattern: str
    # Regex for the first character of every match.
    opening = r"[A-Z\d+(]"

    def is_valid(self, value: Column) -> Column:
        """Return whether a match of `pattern` is a valid identifier of this format."""
        return lit(True)

    @abstractmethod
    def digits(self, value: Column) -> Column:
        """Encode the identifying part of `value` as an array of digits."""

    def radices(self, value: Column) -> Column:
        """Return the radix of each digit."""
        return array_repeat(lit(10), size(self.digits(value)))

    @abstractmethod
    def written(self, value: Column, digits: Column) -> Column:
        """Render `digits` in the same format as `value`."""


class Card(IdentifierFormat):
    """A Luhn-valid card number of 13 to 19 digits. The leading industry identifier is preserved."""

    name = "card"
    pattern = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"

    @staticmethod
    def _luhn(digits: Column) -> Column:
        def apply_weight(digit: Column, index: Column) -> Column:
            return when(index % 2 == 0, digit).otherwise(
                2 * digit + (digit > 4).cast("int")
            )

        terms = transform(reverse(digits), apply_weight)
        return aggregate(terms, lit(0), lambda total, term: total + term) % 10

    def is_valid(self, value: Column) -> Column:
        return self._luhn(_extract_digits(value)) == 0

    def digits(self, value: Column) -> Column:
        return _extract_digits(substr(value, lit(2), length(value) - 2))

    def written(self, value: Column, digits: Column) -> Column:
        payload = array_prepend(digits, _extract_digits(value)[0])
        checksum_delta = self._luhn(_extract_digits(value)) - self._luhn(
            array_append(payload, 0)
        )
        return _replace_matches(
            value, r"\d", array_append(payload, pmod(checksum_delta, lit(10)))
        )


class MistypedCard(Card):
    """A 16-digit card-like number that fails the Luhn check. Its pseudonym also fails the check.

    A card number with one wrong digit still leaks the other fifteen.
    """

    name = "mistyped_card"
    pattern = r"\d{16}|\d{4}(?:[ -]\d{4}){3}"

    def is_valid(self, value: Column) -> Column:
        return ~super().is_valid(value)


class Iban(IdentifierFormat):
    """An international bank account number that passes the mod 97 check. Letters are preserved."""

    name = "iban"
    pattern = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} (?=[A-Z]{0,3}\d)[A-Z\d]{1,4})"

    @staticmethod
    def _check_digits(country: Column, account: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

        chars = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
        return _zero_pad(98 - aggregate(chars, lit(0), update_remainder), 2)

    def is_valid(self, value: Column) -> Column:
        expected = self._check_digits(left(value, lit(2)), substr(value, lit(5)))
        return substring(value, 3, 2) == expected

    def digits(self, value: Column) -> Column:
        return _extract_digits(substr(value, lit(5)))

    def written(self, value: Column, digits: Column) -> Column:
        country = left(value, lit(2))
        return bind(
            _replace_matches(substr(value, lit(5)), r"\d", digits),
            lambda account: concat(
                country, self._check_digits(country, account), account
            ),
        )


class SocialSecurityNumber(IdentifierFormat):
    """A US SSN with an area from 1 to 899 (excluding 666) and a non-zero group and serial."""

    name = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"

    def digits(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[i] for i in range(3))
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value: Column) -> Column:
        return lit([898, 99, 9999])

    def written(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class Date(IdentifierFormat):
    """A valid calendar date from 1900 to 2099, either numeric or with an English month name.

    Supported formats are 1990-03-05, 05.03.1990, 03/05/1990, March 5, 1990 and 5 March 1990. The
    parsed date is permuted, so it maps to the same pseudonymous date in every format.
    """

    name = "date"
    _MONTHS = (
        *("January", "February", "March", "April", "May", "June"),
        *("July", "August", "September", "October", "November", "December"),
    )
    _MONTH = f"(?:{'|'.join(_MONTHS)})"
    _IN_FIGURES = r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"
    pattern = rf"{_IN_FIGURES}|(?:{_MONTH} [1-9]\d?,|[1-9]\d? {_MONTH}) \d{{4}}"

    # Date format by separator. Order matters: the first listed separator found in a value is used.
    _NOTATIONS = {
        "-": "yyyy-MM-dd",
        ".": "dd.MM.yyyy",
        "/": "MM/dd/yyyy",
        ",": "MMMM d, yyyy",
        " ": "d MMMM yyyy",
    }
    _FIRST = "1900-01-01"
    # The 73,049 days from 1900 through 2099, factored into two radices.
    _LOW, _HIGH = 17, 4297

    def _in_notation(self, value: Column, convert: Callable[[str], Column]) -> Column:
        cases = self._NOTATIONS.items()
        return coalesce(
            *(when(value.contains(sep), convert(fmt)) for sep, fmt in cases)
        )

    def _day_number(self, value: Column) -> Column:
        def to_iso(fmt: str) -> Column:
            if "MMMM" in fmt:
                month_name = regexp_extract(value, self._MONTH, 0)
                month = find_in_set(month_name, lit(",".join(self._MONTHS)))
                day = regexp_extract(value, r"\d+", 0)
                return concat_ws("-", right(value, lit(4)), month, day)
            parts = ("yyyy", "MM", "dd")
            fields = (
                substring(value, fmt.index(part) + 1, len(part)) for part in parts
            )
            return concat_ws("-", *fields)

        return datediff(
            self._in_notation(value, to_iso).try_cast("date"), lit(self._FIRST)
        )

    def is_valid(self, value: Column) -> Column:
        return self._day_number(value).between(0, self._HIGH * self._LOW - 1)

    def digits(self, value: Column) -> Column:
        day_number = self._day_number(value)
        return array(day_number % self._LOW, floor(day_number / self._LOW))

    def radices(self, value: Column) -> Column:
        return lit([self._LOW, self._HIGH])

    def written(self, value: Column, digits: Column) -> Column:
        date = date_add(lit(self._FIRST), digits[0] + self._LOW * digits[1])
        return self._in_notation(value, lambda fmt: date_format(date, fmt))


class Phone(IdentifierFormat):
    """A North American number, or `+` and 8 to 15 digits. A delimited country code is preserved."""

    name = "phone"
    _NORTH_AMERICAN = r"(?:\+1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    _INTERNATIONAL = r"\+\d(?:(?:[ .-]| ?\(|\) ?)?\d){7,14}"
    pattern = f"{_NORTH_AMERICAN}|{_INTERNATIONAL}"

    _COUNTRY = r"^(?:\+\d{1,3}(?=\D))?"

    def digits(self, value: Column) -> Column:
        return _extract_digits(regexp_replace(value, self._COUNTRY, ""))

    def written(self, value: Column, digits: Column) -> Column:
        number = _replace_matches(
            regexp_replace(value, self._COUNTRY, ""), r"\d", digits
        )
        return concat(regexp_extract(value, self._COUNTRY, 0), number)


class IpAddress(IdentifierFormat):
    """An IPv4 address without leading zeros. Each octet keeps its number of digits."""

    name = "ip"
    _OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    pattern = rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"

    @staticmethod
    def _by_width(octet: Column, choices: tuple[int, int, int]) -> Column:
        return (
            when(octet < 10, choices[0])
            .when(octet < 100, choices[1])
            .otherwise(choices[2])
        )

    def _lowest(self, octet: Column) -> Column:
        return self._by_width(octet, (0, 10, 100))

    def digits(self, value: Column) -> Column:
        return transform(
            _extract_numbers(value), lambda octet: octet - self._lowest(octet)
        )

    def radices(self, value: Column) -> Column:
        return transform(
            _extract_numbers(value), lambda octet: self._by_width(octet, (10, 90, 156))
        )

    def written(self, value: Column, digits: Column) -> Column:
        octets = zip_with(
            _extract_numbers(value),
            digits,
            lambda octet, digit: self._lowest(octet) + digit,
        )
        return array_join(octets.cast("array<string>"), ".")


class _AlphanumericFormat(IdentifierFormat):
    """Base class for formats that map digits to digits and ASCII letters to same-case letters."""

    opening = r"\S"
    symbol: str
    letters: int

    def _codes(self, value: Column) -> Column:
        return transform(regexp_extract_all(value, lit(self.symbol), 0), F.ascii)

    @staticmethod
    def _origin(code: Column) -> Column:
        return (
            when(code < ord("A"), ord("0"))
            .when(code < ord("a"), ord("A"))
            .otherwise(ord("a"))
        )

    def digits(self, value: Column) -> Column:
        return transform(self._codes(value), lambda code: code - self._origin(code))

    def radices(self, value: Column) -> Column:
        def get_radix(code: Column) -> Column:
            return when(code < ord("A"), 10).otherwise(self.letters)

        return transform(self._codes(value), get_radix)

    def written(self, value: Column, digits: Column) -> Column:
        def to_char(code: Column, digit: Column) -> Column:
            return F.char(self._origin(code) + digit)

        return _replace_matches(
            value, self.symbol, zip_with(self._codes(value), digits, to_char)
        )


class Email(_AlphanumericFormat):
    """An email address within the standard length limits. The top-level domain is preserved."""

    name = "email"
    pattern = r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
    symbol = r"[A-Za-z\d](?=.*\.)"
    letters = 26


class AccessToken(_AlphanumericFormat):
    """An access token of 32 to 128 hexadecimal digits."""

    name = "token"
    pattern = r"\p{XDigit}{32,128}+"
    symbol = r"\p{XDigit}"
    letters = 6


FORMATS = (
    Email(),
    AccessToken(),
    Iban(),
    Phone(),
    Card(),
    SocialSecurityNumber(),
    Date(),
    IpAddress(),
)

# For corpora where leaking a card number is worse than a false positive on a serial number.
CAUTIOUS_FORMATS = (*FORMATS, MistypedCard())


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[IdentifierFormat] = FORMATS
) -> DataFrame:
    """Replace valid identifiers in `text` with pseudonyms derived from the secret `key`.

    An identifier must not be adjacent to an ASCII letter or digit. If several formats match, the
    first takes precedence. Adds `n_replaced` and `replaced`, the format name of each replacement in
    order. The rest of the text is unchanged, including values that fail validation. The key appears
    as a literal in the query plan, so plans and event logs are as sensitive as the key itself.

    Null and empty texts pass through with no replacements. Texts are never truncated. Rows,
    including duplicates, are processed independently. Other columns are preserved unless an output
    column has the same name. Empty input returns an empty DataFrame.
    """
    return _permute_identifiers(docs, Feistel(key), formats)


def restore(
    docs: DataFrame, key: str, formats: Sequence[IdentifierFormat] = FORMATS
) -> DataFrame:
    """Undo `pseudonymize`, given the same key and formats."""
    return _permute_identifiers(docs, Feistel(key, inverse=True), formats)


def _build_combined_pattern(formats: Sequence[IdentifierFormat]) -> str:
    """Combine all formats into one regex, with first-character lookaheads to skip most early."""
    alternatives = (
        f"(?={first_char})(?:{'|'.join(fmt.pattern for fmt in group)})"
        for first_char, group in groupby(formats, lambda fmt: fmt.opening)
    )
    return rf"(?<![A-Za-z\d])(?:{'|'.join(alternatives)})(?![A-Za-z\d])"


def _permute_identifiers(
    docs: DataFrame, cipher: Feistel, formats: Sequence[IdentifierFormat]
) -> DataFrame:
    if not cipher.key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    text = col("text")
    pattern = _build_combined_pattern(formats)

    def build_result(replacements: Column) -> Column:
        kinds = array_compact(replacements["kind"])
        rewritten_text = when(
            size(kinds) > 0, _replace_matches(text, pattern, replacements["value"])
        )
        return struct(
            rewritten_text.otherwise(text).alias("text"),
            size(kinds).cast("long").alias("n_replaced"),
            kinds.alias("replaced"),
        )

    candidates = regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)
    replacements = transform(
        candidates, lambda value: _build_replacement(value, cipher, formats)
    )
    return with_struct_fields(docs, bind(replacements, build_result))


def _build_replacement(
    value: Column, cipher: Feistel, formats: Sequence[IdentifierFormat]
) -> Column:
    """Return a struct of the candidate's `kind` (null if invalid) and its replacement `value`."""

    def match_format(fmt: IdentifierFormat) -> Column:
        return when(
            value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), fmt.name)
        )

    def replace_value(kind: Column) -> Column:
        def dispatch(func: Callable[[IdentifierFormat], Column]) -> Column:
            return coalesce(*(when(kind == fmt.name, func(fmt)) for fmt in formats))

        digits = dispatch(lambda fmt: fmt.digits(value).cast("array<int>"))
        permuted = bind(
            dispatch(lambda fmt: fmt.radices(value)),
            lambda radices: cipher.permute(digits, radices, kind),
        )
        pseudonym = bind(
            permuted,
            lambda new_digits: dispatch(lambda fmt: fmt.written(value, new_digits)),
        )
        return struct(kind.alias("kind"), coalesce(pseudonym, value).alias("value"))

    return bind(coalesce(*map(match_format, formats)), replace_value)
