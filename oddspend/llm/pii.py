"""Replace PII and credentials with keyed, format-preserving pseudonyms using built-in Spark expressions.

Each value is validated, encoded as numerals, permuted under the key and rendered in its original format, with check
digits recomputed. The mapping is one-to-one and consistent across documents, and needs neither a lookup table nor a
shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    shiftright,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from oddspend.llm.corpus import let, unpack_documents
from oddspend.llm.feistel import permute

# Permutes an array of numerals, given their radices, using the key for one PII kind.
Cipher = Callable[[Column, Column], Column]

_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
_BASE_DATE = date(1900, 1, 1)
# (first code point, size) of each character class that pseudonyms preserve.
_ALPHABETS = ((ord("0"), 10), (ord("A"), 26), (ord("a"), 26))
_TOKEN_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|xox[abps]-|[sr]k_(?:live|test)_)"
_SECRET_LABEL = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?["']?|: ?["'])"""
)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII detected by ``pattern``. ``pseudonym`` returns a match's replacement, or null if it is invalid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a card number, preserving the leading industry digit and recomputing the Luhn check digit."""

    def encrypt(digits: Column) -> Column:
        payload = concat(
            F.slice(digits, 1, 1),
            _permute_digits(F.slice(digits, 2, F.size(digits) - 2), cipher),
        )
        new_digits = let(
            payload,
            lambda arr: array_append(
                arr, pmod(-_luhn_sum(array_append(arr, 0)), lit(10))
            ),
        )
        return when(_luhn_sum(digits) % 10 == 0, _replace_digits(value, new_digits))

    return let(_extract_digits(value), encrypt)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Permute at most the last nine digits, so a number maps consistently with or without its country code."""

    def encrypt(digits: Column) -> Column:
        prefix_len = greatest(
            F.size(digits) - 9,
            length(regexp_extract(value, r"^\+(\d{1,3})\D", 1)),
            lit(1),
        )
        new_digits = concat(
            F.slice(digits, 1, prefix_len),
            _permute_digits(F.slice(digits, prefix_len + 1, 9), cipher),
        )
        return _replace_digits(value, new_digits)

    return let(_extract_digits(value), encrypt)


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IBAN, preserving its letters and recomputing the check digits."""

    def with_check_digits(account: Column) -> Column:
        checksum = 98 - _iban_remainder(
            _replace_digits(value, concat(lit([0, 0]), account))
        )
        return _replace_digits(
            value,
            concat(let(checksum, lambda n: array(floor(n / 10), n % 10)), account),
        )

    new_account = _permute_digits(
        F.slice(_extract_digits(value), 3, length(value)), cipher
    )
    return when(_iban_remainder(value) == 1, let(new_account, with_check_digits))


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    encrypted = cipher(
        array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        lit([898, 99, 9999]),
    )

    def format_ssn(parts: Column) -> Column:
        new_area = parts[0] + 1 + (parts[0] + 1 >= 666).cast("int")
        return format_string("%03d-%02d-%04d", new_area, parts[1] + 1, parts[2] + 1)

    return when(is_valid, let(encrypted, format_ssn))


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def encrypt(octets: Column) -> Column:
        offsets = transform(
            octets,
            lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = transform(
            octets,
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        numerals = cipher(
            zip_with(octets, offsets, lambda octet, offset: octet - offset), radices
        )
        new_octets = zip_with(
            numerals, offsets, lambda numeral, offset: (numeral + offset).cast("string")
        )
        return when(array_max(octets) < 256, array_join(new_octets, "."))

    return let(split(value, r"\.").cast("array<int>"), encrypt)


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Permute the 65,536 days starting at 1900-01-01, so a date maps consistently across formats."""

    def apply_format(convert: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(value.contains(sep), convert(fmt))
                for sep, fmt in _DATE_FORMATS.items()
            )
        )

    def parse_date(fmt: str) -> Column:
        parts = (
            substring(value, fmt.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        )
        return concat_ws("-", *parts).try_cast("date")

    def encrypt(days: Column) -> Column:
        numerals = cipher(array(shiftright(days, 8), days % 256), lit([256, 256]))
        new_date = let(
            numerals,
            lambda parts: date_add(
                lit(_BASE_DATE), (256 * parts[0] + parts[1]).cast("int")
            ),
        )
        return when(
            days.between(0, 256**2 - 1),
            let(new_date, lambda dt: apply_format(partial(date_format, dt))),
        )

    return let(datediff(apply_format(parse_date), lit(_BASE_DATE)), encrypt)


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an email address, preserving the top-level domain. Domains map consistently across addresses."""
    parts = array(*(regexp_extract(value, r"^(.+)(@.+)\.", group) for group in (1, 2)))
    encrypted = array_join(
        transform(parts, lambda part: _permute_characters(part, cipher)), ""
    )
    return concat_ws(".", encrypted, substring_index(value, ".", -1))


def _pseudonymize_secret(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a credential, preserving any label or issuer prefix."""
    pattern = f"^({_SECRET_LABEL}{_TOKEN_PREFIX}?|{_TOKEN_PREFIX})(.*)$"
    return concat(
        regexp_extract(value, pattern, 1),
        _permute_characters(regexp_extract(value, pattern, 2), cipher),
    )


def _number(pattern: str) -> str:
    """Wrap ``pattern`` in lookarounds so that it does not match inside a longer word, decimal or code."""
    return rf"(?<!\w)(?<!\d[.,/-])(?:{pattern})(?!\w|[.,/-]\d)"


PII_KINDS = (
    PiiKind(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b",
        _pseudonymize_email,
    ),
    PiiKind(
        "secret",
        rf"""(?<!\w){_TOKEN_PREFIX}[A-Za-z0-9-]{{16,}}|{_SECRET_LABEL}[!#-&(-+\--:<-~]{{6,}}""",
        _pseudonymize_secret,
    ),
    PiiKind(
        "iban",
        _number(r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"),
        _pseudonymize_iban,
    ),
    PiiKind(
        "card",
        _number(r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"),
        _pseudonymize_card,
    ),
    PiiKind("ssn", _number(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiKind(
        "date",
        r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)",
        _pseudonymize_date,
    ),
    PiiKind(
        "ip_address",
        r"(?<!\w)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiKind(
        "phone",
        _number(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+(?:\d[ -]?){7,14}\d"
        ),
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Pseudonymize ``text``, adding the number of replacements (``n_pseudonyms``) and their ``pii_kinds`` in order.

    Matches that fail validation, such as a wrong check digit or an impossible date, are left unchanged, as is all other
    text. Null text stays null. Rows are processed independently. A digest of ``secret`` appears in query plans and is
    enough to reverse the pseudonyms, so Spark logs need the same protection as the secret.
    """
    if not secret or not kinds:
        raise ValueError("A secret and at least one kind of value are needed")
    text = col("document.text").cast("string")
    combined_pattern = "|".join(f"(?:{kind.pattern})" for kind in kinds)

    def build_finding(value: Column) -> Column:
        def match_kind(kind: PiiKind) -> Column:
            cipher = partial(
                permute,
                key=lit(hashlib.sha256(f"{kind.name}|{secret}".encode()).hexdigest()),
            )
            replacement = struct(
                lit(kind.name).alias("kind"),
                kind.pseudonym(value, cipher).alias("pseudonym"),
            )
            return when(value.rlike(f"^(?:{kind.pattern})$"), replacement)

        return struct(
            value.alias("value"), coalesce(*map(match_kind, kinds)).alias("as")
        )

    matches = coalesce(regexp_extract_all(text, lit(combined_pattern), 0), array())
    with_findings = docs.select(struct("*").alias("document")).withColumn(
        "findings", transform(matches, build_finding)
    )
    segments = zip_with(
        split(text, combined_pattern),
        "findings",
        lambda prefix, finding: concat(
            prefix, coalesce(finding["as"]["pseudonym"], finding["value"], lit(""))
        ),
    )
    replacements = F.filter(
        col("findings.as"), lambda replacement: replacement["pseudonym"].isNotNull()
    )
    output_cols = {
        "text": when(F.size("findings") > 0, array_join(segments, "")).otherwise(text),
        "n_pseudonyms": F.size(replacements).cast("long"),
        "pii_kinds": replacements["kind"],
    }
    return unpack_documents(with_findings, output_cols)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<bigint>")


def _permute_digits(digits: Column, cipher: Cipher) -> Column:
    return let(digits, lambda arr: cipher(arr, array_repeat(lit(10), F.size(arr))))


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return array_join(
        zip_with(
            split(value, r"\d"), digits, lambda sep, digit: concat_ws("", sep, digit)
        ),
        "",
    )


def _luhn_sum(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(digits),
        lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0).cast("long"), lambda acc, term: acc + term)


def _iban_remainder(value: Column) -> Column:
    """Compute the IBAN modulo 97, with its first four characters moved to the end and A-Z mapped to 10-35."""
    characters = regexp_extract_all(
        concat(substring(value, 5, 64), substring(value, 1, 4)), lit(r"\w"), 0
    )
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _permute_characters(value: Column, cipher: Cipher) -> Column:
    """Encrypt ASCII digits and letters, preserving character class and case. Other characters are unchanged."""

    def encode_character(character: Column) -> Column:
        def match_alphabet(start: Column, size: int) -> Column:
            numeral = F.ascii(character) - start
            fields = (
                character.alias("own"),
                start.alias("first"),
                lit(size).alias("radix"),
                numeral.alias("numeral"),
            )
            return when(numeral.between(0, size - 1), struct(*fields))

        return coalesce(
            *(match_alphabet(lit(start), size) for start, size in _ALPHABETS),
            match_alphabet(F.ascii(character), 1),
        )

    def encrypt(encoded: Column) -> Column:
        def decode_character(char_info: Column, numeral: Column) -> Column:
            return when(
                char_info["radix"] > 1, char(char_info["first"] + numeral)
            ).otherwise(char_info["own"])

        return array_join(
            zip_with(
                encoded, cipher(encoded["numeral"], encoded["radix"]), decode_character
            ),
            "",
        )

    return let(transform(split(value, ""), encode_character), encrypt)
