"""Replacing personal data by format-preserving pseudonyms. Built-in functions only.

A pattern finds candidates and a check validates each. A valid value is read as a sequence of bounded integers, which a
keyed Feistel network permutes, and is written back in its own layout. So a card number stays a valid card number and a
date a real date. Equal values get equal pseudonyms in all documents, however they are punctuated, and different values
never share one. There is no table of values and no shuffle, and the key turns pseudonyms back.
"""

import hashlib
import string
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    instr,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from martloom.llm.corpus import with_derived
from martloom.llm.feistel import permute
from martloom.llm.spans import let

# Takes symbols and their radices, and gives the permuted symbols.
Permutation = Callable[[Column, Column], Column]

# Dates from 1900 to 2099 are permuted among each other. These are 17 x 4297 days.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = [17, 4297]
DATE_LAYOUTS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
}


def _permute_characters(
    value: Column, alphabets: list[str], shuffle: Permutation
) -> Column:
    """Permute the characters that belong to one of `alphabets`, each within its own; all others stay in place."""

    def alphabet(character: Column) -> Column:
        return coalesce(
            *(when(lit(letters).contains(character), letters) for letters in alphabets)
        )

    def replaced(chosen: Column) -> Column:
        symbols = transform(
            chosen, lambda character: position(character, alphabet(character)) - 1
        )
        radices = transform(chosen, lambda character: F.length(alphabet(character)))
        return zip_with(
            chosen,
            shuffle(symbols, radices),
            lambda old, new: substring(alphabet(old), new + 1, 1),
        )

    pattern = f"[{''.join(alphabets)}]"
    return _interleave(
        split(value, pattern), let(regexp_extract_all(value, lit(pattern), 0), replaced)
    )


def _interleave(between: Column, values: Column) -> Column:
    """Undo a split: `between` has one element more than `values`."""
    return array_join(
        zip_with(between, values, lambda gap, value: concat_ws("", gap, value)), ""
    )


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _luhn_digit(payload: Column) -> Column:
    def weighed(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return pmod(
        aggregate(
            transform(reverse(payload), weighed),
            lit(0),
            lambda total, part: total - part,
        ),
        10,
    )


def _pseudonymise_card(value: Column, shuffle: Permutation) -> Column:
    """The first digit, which names the network, stays. The last is the new Luhn check digit."""

    def renumbered(digits: Column) -> Column:
        length = size(digits)
        account = shuffle(
            F.slice(digits, 2, length - 2), array_repeat(lit(10), length - 2)
        )
        number = let(
            array_prepend(account, digits[0]),
            lambda payload: array_append(payload, _luhn_digit(payload)),
        )
        is_valid = _luhn_digit(F.slice(digits, 1, length - 1)) == digits[length - 1]
        return when(
            is_valid, _interleave(split(value, r"\d"), number.cast("array<string>"))
        )

    return let(_extract_digits(value), renumbered)


def _pseudonymise_iban(value: Column, shuffle: Permutation) -> Column:
    """An IBAN keeps its country and letters, and gets the check digits of its new number."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))

    def append(rest: Column, number: Column) -> Column:
        return (rest * when(number < 10, 10).otherwise(100) + number) % 97

    def complete(number: Column) -> Column:
        symbols = regexp_extract_all(concat(number, country, lit("00")), lit(r"\w"), 0)
        rest = aggregate(
            transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int")),
            lit(0),
            append,
        )
        return format_string("%s%02d%s", country, 98 - rest, number)

    return when(
        complete(account) == value,
        let(_permute_characters(account, [string.digits], shuffle), complete),
    )


def _pseudonymise_phone(value: Column, shuffle: Permutation) -> Column:
    """The country code stays, so the number is linked with its national form; if not set apart, its first digit."""
    country = regexp_extract(value, r"^(\+\d{1,3}(?!\d)|\+\d)?", 0)
    national = _permute_characters(
        substr(value, F.length(country) + 1), [string.digits], shuffle
    )
    return when(size(_extract_digits(value)).between(8, 15), concat(country, national))


def _pseudonymise_ssn(value: Column, shuffle: Permutation) -> Column:
    """Issued numbers have an area from 1 to 899 other than 666, and no part that is zero."""

    def written(parts: Column) -> Column:
        new_area = parts[0] + 1 + (parts[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, parts[1] + 1, parts[2] + 1)

    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(shuffle(symbols, lit([898, 99, 9999])), written))


def _pseudonymise_ipv4(value: Column, shuffle: Permutation) -> Column:
    """Each part of an IPv4 address keeps its number of digits: 0-9, 10-99 or 100-255."""
    parts = split(value, r"\.")
    lowest = transform(parts, lambda part: lit([0, 10, 100])[F.length(part) - 1])
    radices = transform(parts, lambda part: lit([10, 90, 156])[F.length(part) - 1])
    symbols = zip_with(parts.cast("array<int>"), lowest, lambda part, low: part - low)
    is_valid = array_min(
        zip_with(symbols, radices, lambda symbol, radix: symbol.between(0, radix - 1))
    )
    moved = zip_with(
        shuffle(symbols, radices),
        lowest,
        lambda symbol, low: (symbol + low).cast("string"),
    )
    return when(is_valid, array_join(moved, "."))


def _pseudonymise_date(value: Column, shuffle: Permutation) -> Column:
    columns, rows = DAY_RADICES
    layout = coalesce(
        *(
            when(value.rlike(f"^{pattern}$"), name)
            for pattern, name in DATE_LAYOUTS.items()
        )
    )
    fields = (
        substr(value, instr(layout, field), lit(len(field)))
        for field in ("yyyy", "MM", "dd")
    )

    def moved(number: Column) -> Column:
        parts = shuffle(
            array(number % columns, floor(number / columns)), lit(DAY_RADICES)
        )
        day = date_add(
            lit(FIRST_DAY), let(parts, lambda part: part[0] + columns * part[1])
        )
        return when(
            number.between(0, columns * rows - 1), let(day.cast("string"), written)
        )

    def written(iso: Column) -> Column:
        text = layout
        for field, start in (("yyyy", 1), ("MM", 6), ("dd", 9)):
            text = replace(text, lit(field), substring(iso, start, len(field)))
        return text

    return let(
        datediff(concat_ws("-", *fields).try_cast("date"), lit(FIRST_DAY)), moved
    )


def _permute_preserving_case(
    value: Column, alphabets: list[str], shuffle: Permutation
) -> Column:
    """Permute the lower-cased value, and put capitals back where it had them."""

    def recased(old: Column, new: Column) -> Column:
        return when(old.between("A", "Z"), upper(new)).otherwise(new)

    replaced = _permute_characters(
        translate(value, string.ascii_uppercase, string.ascii_lowercase),
        alphabets,
        shuffle,
    )
    return array_join(zip_with(split(value, ""), split(replaced, ""), recased), "")


def _pseudonymise_email(value: Column, shuffle: Permutation) -> Column:
    """The ASCII letters and digits before the @ are permuted; the domain stays."""
    mailbox = _permute_preserving_case(
        substring_index(value, "@", 1), [string.digits, string.ascii_lowercase], shuffle
    )
    return concat(mailbox, lit("@"), substring_index(value, "@", -1))


def _pseudonymise_secret(value: Column, shuffle: Permutation) -> Column:
    return _permute_preserving_case(value, [string.digits, "abcdef"], shuffle)


@dataclass(frozen=True)
class PiiType:
    """A kind of personal data: its pattern, what must stand before it, and its pseudonym, or null if invalid."""

    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]
    after: str = r"(?<!\d[.-])"


# The first kind that matches at a place wins.
PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\d._%+-]{1,64}+@[\p{L}\d-]{1,63}+(?:\.[\p{L}\d-]{1,63}+){1,8}",
        _pseudonymise_email,
        r"(?<![.%+-])",
    ),
    "secret": PiiType(
        r"\p{XDigit}{32,128}+",
        _pseudonymise_secret,
        r"""(?<=(?i:token|key|secret|password)["']? ?[:=] ?["']?)""",
    ),
    "card": PiiType(
        r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    "bank_account": PiiType(
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?", _pseudonymise_iban
    ),
    "social_security": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "date": PiiType("|".join(DATE_LAYOUTS), _pseudonymise_date),
    "ip_address": PiiType(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ipv4),
    "phone": PiiType(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d{8,15}|\+\d{1,3}(?:[ -]\d{1,8}){2,5}",
        _pseudonymise_phone,
    ),
}

# A value is neither part of a word nor of a longer number, but a date may be followed by the T of a time.
START_BOUNDARY = r"(?<![\p{L}\d_])"
END_BOUNDARY = r"(?![.-]\d)(?:(?![\p{L}\d_])|(?=T\d\d:))"


def pseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] = tuple(PII_TYPES)
) -> DataFrame:
    """Replace the valid values of these `kinds` in each row's `text`, and list their kinds in order as `replaced`.

    Texts keep their length. A candidate that fails its check, such as a wrong check digit or 30 February, stays, and
    so does a null text. Anyone who can read the query plan can undo the pseudonyms, since it holds a digest of `key`.
    """
    return _replace_pii(docs, key, kinds, inverse=False)


def depseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] = tuple(PII_TYPES)
) -> DataFrame:
    """Undo `pseudonymise` with the same key and kinds."""
    return _replace_pii(docs, key, kinds, inverse=True)


def _replace_pii(
    docs: DataFrame, key: str, names: Collection[str], inverse: bool
) -> DataFrame:
    if not key or not names or not set(names) <= PII_TYPES.keys():
        raise ValueError(
            f"Pseudonyms need a key and one or more of these kinds: {', '.join(PII_TYPES)}."
        )
    kinds = {name: kind for name, kind in PII_TYPES.items() if name in names}
    # Looking behind is slow, so it is only done where the pattern itself matches.
    choices = (
        f"(?=(?:{kind.pattern})){kind.after}(?:{kind.pattern})"
        for kind in kinds.values()
    )
    candidate = f"{START_BOUNDARY}(?:{'|'.join(choices)}){END_BOUNDARY}"

    def examined(value: Column) -> Column:
        def as_kind(name: str, kind: PiiType) -> Column:
            own_key = lit(hashlib.sha256(f"{name}|{key}".encode()).hexdigest())
            pseudonym = kind.pseudonym(
                value,
                lambda symbols, radices: permute(symbols, radices, own_key, inverse),
            )
            finding = struct(
                lit(name).alias("kind"),
                value.alias("value"),
                pseudonym.alias("pseudonym"),
            )
            return when(value.rlike(f"^(?:{kind.pattern})$"), finding)

        return coalesce(*(as_kind(name, kind) for name, kind in kinds.items()))

    def results(found: Column) -> dict[str, Column]:
        values = transform(
            found, lambda finding: coalesce(finding.pseudonym, finding.value)
        )
        return {
            "text": when(
                size(found) > 0, _interleave(split("text", candidate), values)
            ).otherwise(col("text")),
            "replaced": F.filter(found, lambda finding: finding.pseudonym.isNotNull())[
                "kind"
            ],
        }

    may_hold_one = col("text").rlike(r"[\d@]")
    candidates = when(
        may_hold_one, regexp_extract_all("text", lit(candidate), 0)
    ).otherwise(array())
    return with_derived(docs, transform(candidates, examined), results)
