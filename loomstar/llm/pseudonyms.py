"""Format-preserving pseudonyms for personal data in text.

Validated card numbers, phone numbers, network addresses and dates, and the names in mail
addresses, are replaced by others of the same format. The replacement is a keyed permutation: a
Feistel network whose two halves take turns in being shifted by a keyed digest of the other. So
equal values stay equal across documents, different ones stay different, and who holds the key
can undo it. All of it is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.columns import let
from loomstar.sources.tables import read_table

ROUNDS = 8

#: For trials only: with a key that everybody knows, anybody can undo the pseudonyms.
EXAMPLE_KEY = "example"

# The domain is one character class, as a repeated group would recurse once for each of its parts.
_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z0-9-]+"
_DATE = r"(?:1[6-9]|2[0-3])\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_PHONE = r"(?:\+\d{1,3}[ -]?)?\(\d{3}\)[ -]?\d{3}[ -]?\d{4}|\+\d{1,3}(?:[ -]?\d{2,4}){3,4}|\d{3}-\d{3}-\d{4}"

#: Where a value may stand. Numbers may not touch other digits, nor a dot or hyphen with more digits.
VALUE_PATTERN = rf"{_MAIL}|(?<![\d.])(?<!\d-)(?:{_DATE}|{_ADDRESS}|{_PHONE})(?!-?\d|\.\d)"

#: Digits that may be a card number: a whole row of digit groups, or part of one in a layout that
#: cards have. Parts can overlap. Other parts don't count, as one in ten has a right check digit by
#: chance, which would garble tables of numbers.
_CARD_START, _CARD_END = r"(?<![\d.])", r"(?!\d|\.\d)"
_CARDS = (
    r"(?<![\d.])(?<!\d-)(\d(?:[ -]?\d){12,18})(?!-?\d|\.\d)",
    rf"{_CARD_START}(?=(\d{{4}}([ -])\d{{4}}\2\d{{4}}\2\d{{4}}\2\d{{3}}){_CARD_END})",
    rf"{_CARD_START}(?=(\d{{13,19}}|\d{{4}}([ -])(?:\d{{6}}\2\d{{4,5}}|\d{{4}}\2\d{{4}}\2\d{{1,4}})){_CARD_END})",
)

#: The Gregorian calendar repeats after 400 years, which have 146,097 = 189 * 773 days.
_CYCLE_START, _CYCLE_DAYS = "1600-01-01", (189, 773)

_ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789")


def _digest(key: str, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)


def _feistel(begin: Column, shift: Callable[[Column, Column, Column, str], Column], join: Callable[[Column], Column]) -> Column:
    """A Feistel network over a struct of halves a and b, which join puts together in the end."""

    def turn(s: Column, i: Column) -> Column:
        return F.struct(
            F.when(i % 2 == 0, shift(s["a"], s["b"], i, "a")).otherwise(s["a"]).alias("a"),
            F.when(i % 2 == 1, shift(s["b"], s["a"], i, "b")).otherwise(s["b"]).alias("b"),
        )

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), begin, turn, join)


def permute_number(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to left * right - 1."""
    sizes = {"a": left.cast("long"), "b": right.cast("long")}

    def shift(own: Column, other: Column, turn: Column, half: str) -> Column:
        by = F.conv(F.substring(_digest(key, kind, turn, other), 1, 15), 16, 10).cast("long")
        return F.pmod(own + F.pmod(by, sizes[half]), sizes[half])

    value = value.cast("long")
    b = F.pmod(value, sizes["b"])
    begin = F.struct(F.call_function("div", value, sizes["b"]).alias("a"), b.alias("b"))
    return _feistel(begin, shift, lambda s: s["a"] * sizes["b"] + s["b"])


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the digit strings of one length, up to 18 digits."""
    size = F.length(digits)
    half = F.floor(size / 2)
    power = lambda n: F.rpad(F.lit("1"), (n + 1).cast("int"), F.lit("0")).cast("long")
    return F.lpad(permute_number(digits, power(size - half), power(half), key, kind).cast("string"), size, F.lit("0"))


def permute_text(text: Column, key: str, kind: str) -> Column:
    """A keyed permutation that keeps each character's class: small letter, capital, digit or other."""

    def shift(own: Column, other: Column, turn: Column, half: str) -> Column:
        def character(i: Column, digest: Column) -> Column:
            c = F.substring(own, i, F.lit(1))
            by = F.conv(F.substring(digest, F.pmod(i, F.lit(31)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            out = c
            for alphabet in _ALPHABETS:
                place = F.position(c, F.lit(alphabet)) - 1
                moved = F.substring(F.lit(alphabet), F.pmod(place + by, F.lit(len(alphabet))) + 1, F.lit(1))
                out = F.when(F.lit(alphabet).contains(c), moved).otherwise(out)
            return out

        places = F.sequence(F.lit(1), F.length(own))
        moved = let(_digest(key, kind, turn, other), lambda d: F.array_join(F.transform(places, lambda i: character(i, d)), ""))
        return F.when(own == "", "").otherwise(moved)

    half = F.floor(F.length(text) / 2).cast("int")
    begin = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    return _feistel(begin, shift, lambda s: F.concat(s["a"], s["b"]))


def _digits_of(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _into_format(shape: Column, digits: Column) -> Column:
    """shape with its digits replaced in order by digits."""

    def fill(digits: Column) -> Column:
        place = lambda i: F.length(_digits_of(F.substring(shape, F.lit(1), i)))
        old = lambda i: F.substring(shape, i, F.lit(1))
        new = lambda i: F.when(old(i).between("0", "9"), F.substring(digits, place(i), F.lit(1))).otherwise(old(i))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), new), "")

    return let(digits, fill)


def luhn_digit(payload: Column) -> Column:
    """The check digit that belongs after the digits of payload."""
    doubled = lambda d, i: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    digit = lambda i: F.substring(payload, F.length(payload) - i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(0), F.length(payload) - 1), F.lit(0), lambda s, i: s + doubled(digit(i), i))
    return F.pmod(-total, F.lit(10)).cast("string")


def _has_check_digit(digits: Column) -> Column:
    return luhn_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1)


def value_pattern(text: Column) -> Column:
    """VALUE_PATTERN and the valid card numbers of text, also those next to other numbers."""
    found = F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) for pattern in _CARDS]))
    valid = F.array_distinct(F.filter(found, lambda card: _has_check_digit(_digits_of(card))))
    with_cards = let(valid, lambda v: F.when(F.size(v) > 0, F.concat(F.lit(f"{VALUE_PATTERN}|{_CARD_START}(?:"), F.array_join(v, "|"), F.lit(f"){_CARD_END}"))))
    return F.coalesce(F.when(text.rlike(r"\d(?:[ -]?\d){12}"), with_cards), F.lit(VALUE_PATTERN))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that value_pattern found; values that aren't valid stay as they are.

    A card number keeps its first digit and gets the check digit that its new digits need; one
    whose check digit is wrong is no card number. A phone number keeps its country code, a mail
    address its domain, and a date stays in its 400 years.
    """
    digits = _digits_of(value)
    size = F.length(digits)
    inner = F.concat(F.substring(digits, 1, 1), permute_digits(F.substring(digits, F.lit(2), size - 2), key, "card"))
    card = F.when(_has_check_digit(digits), _into_format(value, let(inner, lambda d: F.concat(d, luhn_digit(d)))))
    local = F.greatest(size - 10, F.lit(0))
    phone = F.concat(F.substring(digits, F.lit(1), local), permute_digits(F.substring(digits, local + 1, F.lit(10)), key, "phone"))
    octets = [F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in range(1, 5)]
    address = permute_number(octets[0] * 2**24 + octets[1] * 2**16 + octets[2] * 2**8 + octets[3], F.lit(2**16), F.lit(2**16), key, "address")
    dotted = lambda n: F.concat_ws(".", *[F.pmod(F.shiftright(n, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)])
    days = F.datediff(value.try_cast("date"), F.lit(_CYCLE_START).cast("date"))
    cycle = _CYCLE_DAYS[0] * _CYCLE_DAYS[1]
    day = permute_number(F.pmod(days, F.lit(cycle)), F.lit(_CYCLE_DAYS[0]), F.lit(_CYCLE_DAYS[1]), key, "date")
    date = F.date_add(F.lit(_CYCLE_START).cast("date"), (days - F.pmod(days, F.lit(cycle)) + day).cast("int")).cast("string")
    name = permute_text(F.split_part(value, F.lit("@"), F.lit(1)), key, "mail")
    return F.coalesce(
        F.when(value.contains("@"), F.concat(name, F.lit("@"), F.split_part(value, F.lit("@"), F.lit(2))))
        .when(value.rlike(f"^(?:{_DATE})$"), date)
        .when(value.rlike(f"^(?:{_ADDRESS})$"), let(address, dotted))
        .when(value.rlike(f"^(?:{_PHONE})$"), _into_format(value, phone))
        .otherwise(card),
        value,
    )


def pseudonymize(text: Column, key: str) -> Column:
    """The whole text with every valid value replaced. Null stays null."""

    def replace(pattern: Column) -> Column:
        found = F.regexp_extract_all(text, pattern, F.lit(0))
        replaced = F.zip_with(F.split(text, pattern, -1), found, lambda b, f: F.concat(b, F.coalesce(pseudonym(f, key), F.lit(""))))
        return F.when(text.rlike(VALUE_PATTERN) | (pattern != VALUE_PATTERN), F.array_join(replaced, "")).otherwise(text)

    return F.when(text.rlike("[0-9@]"), let(value_pattern(text), replace)).otherwise(text)


def pseudonymize_documents(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """docs with personal data in text_col replaced; all other columns pass through."""
    return docs.withColumn(text_col, pseudonymize(F.col(f"`{text_col}`"), key))


def pseudonymized_documents(spark: SparkSession, base_dir: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """doc_id, the text with pseudonyms, and whether anything in it was replaced.

    Give a secret key of your own for data that leaves your hands.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.col("text").alias("original"))
    once = docs.select("doc_id", "original", F.explode(F.array(pseudonymize(F.col("original"), key))).alias("text"))
    return once.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))
