"""Replace personal data in texts by pseudonyms of the same format.

Card numbers, telephone numbers, network addresses, dates and the names in mail addresses
are permuted by a keyed Feistel network: halves of a value take turns in shifting each other
by amounts that only the key tells. Equal values get equal pseudonyms in all documents,
different values stay different, and every pseudonym passes the checks of its format. All
work is done by built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import packed, unpacked

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "mail": r"(?<![\w.%+\-])[\w.%+\-]+@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++",
    "address": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "date": r"(?<![\w\-])\d{4}-\d{2}-\d{2}(?![\w\-])",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .\-]?)?\(?\d{3}\)?[ .\-]\d{3}[ .\-]\d{4}(?!\w)",
}
_OTHERS = "|".join(PATTERNS.values())
# Neighbouring groups of digits, 13 digits or more, up to where another kind of value starts. Cards are
# looked for inside. Possessive repeats keep long tables of numbers from exhausting the stack.
NUMBERS = rf"(?<!\w)(?=\d(?:[ \-]?\d){{12}})\d++(?!\w)(?:[ \-](?!{_OTHERS})\d++(?!\w))*+"
ANY = f"{_OTHERS}|{NUMBERS}"
CARD_DIGITS = (13, 19)
# How cards are written: unbroken, in fours, or as 4-6-5 and 4-6-4 digits. Other neighbouring numbers are no card.
CARD_LAYOUT = r"^(?:\d{13,19}|\d{4}(?:[ \-]\d{4}){3}(?:[ \-]\d{1,3})?|\d{4}[ \-]\d{6}[ \-]\d{4,5})[ \-]?$"
CARD_GROUPS = 5
# The Gregorian calendar repeats after 146,097 days, which are 189 times 773.
FIRST_DAY, DAY_HALVES = "1800-01-01", (189, 773)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas inside read it many times."""
    return F.transform(F.array(value), use)[0]


def _noise(key: str, *parts: Column) -> Column:
    """64 hex digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _permuted_pair(a: Column, b: Column, sizes: tuple[int, int], key: str) -> Column:
    """A permutation of pairs ``a < sizes[0], b < sizes[1]``, as a struct of both."""

    def turn(state: Column, step: Column) -> Column:
        left, right = state["a"], state["b"]
        amount = F.conv(F.substring(_noise(key, step, F.when(step % 2 == 0, right).otherwise(left)), 1, 12), 16, 10).cast("bigint")
        return F.struct(
            F.when(step % 2 == 0, (left + amount) % sizes[0]).otherwise(left).alias("a"),
            F.when(step % 2 == 1, (right + amount) % sizes[1]).otherwise(right).alias("b"),
        )

    start = F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _permuted_text(text: Column, key: str) -> Column:
    """A permutation of strings in which digits stay digits and a-z and A-Z stay in their case; other signs stay."""
    half = F.floor(F.length(text) / 2).cast("int")

    def shifted(part: Column, noise: Column) -> Column:
        def shift(char: Column, i: Column) -> Column:
            amount = F.conv(F.substr(noise, (i % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            out = char
            for first, size in (("0", 10), ("a", 26), ("A", 26)):
                last = chr(ord(first) + size - 1)
                moved = F.char((F.ascii(char) - ord(first) + amount) % size + ord(first))
                out = F.when(char.between(first, last), moved).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(part, ""), shift), "")

    def shifted_by(part: Column, noise: Column) -> Column:
        return _let(noise, lambda once: shifted(part, once))

    def turn(state: Column, step: Column) -> Column:
        left, right = state["a"], state["b"]
        return F.struct(
            F.when(step % 2 == 0, shifted_by(left, _noise(key, step, right))).otherwise(left).alias("a"),
            F.when(step % 2 == 1, shifted_by(right, _noise(key, step, left))).otherwise(right).alias("b"),
        )

    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"))
    done = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)
    return _let(done, lambda halves: F.concat(halves["a"], halves["b"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order by ``digits``."""

    def fill(digits: Column) -> Column:
        def add(done: Column, char: Column) -> Column:
            return F.concat(done, F.when(char.between("0", "9"), F.substr(digits, F.length(_digits(done)) + 1, F.lit(1))).otherwise(char))

        return F.aggregate(F.split(text, ""), F.lit(""), add)

    return _let(digits, fill)


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(*CARD_DIGITS) & F.call_function("luhn_check", digits)


def card_parts(value: Column) -> Column:
    """``value`` cut into an array of card numbers and what stands between them; other values stay whole.

    A card is a run of whole groups of digits in one of the usual layouts. Of runs that overlap, the longer one counts, then the first.
    """

    def cut(groups: Column) -> Column:
        def text(i: Column, n: Column) -> Column:
            return F.array_join(F.slice(groups, i, n), "")

        # Per group, the longest card that starts there, as 100 times its digits plus its groups; 0 for none.
        def longest(i: Column) -> Column:
            sizes = F.sequence(F.lit(1), F.least(F.size(groups) - i + 1, F.lit(CARD_GROUPS)))
            return F.aggregate(
                sizes,
                F.lit(0),
                lambda best, n: _let(
                    text(i, n),
                    lambda t: F.when(t.rlike(CARD_LAYOUT) & _is_card(_digits(t)), F.length(_digits(t)) * 100 + n).otherwise(best),
                ),
            )

        def choose(cards: Column) -> Column:
            def step(state: Column, i: Column) -> Column:
                card = F.element_at(cards, i)
                n = card % 100
                longer = F.exists(F.slice(cards, i, F.greatest(n, F.lit(1))), lambda c: F.floor(c / 100) > F.floor(card / 100))
                taken = F.when((card > 0) & ~longer, n).otherwise(F.lit(1))
                return F.when(i < state["next"], state).otherwise(
                    F.struct(F.concat(state["parts"], F.array(text(i, taken))).alias("parts"), (i + taken).alias("next"))
                )

            start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(1).alias("next"))
            return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step, lambda state: state["parts"])

        return _let(F.transform(F.sequence(F.lit(1), F.size(groups)), longest), choose)

    numbers = value.rlike(r"^[\d \-]+$") & (F.length(_digits(value)) >= CARD_DIGITS[0])
    return F.when(numbers, _let(F.regexp_extract_all(value, F.lit(r"\d+[ \-]?"), 0), cut)).otherwise(F.array(value))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value that fails its format's checks stays as it is."""
    digits = _digits(value)
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    octet = [F.element_at(F.split(value, r"\."), i + 1).try_cast("int") for i in range(4)]
    address = _permuted_pair(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], (65536, 65536), key + "|address")
    day = F.datediff(value.try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    moved = _permuted_pair(F.floor(day / DAY_HALVES[1]), day % DAY_HALVES[1], DAY_HALVES, key + "|date")
    body = _permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key + "|card")

    def checked(body: Column) -> Column:
        """``body`` with its check digit."""
        ends = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string")))
        return F.filter(ends, lambda number: F.call_function("luhn_check", number))[0]

    country = F.substr(digits, F.lit(1), F.length(digits) - 10)
    phone = F.concat(country, _permuted_text(F.right(digits, F.lit(10)), key + "|phone"))

    def shaped(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    return (
        F.when(shaped("mail"), F.concat(_permuted_text(name, key + "|mail"), F.lit("@"), domain))
        .when(
            shaped("address"),
            F.concat_ws(".", *[(address[h] / 256 if i == 0 else address[h] % 256).cast("int") for h in "ab" for i in (0, 1)]),
        )
        .when(
            shaped("date") & day.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1),
            F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["a"] * DAY_HALVES[1] + moved["b"]).cast("int")).cast("string"),
        )
        .when(shaped("phone"), _refilled(value, phone))
        .when(value.rlike(r"^[\d \-]+$") & _is_card(digits), _refilled(value, _let(body, checked)))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``n_replaced``, the number of changed values.

    Numbers that fail the Luhn check, days that do not exist and dates outside 1800 to 2199
    stay. A null text stays null with 0 changes. ``key`` is a secret: who has it can undo
    the pseudonyms. A column ``n_replaced`` of ``docs`` is replaced.
    """
    text = F.col("row")[text_col]
    found = packed(docs).withColumn("values", F.coalesce(F.regexp_extract_all(text, F.lit(f"({ANY})"), 0), F.array().cast("array<string>")))
    parted = found.withColumn("parts", F.transform("values", card_parts))
    named = parted.withColumn("names", F.transform("parts", lambda parts: F.transform(parts, lambda v: pseudonym(v, key))))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(between, "names", lambda a, b: F.concat(a, F.coalesce(F.array_join(b, ""), F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with(F.flatten("parts"), F.flatten("names"), lambda a, b: a != b), lambda x: x))
    return unpacked(
        named,
        docs.columns,
        **{text_col: F.when(F.size("names") > 0, joined).otherwise(text), "n_replaced": changed.cast("bigint")},
    )
