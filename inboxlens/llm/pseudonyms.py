"""Pseudonyms for personal numbers and dates that keep their format.

Numbers and dates found in a text are checked, then permuted by a keyed
Feistel network over exactly the values their format allows: card numbers stay
card numbers with a right check digit, phone numbers keep their punctuation,
addresses stay addresses and dates stay dates. The permutation is one-to-one
and depends on the key only, so equal values stay equal across documents and
different ones stay different. The local part of an e-mail address, which has
no number format, becomes a keyed hash.

Everything is an expression over columns: texts are split at the matches, the
matches replaced, and the parts joined again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# 400 Gregorian years have 146097 days, which is 189 * 773. They start here.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)
# Each step ends in a date of the right kind with a chance of 39% or more, so that none is left after these.
DATE_STEPS = 64

# A domain has at most 127 parts. Without a limit, Java's matcher overflows its stack on very long ones.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}"
# One more digit, after a blank, dot, hyphen or parenthesis at will: countries group digits in many ways.
_NEXT = r"(?:\)?[ .-]?\(?\d)"
# Where all numbers of a country are equally long, a number that follows isn't taken for a part. Others have 8 to 15 digits.
# A zero in parentheses is dialled within the country only.
_TRUNK = r"(?:[ .-]?\(0\))?"
PHONE = (rf"\+(?:(?:[17]|30|52|57|9[01]){_TRUNK}{_NEXT}{{10}}|(?:27|3[134]|4[18]|56|61|351|380|42[01]){_TRUNK}{_NEXT}{{9}}"
         rf"|(?:4[57]|65){_TRUNK}{_NEXT}{{8}}|[1-9]{_NEXT}{{7,14}})(?!\d)")
# Without a country code: (555) 010-9999, 555-010-9999 or 555.010.9999.
LOCAL_PHONE = r"(?<![\d.-])(?:\(\d{3}\) ?\d{3}-|\d{3}-\d{3}-|\d{3}\.\d{3}\.)\d{4}(?![\d-]|\.\d)"
# Country codes of one and two digits; all others have three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})" + _TRUNK
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])|(?<![\d.])\d{2}\.\d{2}\.\d{4}(?!\d|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![A-Za-z\d])\d(?:[ -]?\d){12,18}(?![A-Za-z\d])"
# Card numbers have 13 to 19 digits. In a longer row of numbers, one may begin at any of them that starts
# as payment cards do, which years don't.
CARDS = [rf"(?<![A-Za-z\d])(?=((?:(?=[3-9]|2[2-7])|(?<!\d[ -])(?=\d(?:[ -]?\d){{{n}}}(?![ -]?\d)))\d(?:[ -]?\d){{{n}}})(?![A-Za-z\d]))"
         for n in range(18, 11, -1)]
ANY = "|".join((EMAIL, PHONE, LOCAL_PHONE, ADDRESS, DATE, SOCIAL))


def keyed(key: str, *parts: Column | str) -> Column:
    """A pseudo-random number below 2^60 from the key and the parts."""
    text = F.concat_ws("|", F.lit(key), *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts], F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def feistel(a: Column, b: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """Permutes the pairs of ``a`` below ``left`` and ``b`` below ``right``: each half is
    shifted in turn by a keyed function of the other, which can be undone step by step."""
    def turn(state: Column, n: Column) -> Column:
        a, b, left, right = (state[x] for x in ("a", "b", "left", "right"))
        first = n % 2 == 0
        shift = keyed(key, kind, n, left, right, F.when(first, b).otherwise(a))
        return F.struct(F.when(first, F.pmod(a + shift, left)).otherwise(a).alias("a"),
                        F.when(first, b).otherwise(F.pmod(b + shift, right)).alias("b"), left.alias("left"), right.alias("right"))

    start = F.struct(*[x.cast("long").alias(n) for x, n in ((a, "a"), (b, "b"), (left, "left"), (right, "right"))])
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permutes strings of 2 to 18 digits among those of the same length."""
    def of(digits: Column) -> Column:
        n = F.length(digits)
        low = F.floor(n / 2).cast("int")
        power = lambda k: F.rpad(F.lit("1"), k + 1, F.lit("0"))
        new = feistel(F.substr(digits, F.lit(1), n - low), F.substr(digits, n - low + 1), power(n - low), power(low), key, kind)
        return let(new, lambda x: F.concat(F.lpad(x["a"].cast("string"), n - low, F.lit("0")),
                                           F.lpad(x["b"].cast("string"), low, F.lit("0"))))
    return let(digits, of)


def luhn_sum(digits: Column) -> Column:
    """Luhn sum modulo 10 of a number that lacks its check digit."""
    def add(total: Column, digit: Column) -> Column:
        value = digit.cast("int")
        double = F.when(value > 4, value * 2 - 9).otherwise(value * 2)
        return F.struct((total["sum"] + F.when(total["n"] % 2 == 0, double).otherwise(value)).alias("sum"), (total["n"] + 1).alias("n"))

    return F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(0).alias("n")), add, lambda t: t["sum"] % 10)


def fill_in(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits`` in order."""
    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(F.when(is_digit, F.substr(state["rest"], F.lit(2))).otherwise(state["rest"]).alias("rest"),
                        F.concat(state["text"], F.when(is_digit, F.substr(state["rest"], F.lit(1), F.lit(1))).otherwise(char)).alias("text"))

    start = F.struct(digits.alias("rest"), F.lit("").alias("text"))
    return F.aggregate(F.split(shape, ""), start, put, lambda s: s["text"])


def plain(found: Column) -> Column:
    return F.regexp_replace(found, r"\D", "")


def card_pseudonym(found: Column, key: str) -> Column:
    """The check digit keeps its distance from the right one, so valid numbers stay valid
    and no two numbers meet."""
    def of(digits: Column) -> Column:
        body, last = F.substr(digits, F.lit(1), F.length(digits) - 1), F.substr(digits, F.length(digits)).cast("int")
        check = lambda new: F.pmod(last + luhn_sum(body) - luhn_sum(new), F.lit(10))
        return let(permute_digits(body, key, "card"), lambda new: F.concat(new, check(new).cast("string")))
    return fill_in(found, let(plain(found), of))


def phone_pseudonym(found: Column, key: str) -> Column:
    """The country code stays, and the rest depends on its digits only: a number is the same
    however it is punctuated, with and without its country code."""
    country = F.regexp_extract(found, COUNTRY, 0)
    rest = F.substr(found, F.length(country) + 1)
    return F.concat(country, fill_in(rest, permute_digits(plain(rest), key, "phone")))


def address_pseudonym(found: Column, key: str) -> Column:
    part = F.split(found, r"\.")
    pair = lambda i: part[i].cast("long") * 256 + part[i + 1].cast("long")
    return let(feistel(pair(0), pair(2), F.lit(65536), F.lit(65536), key, "address"), lambda new: F.concat_ws(
        ".", *[x.cast("string") for h in ("a", "b") for x in (F.shiftright(new[h], 8), new[h] % 256)]))


def date_pseudonym(found: Column, key: str) -> Column:
    """A date in one of four forms; texts that are no date between 1800 and 2199 stay.

    ``05/08/1996`` could be read in two ways, ``14/06/1942`` in one only. A date whose day
    could be a month gets another such date, and any other date one of the rest: so two
    dates never meet in a text that can be read either way.
    """
    first, (left, right) = F.lit(FIRST_DAY).cast("date"), DAYS
    date = lambda day: F.date_add(first, day.cast("int"))
    could_be_month = lambda day: F.dayofmonth(date(day)) <= 12

    def moved(day: Column) -> Column:
        def step(now: Column) -> Column:
            return let(feistel(F.floor(now / right), now % right, F.lit(left), F.lit(right), key, "date"), lambda x: x["a"] * right + x["b"])

        # Going on from a date of the wrong kind leads to one of the right kind, each to its own.
        day = day.cast("long")
        return let(day, lambda day: date(F.aggregate(F.sequence(F.lit(1), F.lit(DATE_STEPS)), step(day), lambda now, _: F.when(
            could_be_month(now) == could_be_month(day), now).otherwise(step(now)))))

    out = found
    for form in ("dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy", "yyyy-MM-dd"):
        day = F.datediff(F.try_to_date(found, form), first)
        out = F.when(day.between(0, left * right - 1), F.date_format(moved(day), form)).otherwise(out)
    return out


def pseudonym(found: Column, key: str) -> Column:
    is_ = lambda pattern: found.rlike(f"^(?:{pattern})$")
    email = F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(found), F.lit(key)), 256), 1, 16),
                     F.regexp_extract(found, "@.*$", 0))
    return (F.when(found.contains("@"), email).when(found.startswith("+") | is_(LOCAL_PHONE), phone_pseudonym(found, key))
            .when(is_(ADDRESS), address_pseudonym(found, key)).when(is_(DATE), date_pseudonym(found, key))
            .when(is_(SOCIAL), fill_in(found, permute_digits(plain(found), key, "social")))
            .otherwise(card_pseudonym(found, key)))


def pattern_for(text: Column) -> Column:
    """Pattern of all that is replaced in a text. Card numbers are listed one by one, since
    no pattern can tell a right check digit; other long numbers are left alone."""
    runs = F.array_distinct(F.concat(*[F.regexp_extract_all(text, F.lit(c), F.lit(1)) for c in CARDS]))
    cards = F.array_join(F.filter(runs, lambda c: F.call_function("luhn_check", plain(c))), "|")
    return F.when(text.rlike(CARD), let(cards, lambda c: F.when(c != "", F.concat(
        F.lit(ANY + r"|(?<![A-Za-z\d])(?:"), c, F.lit(r")(?![A-Za-z\d])"))).otherwise(F.lit(ANY)))).otherwise(F.lit(ANY))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal numbers, dates and e-mail addresses in the text replaced, and
    ``n_found``, how many were replaced.

    Texts without any stay as they are, null and empty ones included. Equal texts get equal
    results, repeated rows stay, an empty table gives an empty result, and an input column
    named ``n_found`` is replaced. The key is part of the query plan: keep plans and event
    logs as secret as the key, or redact them with ``spark.sql.redaction.string.regex``.
    """
    text = F.col(text_col)
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.col("_pattern"), F.lit(0)))
    docs = docs.withColumn("_pattern", pattern_for(text)).withColumn("_found", F.coalesce(found, F.array().cast("array<string>")))
    docs = docs.withColumn("_new", F.transform("_found", lambda f: pseudonym(f, key)))
    parts = F.zip_with(F.split(text, F.col("_pattern"), -1), F.concat("_new", F.array(F.lit(""))), lambda a, b: F.array(a, b))
    joined = F.array_join(F.flatten(parts), "")
    replaced = F.aggregate(F.zip_with("_found", "_new", lambda a, b: (a != b).cast("long")), F.lit(0).cast("long"), lambda n, x: n + x)
    return docs.withColumns({text_col: F.when(F.size("_found") > 0, joined).otherwise(text),
                             "n_found": replaced}).drop("_found", "_new", "_pattern")
