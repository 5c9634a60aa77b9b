"""Keyed pseudonyms for personal data that keep each value's format, with DataFrame functions only.

A Feistel network permutes the values of one format among themselves: equal
values get equal pseudonyms in every document, different values stay
different, and nobody without the key can go back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bayledger.llm.common import read_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"[\p{L}\p{N}._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ACCESS_KEY = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
ADDRESS = rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
DATE = r"(?<!\d)(?:(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])|(?:(?:0[1-9]|[12]\d|3[01])/(?:0[1-9]|1[0-2])|(?:0[1-9]|1[0-2])/(?:1[3-9]|2\d|3[01]))/(?:19|20)\d\d)(?!\d)"
PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ACCOUNT = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
#: Phone numbers without a country code. Those of the second kind could also begin an account number, which goes first.
NATIONAL = r"(?<!\d)(?:\d{3}-\d{3}-\d{4}|0\d{2,4}[ /-]\d{6,8}(?! \d{5}(?!\d)))(?!-?\d)"
GROUPED = r"(?<!\d)(?:\d{3}[ .-]\d{3}[ .-]\d{4}|0\d{2,4}[ /-]\d{6,8}|0\d{2,4}[ -]\d{3,4}[ -]\d{3,4}|0\d(?:[ .-]\d\d){4})(?!\d)"
ANY = "|".join((EMAIL, ACCESS_KEY, ADDRESS, DATE, PHONE, SOCIAL, NATIONAL, ACCOUNT, GROUPED))
#: Found in every text where ANY is, and quicker to look for.
HINT = r"@|\d\d|\d(?:[ .-]\d){3}|[0-9a-fA-F]{32}"

ROUNDS = 6
FIRST_DAY = "1900-01-01"
#: Days from 1900 to 2099 are 319 * 229.
DAY_FACTORS = (319, 229)
#: Each repeat ends the search for a day over 12 with a chance of 3 in 5.
MOST_REPEATS = 100


def _rounds(state: Column, change_left: object, change_right: object) -> Column:
    """Feistel rounds over a struct (left, right): each round changes one side by a hash of the other."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, lambda s, i: F.when(
        i % 2 == 1, F.struct(change_left(s.left, s.right, i).alias("left"), s.right.alias("right")))
        .otherwise(F.struct(s.left.alias("left"), change_right(s.right, s.left, i).alias("right"))))


def permute_text(value: Column, key: str, letters: int = 26) -> Column:
    """Permutes digits among digits and a-z and A-Z among the first `letters`; other characters stay."""
    def change(side: Column, other: Column, i: Column) -> Column:
        stream = F.sha2(F.concat_ws("\x00", F.lit(key), i.cast("string"), other), 512)

        def moved(c: Column, at: Column) -> Column:
            step = F.conv(F.substring(stream, at % 63 + 1, F.lit(2)), 16, 10).cast("int")
            code = F.ascii(c)
            return (F.when(c.between("0", "9"), F.char(48 + (code - 48 + step) % 10))
                    .when(c.between("a", "z"), F.char(97 + (code - 97 + step) % letters))
                    .when(c.between("A", "Z"), F.char(65 + (code - 65 + step) % letters)).otherwise(c))

        return F.array_join(F.transform(F.split(side, ""), moved), "")

    half = (F.length(value) / 2).cast("int")
    done = _rounds(F.struct(F.substring(value, F.lit(1), half).alias("left"),
                            F.substring(value, half + 1, F.length(value)).alias("right")), change, change)
    return F.concat(done.left, done.right)


def permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permutes the number pairs below `sizes`; returns a struct (left, right)."""
    def change(size: int):
        return lambda side, other, i: F.pmod(side + F.pmod(F.conv(F.substring(F.sha2(F.concat_ws(
            "\x00", F.lit(key), i.cast("string"), other.cast("string")), 256), 1, 12), 16, 10).cast("long"), F.lit(size)),
            F.lit(size))
    return _rounds(F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")), change(sizes[0]), change(sizes[1]))


def luhn_sum(digits: Column) -> Column:
    """The Luhn checksum, modulo 10, of a digit string."""
    def part(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * 2
        return F.when(i % 2 == 0, c.cast("int")).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), lambda a, x: a + x) % 10


def permute_account(value: Column, key: str) -> Column:
    """Permutes an account number; one with a valid check digit stays valid, any other stays invalid."""
    head = permute_text(F.left(value, F.length(value) - 1), key)
    digits = F.regexp_replace(F.concat(head, F.lit("0")), "[ -]", "")
    return F.concat(head, F.pmod(luhn_sum(F.regexp_replace(value, "[ -]", "")) - luhn_sum(digits), F.lit(10)).cast("string"))


def permute_address(value: Column, key: str) -> Column:
    """Permutes the IPv4 addresses."""
    part = [F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in range(1, 5)]
    moved = F.transform(F.array(permute_pair(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key)),
                        lambda x: F.concat_ws(".", *[F.pmod(F.floor(n / 256) if high else n, F.lit(256)).cast("string")
                                                     for n in (x.left, x.right) for high in (True, False)]))
    return F.get(moved, F.lit(0))


def permute_date(value: Column, key: str) -> Column:
    """Permutes the days from 1900 to 2099 in the way the date is written; what is no date (30 February) stays.

    Only a day over 12 tells month/day/year from day/month/year. Such dates are
    therefore permuted again until the day is over 12, which keeps them apart
    from all others and is one to one as well.
    """
    iso = F.substring(value, 5, 1) == "-"
    month_first = ~iso & (F.substring(value, 4, 2) > "12")
    day = F.coalesce(*[F.try_to_timestamp(value, F.lit(way)) for way in ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")])
    date = lambda number: F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int"))

    def moved(number: Column, i: Column) -> Column:
        pair = permute_pair(F.floor(number / DAY_FACTORS[1]), number % DAY_FACTORS[1], DAY_FACTORS, key)
        following = F.get(F.transform(F.array(pair), lambda x: x.left * DAY_FACTORS[1] + x.right), F.lit(0))
        return F.when((i > 1) & (F.dayofmonth(date(number)) > 12), number).otherwise(following)

    repeats = F.sequence(F.lit(1), F.when(month_first, MOST_REPEATS).otherwise(1))
    written = date(F.aggregate(repeats, F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long"), moved))
    return F.coalesce(F.when(iso, F.date_format(written, "yyyy-MM-dd")).when(month_first, F.date_format(written, "MM/dd/yyyy"))
                      .otherwise(F.date_format(written, "dd/MM/yyyy")), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ANY has found; an e-mail keeps its domain, a phone number its country code or else a first digit outside parentheses."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    country = F.regexp_extract(value, r"^(?:\+\d{1,3}|\d)", 0)
    return (F.when(F.contains(value, F.lit("@")), F.concat(permute_text(F.substring_index(value, "@", 1), key), F.lit("@"),
                                                           F.substring_index(value, "@", -1)))
            .when(whole("[0-9a-fA-F]{32,64}"), permute_text(value, key, 6))
            .when(whole(ADDRESS), permute_address(value, key))
            .when(whole(DATE), permute_date(value, key))
            .when(whole("|".join((PHONE, NATIONAL, GROUPED))), F.concat(country, permute_text(F.substring(value, F.length(country) + 1, F.length(value)), key)))
            .when(whole(SOCIAL), permute_text(value, key))
            .otherwise(permute_account(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replaces personal data in `text` and adds `n_replaced`.

    Covers e-mail and IPv4 addresses, phone, social security, card and account
    numbers (13 to 19 digits), dates and hexadecimal access keys. All other
    characters and columns stay as they are; a null text stays null with 0
    replacements. An input column called n_replaced is overwritten.
    """
    values = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    between = F.split("text", ANY, -1)
    changed = F.array_join(F.flatten(F.zip_with(between, F.transform(values, lambda v: pseudonym(v, key)),
                                                lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    candidate = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    return docs.withColumns({"n_replaced": F.when(candidate, F.size(values)).otherwise(0).cast("long"),
                             "text": F.when(candidate, changed).otherwise(F.col("text"))})


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with its personal data replaced, and the number of replacements.

    The secret key is the session's setting `spark.bayledger.pseudonyms.key`.
    Without it, a random key is drawn and forgotten: equal values are linked
    within the run, but not with other runs.
    """
    key = spark.conf.get("spark.bayledger.pseudonyms.key", None) or secrets.token_hex(16)
    return pseudonymise(read_table(spark, folder, "documents"), key).select("doc_id", "text", "n_replaced")
