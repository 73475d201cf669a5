"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates are
checked and then permuted among the valid values of their format by a keyed Feistel
network, so equal values stay equal in every document and none can be read back
without the key. Mail addresses and credentials have no such numbering; they get
keyed digests of their own shape. Everything is built from Spark's own functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.expressions import bind
from carelens.llm.tables import read_table, with_text

KEY_SETTING = "spark.carelens.pseudonymKey"
ROUNDS = 10

MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
CREDENTIAL = r"(?i:\b(?:token|secret|password|api[_-]?key))\s*[=:]\s*[\"']?[A-Za-z0-9+/_-]{16,}"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = (r"(?<!\d)(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}"
         r"|\(\d{3}\) ?\d{3}[ -]\d{4}|\d{3}[-.]\d{3}[-.]\d{4})(?![\d-])")
# Undivided or in the usual groups, so that a year or code after a card number is no part of it.
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
ANY = "|".join([MAIL, CREDENTIAL, ADDRESS, DATE, SOCIAL, CARD, PHONE])

FIRST_DAY = "1900-01-01"
DAYS = (17, 4297)  # 73,049 days from 1900 to 2099
LATE_DAYS = (8, 5531)  # all but one of the 44,249 days after the 12th of a month
SOCIAL_NUMBERS = (898 * 99, 9999)  # areas 001-899 but 666, groups 01-99, serials 0001-9999


def _digest(key: str, kind: str, *values: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *[v.cast("string") for v in values], F.lit(key)), 256)


def permuted(value: Column, rows: Column | int, columns: Column | int, key: str, kind: str) -> Column:
    """A keyed permutation of 0 .. rows * columns - 1 (longs): the row moves by a digest
    of the column, then the column by one of the row, and so on."""
    rows, columns = (F.lit(n).cast("long") if isinstance(n, int) else n for n in (rows, columns))

    def turn(at: Column, number: Column) -> Column:
        by = lambda half: F.conv(F.substring(_digest(key, kind, number, half), 1, 12), 16, 10).cast("long")
        return F.when(number % 2 == 0, F.struct(((at["row"] + by(at["column"])) % rows).alias("row"), at["column"].alias("column"))) \
            .otherwise(F.struct(at["row"].alias("row"), ((at["column"] + by(at["row"])) % columns).alias("column")))

    start = F.struct(F.floor(value / columns).cast("long").alias("row"), (value % columns).alias("column"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda at: at["row"] * columns + at["column"])


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Up to 18 digits permuted among all numbers of as many digits."""
    half = lambda n: F.pow(F.lit(10), n).cast("long")
    n = F.length(digits)
    return F.lpad(permuted(digits.cast("long"), half(F.floor(n / 2)), half(n - F.floor(n / 2)), key, kind).cast("string"), n, F.lit("0"))


def _laid_out(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in turn by ``digits``."""
    def put(done: Column, char: Column) -> Column:
        return F.when(char.rlike("[0-9]"), F.struct(F.concat(done["text"], F.substr(digits, done["next"], F.lit(1))).alias("text"),
                                                    (done["next"] + 1).alias("next"))) \
            .otherwise(F.struct(F.concat(done["text"], char).alias("text"), done["next"].alias("next")))

    return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put, lambda done: done["text"])


def _passes(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(found: Column, key: str) -> Column:
    """Card numbers keep their length and a right check digit."""
    def renumbered(payload: Column) -> Column:
        check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: _passes(F.concat(payload, c.cast("string"))))[0]
        return bind(F.concat(payload, check.cast("string")), lambda digits: _laid_out(found, digits))

    digits = F.regexp_replace(found, "[^0-9]", "")
    payload = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return F.when(_passes(digits), bind(payload, renumbered)).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """Phone numbers keep their country code."""
    country = F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substr(found, F.length(country) + 1)
    return bind(_permuted_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "phone"),
                lambda digits: F.concat(country, _laid_out(rest, digits)))


def _social(found: Column, key: str) -> Column:
    area, group, serial = (F.substring(found, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
    place = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1

    def written(at: Column) -> Column:
        area = F.floor(at / (99 * 9999)) + 1
        return F.format_string("%03d-%02d-%04d", area + (area >= 666).cast("long"), F.floor(at / 9999) % 99 + 1, at % 9999 + 1)

    return F.when(valid, bind(permuted(place, *SOCIAL_NUMBERS, key, "social"), written)).otherwise(found)


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    written = lambda n: F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)])
    return F.when(F.array_max(parts) < 256, bind(permuted(number, 1 << 16, 1 << 16, key, "address"), written)).otherwise(found)


def _late_day(found: Column, key: str) -> Column:
    """Dates as dd/MM/yyyy whose day is over 12, permuted among themselves.

    They are numbered from 13/01/1900 on; each month lacks its first 12 days. Their count is
    a prime number, so the last of them stays as it is.
    """
    first = F.lit(FIRST_DAY).cast("date")
    before = lambda month: F.datediff(F.add_months(first, month), first) - 12 * month
    date = F.try_to_timestamp(found, F.lit("dd/MM/yyyy")).cast("date")
    months = (F.year(date) - 1900) * 12 + F.month(date) - 1
    number = (before(months) + F.dayofmonth(date) - 13).cast("long")

    def written(at: Column) -> Column:
        guess = F.floor(at * 2400 / (LATE_DAYS[0] * LATE_DAYS[1] + 1)).cast("int")
        month = F.filter(F.sequence(guess - 1, guess + 1), lambda m: (before(m) <= at) & (at < before(m + 1)))[0]
        return bind(month, lambda m: F.date_format(F.date_add(F.add_months(first, m), (at - before(m)).cast("int") + 12), "dd/MM/yyyy"))

    return F.when(number.between(0, LATE_DAYS[0] * LATE_DAYS[1] - 1), bind(permuted(number, *LATE_DAYS, key, "late day"), written)).otherwise(found)


def _date(found: Column, key: str) -> Column:
    """Each written form is permuted among its own texts, so no two dates of a form meet.
    With slashes the month comes first, unless the first number can only be a day."""
    out = F.when(found.rlike(r"^(?:1[3-9]|[23]\d)/"), _late_day(found, key)).otherwise(found)
    for shape in ("dd.MM.yyyy", "MM/dd/yyyy", "yyyy-MM-dd"):
        day = F.datediff(F.try_to_timestamp(found, F.lit(shape)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(day, *DAYS, key, "date").cast("int"))
        out = F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(moved, shape)).otherwise(out)
    return out


def _credential(found: Column, key: str) -> Column:
    secret = F.regexp_extract(found, "[A-Za-z0-9+/_-]{16,}$", 0)
    digest = F.repeat(_digest(key, "credential", secret), F.ceil(F.length(secret) / 64).cast("int"))
    return F.concat(F.substr(found, F.lit(1), F.length(found) - F.length(secret)), F.substr(digest, F.lit(1), F.length(secret)))


def _pseudonym(found: Column, key: str) -> Column:
    is_ = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(found.contains("@"), F.concat(F.lit("user"), F.substring(_digest(key, "mail", F.lower(found)), 1, 16), F.lit("@mail.invalid")))
            .when(is_(CREDENTIAL), _credential(found, key))
            .when(is_(ADDRESS), _address(found, key))
            .when(is_(DATE), _date(found, key))
            .when(is_(SOCIAL), _social(found, key))
            .when(is_(CARD), _card(found, key))
            .otherwise(_phone(found, key)))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with personal data replaced; all else, and null, stays as it is.

    Numbers that fail their format's check (card check digit, ranges, calendar) are
    not personal data and stay.
    """
    parts = F.split(text, ANY)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    joined = F.array_join(F.zip_with(parts, found, lambda part, hit: F.concat(part, F.coalesce(_pseudonym(hit, key), F.lit("")))), "")
    return F.when(text.rlike("[0-9@=:]"), joined).otherwise(text)


def pseudonymised_documents(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; other columns but ``n_chars`` are unchanged.

    The key comes from the argument or the setting spark.carelens.pseudonymKey. Without
    either a new one is drawn, and pseudonyms agree within this table alone.
    """
    key = key or docs.sparkSession.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return with_text(docs, pseudonymised(F.col("text"), key))


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data."""
    return pseudonymised_documents(read_table(spark, data_dir, "documents"))
