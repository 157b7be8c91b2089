"""Replace personal data in texts by pseudonyms of the same format.

Digits of card and account numbers, phone numbers, network addresses and identity numbers, and
dates, pass through a keyed Feistel permutation of all values of their format. Equal
values therefore get equal pseudonyms in every document, different ones stay different,
and whoever holds the key can reverse them. Values are linked however they are written: a phone number with or without
its country's +1, an account number with or without blanks, a date in any of its formats. Card and account numbers with valid
check digits have valid ones afterwards, a date becomes another date of its century, a network address
another valid one. Names in e-mail addresses and secret hexadecimal keys, which have no fixed set
of values, are replaced by a keyed digest.

Everything is built-in column work on each row; no data moves between tasks.

Defined results: a null text stays null; a text without personal data is unchanged;
numbers that fit no format (a date of month 13, an address part over 255) and version numbers are left alone. A date
with slashes is read month first, or day first where only that gives a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Format name and pattern, tried in this order at each place of a text.
FORMATS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])[A-Fa-f0-9]{32,64}(?![A-Za-z0-9])",
    "date": r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    "local_date": r"(?<![0-9./])[0-9]{1,2}(?:\.[0-9]{1,2}\.|/[0-9]{1,2}/)(?:19|20)[0-9]{2}(?![0-9/]|\.[0-9])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:[ A-Z]{0,6}[0-9]){7})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "address": r"(?<![0-9.vV])(?<!ersion )[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "foreign_phone": r"\+[0-9](?:[ .()/-]{0,2}[0-9]){7,14}(?![0-9])",
}
ANY_FORMAT = "|".join(f"(?:{pattern})" for pattern in FORMATS.values())
ROUNDS = 10


def _round_value(key: str, tweak: Column, step: Column, value: Column) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(key), tweak, step.cast("string"), value.cast("string"), F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, tweak: Column) -> Column:
    """Keyed Feistel permutation of the pairs ``left < left_size``, ``right < right_size``:
    each round adds a keyed function of one half to the other, modulo that half's size."""
    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"),
                     left_size.cast("bigint").alias("m"), right_size.cast("bigint").alias("n"))

    def step(pair: Column, i: Column) -> Column:
        moved = F.pmod(pair["a"] + _round_value(key, tweak, i, pair["b"]), pair["m"])
        return F.struct(pair["b"].alias("a"), moved.alias("b"), pair["n"].alias("m"), pair["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permute_digits(digits: Column, key: str, tweak: Column) -> Column:
    """Another string of as many digits (2 to 36)."""
    length = F.length(digits)
    half = F.floor(length / 2).cast("int")
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    out = permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, length - half),
                  size(half), size(length - half), key, tweak)
    pad = lambda value, n: F.lpad(value.cast("string"), n, "0")
    return F.concat(pad(out["a"], half), pad(out["b"], length - half))


def _luhn_digit(digits: Column) -> Column:
    """The check digit that completes ``digits``."""
    reverse = F.split(F.reverse(digits), "")
    doubled = F.transform(reverse, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return ((10 - total % 10) % 10).cast("string")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    return F.array_join(F.zip_with(F.split(value, "[0-9]", -1), F.split(digits, ""),
                                   lambda between, d: F.concat(F.coalesce(between, F.lit("")), F.coalesce(d, F.lit("")))), "")


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body, last = F.substring(digits, F.lit(1), F.length(digits) - 1), F.right(digits, F.lit(1))
    new_body = permute_digits(body, key, F.lit("card"))
    # valid numbers map to valid ones; the others keep their distance from the valid digit
    distance = F.pmod(last.cast("int") - _luhn_digit(body).cast("int"), F.lit(10))
    new_last = F.pmod(_luhn_digit(new_body).cast("int") + distance, F.lit(10)).cast("string")
    return _refill(value, F.concat(new_body, new_last))


def _account_check(digits_and_letters: Column) -> Column:
    """The two check digits of an international account number: its country and account without blanks and check digits."""
    country, account = F.substring(digits_and_letters, 1, 2), F.substring(digits_and_letters, 3, 99)
    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), lambda r, c: F.when(
        c.rlike("[A-Z]"), (r * 100 + F.ascii(c) - 55) % 97).when(c != "", (r * 10 + F.ascii(c) - 48) % 97).otherwise(r))
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _account(value: Column, key: str) -> Column:
    plain = F.regexp_replace(value, " ", "")
    body = lambda of: F.concat(F.substring(of, 1, 2), F.substring(of, 5, 99))
    digits = permute_digits(F.regexp_replace(F.substring(plain, 5, 99), "[^0-9]", ""), key, F.lit("account"))
    # invalid numbers keep their check digits, unless those would now be valid
    given, valid = F.substring(plain, 3, 2), _account_check(body(plain))
    moved = _account_check(body(_refill(plain, F.concat(given, digits))))
    check = F.when(given == valid, moved).when(given == moved, valid).otherwise(given)
    return _refill(value, F.concat(check, digits))


def _phone(value: Column, key: str) -> Column:
    """Numbers of the form 3-3-4 keep what comes before the last ten digits, others the first two digits of the country."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    american = value.rlike(f"^(?:{FORMATS['phone']})$") | (digits.startswith("1") & (F.length(digits) == 11))
    kept = F.when(american, F.length(digits) - 10).otherwise(2)
    size = F.length(digits) - kept
    moved = permute_digits(F.right(digits, size), key, F.concat(F.when(american, "phone").otherwise(F.left(digits, F.lit(2))), size))
    return _refill(value, F.concat(F.left(digits, kept), moved))


def _date(value: Column, key: str) -> Column:
    """A century has 36,524 (92 x 397) or, with a leap year more, 36,525 (75 x 487) days."""
    read = lambda pattern: F.try_to_date(value, pattern)
    dashes, dots = value.contains("-"), value.contains(".")
    day = (F.when(dashes, read("yyyy-MM-dd")).when(dots, read("d.M.yyyy"))
           .otherwise(F.coalesce(read("M/d/yyyy"), read("d/M/yyyy"))))
    new_century = F.year(day) >= 2000
    start = F.when(new_century, F.to_date(F.lit("2000-01-01"))).otherwise(F.to_date(F.lit("1900-01-01")))
    low = F.when(new_century, 487).otherwise(397)
    high = F.when(new_century, 75).otherwise(92)
    number = F.date_diff(day, start)
    out = permute(F.floor(number / low), number % low, high, low, key, F.concat(F.lit("date"), F.year(start)))
    moved = F.date_format(F.date_add(start, (out["a"] * low + out["b"]).cast("int")), "yyyy-MM-dd")
    part = lambda at, n: F.when(F.length(value) == 10, F.substring(moved, at, n)).otherwise(F.substring(moved, at, n).cast("int").cast("string"))
    y, m, d = F.substring(moved, 1, 4), part(6, 2), part(9, 2)
    written = (F.when(dashes, moved).when(dots, F.concat_ws(".", d, m, y))
               .when(read("M/d/yyyy").isNotNull(), F.concat_ws("/", m, d, y)).otherwise(F.concat_ws("/", d, m, y)))
    return F.when(day.isNotNull(), written).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    out = permute(F.get(parts, F.lit(0)) * 256 + F.get(parts, F.lit(1)), F.get(parts, F.lit(2)) * 256 + F.get(parts, F.lit(3)),
                  F.lit(65536), F.lit(65536), key, F.lit("address"))
    byte = lambda half, div: (F.floor(half / div) % 256).cast("string")
    moved = F.concat_ws(".", byte(out["a"], 256), byte(out["a"], 1), byte(out["b"], 256), byte(out["b"], 1))
    return F.when(F.forall(parts, lambda p: p <= 255), moved).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``ANY_FORMAT``."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lower(value), F.lit(key)), 256)
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_format = lambda name: value.rlike(f"^(?:{FORMATS[name]})$")
    secret = F.substring(F.concat(digest, F.sha2(digest, 256)), F.lit(1), F.length(value))
    return (F.when(value.contains("@"), F.concat(F.lit("user-"), F.substring(digest, 1, 16), F.lit("@mail.invalid")))
            .when(is_format("secret"), secret)
            .when(is_format("date") | is_format("local_date"), _date(value, key))
            .when(is_format("account"), _account(value, key))
            .when(is_format("address"), _address(value, key))
            .when(is_format("card"), _card(value, key))
            .when(is_format("phone") | is_format("foreign_phone"), _phone(value, key))
            .otherwise(_refill(value, permute_digits(digits, key, F.concat(F.lit("digits"), F.length(digits))))))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` as a struct column ``row`` with pseudonyms in its text, and ``n_values``, the number
    of values replaced. ``key`` decides the pseudonyms: keep it secret, and the same for
    all tables that must stay linked."""
    whole = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[text_col]
    found = whole.select("row", F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY_FORMAT), F.lit(0)))
                         .alias("found"))
    replaced = F.transform("found", lambda value: pseudonym(value, key))
    joined = F.array_join(F.zip_with(F.split(text, ANY_FORMAT, -1), replaced,
                                     lambda between, new: F.concat(between, F.coalesce(new, F.lit("")))), "")
    some = F.coalesce(F.size("found"), F.lit(0)) > 0
    return found.select(F.col("row").withField(f"`{text_col}`", F.when(some, joined).otherwise(text)).alias("row"),
                        F.when(some, F.size("found")).otherwise(0).alias("n_values"))
