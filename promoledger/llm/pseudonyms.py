"""Format-preserving pseudonyms for personal data in texts.

Each value found is permuted by a keyed Feistel network within the set of
values of its format: a valid card number becomes another valid card number,
a date another date. The same value gets the same pseudonym in every
document, so records stay linked, and different values never merge.

Found are e-mail addresses, card numbers with a right check digit, phone
numbers, IPv4 addresses, US social security numbers and calendar dates.
Numbers that fail their format's check stay as they are. Everything is
built-in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?<=\.[A-Za-z]{2,24})"
CARD = r"(?<![\w.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
PHONE = r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\w)|(?<!\w)\+\d{1,3}[ .-]\d{2,4}[ .-]?\d{3,4}[ .-]?\d{2,4}(?!\w)"
ADDRESS = rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)"
SECURITY = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
DATE = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/-]|\.\d)"
ANY = "|".join(f"(?:{p})" for p in (EMAIL, ADDRESS, SECURITY, DATE, PHONE, CARD.replace(r"\1", r"\k<gap>").replace("([ -])", "(?<gap>[ -])")))

#: Dates move within blocks of so many days, about a century, from 1900 on.
DATE_BLOCK = (75, 487)
#: Three in five days are above 12, so the chance of needing more steps than this is below 10^-70.
DATE_STEPS = 200


def _noise(key: Column, kind: str, turn: Column, value: Column) -> Column:
    """Hexadecimal digits that only the key's holder can predict."""
    return F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), value.cast("string")), 256)


def permute(high: Column, low: Column, highs: Column, lows: Column, key: Column, kind: str) -> Column:
    """Another number below ``highs`` * ``lows`` for the number ``high`` * ``lows`` + ``low``.

    A Feistel network over the two parts: each round adds a keyed function of
    one part to the other and swaps them. After an even number of rounds both
    are back in their places.
    """
    start = F.struct(*[c.cast("long").alias(n) for c, n in ((high, "a"), (low, "b"), (highs, "m"), (lows, "n"))])

    def turn(s: Column, i: Column) -> Column:
        noise = F.conv(F.substring(_noise(key, kind, i, s["b"]), 1, 14), 16, 10).cast("long")
        return F.struct(s["b"].alias("a"), F.pmod(s["a"] + noise, s["m"]).alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * s["n"] + s["b"])


def _number(digits: Column) -> Column:
    return F.coalesce(digits.try_cast("long"), F.lit(0))


def permute_digits(digits: Column, key: Column, kind: str) -> Column:
    """Another string of as many digits, 18 at most."""
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    power = lambda n: F.concat(F.lit("1"), F.repeat(F.lit("0"), n)).cast("long")
    high, low = F.substr(digits, F.lit(1), left), F.substr(digits, left + 1, size)
    return F.lpad(permute(_number(high), _number(low), power(left), power(size - left), key, kind).cast("string"), size, "0")


def permute_letters(word: Column, key: Column, kind: str) -> Column:
    """Another word with letters and digits in the same places; other characters stay.

    The same network, over the word's halves: letters move within the alphabet,
    digits within 0 to 9.
    """
    middle = F.floor(F.length(word) / 2).cast("int")
    start = F.struct(F.substr(word, F.lit(1), middle).alias("a"), F.substr(word, middle + 1, F.length(word)).alias("b"))

    def moved(letter: Column, by: Column) -> Column:
        within = lambda first, count: F.chr(F.pmod(F.ascii(letter) - ord(first) + by, F.lit(count)) + ord(first))
        return (
            F.when(letter.between("a", "z"), within("a", 26)).when(letter.between("A", "Z"), within("A", 26)).when(letter.between("0", "9"), within("0", 10)).otherwise(letter)
        )

    def turn(s: Column, i: Column) -> Column:
        noise = _noise(key, kind, i, s["b"])
        by = lambda at: F.conv(F.substr(noise, F.pmod(at * 2, F.lit(62)) + 1, F.lit(2)), 16, 10).cast("int")
        letters = F.transform(F.split(s["a"], ""), lambda c, at: moved(c, by(at)))
        return F.struct(s["b"].alias("a"), F.when(s["a"] == "", "").otherwise(F.array_join(letters, "")).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def fill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced by ``digits`` in turn."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(
            F.concat(s["text"], F.when(digit, F.substr(digits, s["next"], F.lit(1))).otherwise(c)).alias("text"), (s["next"] + F.when(digit, 1).otherwise(0)).alias("next")
        )

    return F.aggregate(F.split(pattern, ""), start, put, lambda s: s["text"])


def check_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10: from the right, every second digit counts double, less 9 if above 9."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add, lambda total: total % 10)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: Column) -> Column:
    """First digit kept, check digit set anew; null where the check digit is wrong."""
    digits = _digits(value)
    body = F.concat(F.substring(digits, 1, 1), permute_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    check = F.pmod(-check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(check_sum(digits) == 0, fill(value, F.concat(body, check)))


def _phone(value: Column, key: Column) -> Column:
    """The country code is kept."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?!\d)", 0)
    rest = F.substr(value, F.length(code) + 1, F.length(value))
    return F.concat(code, fill(rest, permute_digits(_digits(rest), key, "phone")))


def _address(value: Column, key: Column) -> Column:
    part = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("long")
    new = permute(part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65536), F.lit(65536), key, "address")
    return F.array_join(F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.pmod(F.floor(new / F.pow(F.lit(2.0), s)), F.lit(256)).cast("string")), ".")


def _security(value: Column, key: Column) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("long") for i in (1, 2, 3))
    area = area - F.when(area > 666, 2).otherwise(1)
    new = permute(area * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999), key, "security")
    area = F.floor(new / (99 * 9999)).cast("long")
    group = F.pmod(F.floor(new / 9999), F.lit(99)) + 1
    return F.format_string("%03d-%02d-%04d", area + F.when(area >= 665, 2).otherwise(1), group.cast("long"), F.pmod(new, F.lit(9999)) + 1)


def _date(value: Column, key: Column) -> Column:
    """Another day of the same century block, written alike; null for days that the calendar lacks.

    With slashes the day comes first, unless only the other order gives a
    date. In that order, the new day must be above 12 too, or it could be read both ways; so
    the permutation is repeated until it is. Such steps lead every day to another one.
    """
    blocks, days = DATE_BLOCK
    start = F.lit("1900-01-01").cast("date")
    out = F.lit(None).cast("string")
    for shape, form in ((r"^\d+/\d+/\d{4}$", "MM/dd/yyyy"), (r"^\d+/\d+/\d{4}$", "dd/MM/yyyy"), (r"^\d+\.", "dd.MM.yyyy"), (r"^\d{4}/", "yyyy/MM/dd"), (r"^\d{4}-", "yyyy-MM-dd")):
        day = F.when(value.rlike(shape), F.try_to_timestamp(value, F.lit(form))).cast("date")
        since = F.datediff(day, start)
        inside = F.pmod(since, F.lit(blocks * days))
        block = since - inside
        moved = lambda i: permute(F.floor(i / days), F.pmod(i, F.lit(days)), F.lit(blocks), F.lit(days), key, "date")
        new = moved(inside)
        if form.startswith("MM"):
            clear = lambda i: F.day(F.date_add(start, (block + i).cast("int"))) > 12
            new = F.aggregate(F.sequence(F.lit(1), F.lit(DATE_STEPS)), new, lambda i, _: F.when(clear(i), i).otherwise(moved(i)))
        out = F.coalesce(F.date_format(F.date_add(start, (block + new).cast("int")), form), out)
    return out


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of a value that one of the patterns found; the value itself if its check fails."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    email = F.concat(permute_letters(F.split_part(value, F.lit("@"), F.lit(1)), key, "email"), F.lit("@"), F.split_part(value, F.lit("@"), F.lit(2)))
    found = (
        F.when(value.contains("@"), email)
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(SECURITY), _security(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(PHONE), _phone(value, key))
        .otherwise(_card(value, key))
    )
    return F.coalesce(found, value)


def with_pseudonyms(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and all else as it was.

    ``key`` is secret: whoever has it can undo the permutation. ``count_col``
    names a column to add with the number of values replaced; a column of that
    name is overwritten. Null texts stay null, texts without personal data stay as they
    are, and repeated rows get the same result.
    """
    text, secret = F.col(f"`{text_col}`"), F.lit(key)
    gaps, values = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    # Most texts have neither a digit nor an @, which is quickly seen.
    parts = F.when(text.rlike("[0-9@]") & text.rlike(ANY), F.struct(gaps.alias("gaps"), F.transform(values, lambda v: F.struct(v.alias("old"), pseudonym(v, secret).alias("new"))).alias("values")))
    rest = [c for c in docs.columns if c != count_col]
    # Apart from each other, the caller's columns and the new one can't clash.
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("doc"), parts.alias("found"))
    joined = F.array_join(F.transform("found.gaps", lambda gap, i: F.concat(gap, F.coalesce(F.get("found.values", i)["new"], F.lit("")))), "")
    out = [F.coalesce(joined, F.col(f"doc.`{c}`")).alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in rest]
    if count_col:
        out.append(F.coalesce(F.size(F.filter("found.values", lambda v: v["old"] != v["new"])), F.lit(0)).alias(count_col))
    return found.select(*out)
