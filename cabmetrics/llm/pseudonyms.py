"""Replace personal numbers, dates and addresses by format-preserving pseudonyms.

A Feistel network keyed with a secret permutes the values of each format among
themselves: a card number becomes another valid card number, a date another
date.  Equal values get equal pseudonyms in every document, different values
different ones, and whoever holds the key could reverse them.  Everything is a
column expression; no rows are shuffled.

Formats: e-mail addresses (the part before ``@``), payment cards (13 to 19
digits with a right check digit), US social security numbers, international
and North American phone numbers, IPv4 addresses, and calendar dates from 1900 to
2099 written ``YYYY-MM-DD``, ``YYYY/MM/DD``, ``DD.MM.YYYY`` or ``MM/DD/YYYY``.
Candidates that fail validation stay as they are.  A number that follows a card or phone,
such as an expiry date or a security code, is not taken for a part of it if the value is
valid without.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.tables import spare_name

#: At most 64 characters before the ``@``.  The groups never give back what they matched, so a domain of any length needs no stack.
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"
SSN = r"\d{3}-\d\d-\d{4}"
#: A card as it is usually written: unbroken, or in groups of four or of 4, 6 and 4 or 5 digits.
CARD_FORM = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
#: Five to eight groups of four digits, which hold a card at any of them.
CARD_RUN = r"\d{4}(?:[ -]\d{4}){4,7}"
#: The calling code at the start of an international number.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
LOCAL_PHONE = r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
#: A value of its own, which a number before it must not take in.
NEXT = rf"(?:{SSN}|{IPV4}|(?:19|20)\d\d[-/][01]\d[-/][0-3]\d|{LOCAL_PHONE}|{CARD_FORM})(?![\w]|[.-]\d)"
CARD = rf"(?:{CARD_RUN}|{CARD_FORM})(?:[ -]\d{{3}})?|\d(?:(?:[ -](?!{NEXT}))?\d){{12,18}}"
PHONE = (r"\+\d{1,3}[ .-]?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"
         rf"|\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:(?:[ .-](?!{NEXT}))?\d{{2,4}}){{1,4}}|{LOCAL_PHONE}")
#: What may hold a value: no letter, digit or joined number on either side.
CANDIDATE = (rf"(?<![A-Za-z0-9._%+-]){EMAIL}"
             rf"|(?<![\w.+-])(?:{IPV4}|{DATE}|{SSN}|{LOCAL_PHONE}|{CARD}|{PHONE})(?![\w]|[.-]\d)|(?<![\w.])(?:{PHONE})(?![\w]|[.-]\d)")
FIRST_DAY = "1900-01-01"
#: Days from 1900 to 2099 as a product, so that two residues name a day.
DAY_RADIX = (17, 4297)
ROUNDS = 8


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def _noise(key: str, kind: str, round_: Column, half: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the format, the round and one half."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), round_.cast("string"), half), 256)


def _number(noise: Column) -> Column:
    return F.conv(F.substring(noise, 1, 13), 16, 10).cast("long")


def _shifted(text: Column, noise: Column) -> Column:
    """Shift each letter and digit within its alphabet by two digits of ``noise``."""
    def shift(char: Column, i: Column) -> Column:
        by = F.conv(F.substr(noise, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        turn = lambda base, size: F.char(F.lit(base) + (F.ascii(char) - base + by) % size)
        return (F.when(char.between("0", "9"), turn(48, 10)).when(char.between("a", "z"), turn(97, 26))
                .when(char.between("A", "Z"), turn(65, 26)).otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), shift), "")


def permute_text(text: Column, key: str, kind: str) -> Column:
    """Permute strings of the same length and letter classes among themselves.

    The halves take turns: each is shifted by noise made from the other.
    """
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("l"), F.substr(text, half + 1, F.length(text)).alias("r"))

    def turn(s: Column, i: Column) -> Column:
        left = F.when(i % 2 == 0, _shifted(s["l"], _noise(key, kind, i, s["r"]))).otherwise(s["l"])
        right = F.when(i % 2 == 1, _shifted(s["r"], _noise(key, kind, i, s["l"]))).otherwise(s["r"])
        return F.struct(left.alias("l"), right.alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["l"], s["r"]))


def permute_number(value: Column, radix: tuple[int, int], key: str, kind: str) -> Column:
    """Permute the numbers from 0 to ``radix[0] * radix[1] - 1``."""
    a, b = radix
    start = F.struct(F.floor(value / b).cast("long").alias("l"), (value % b).cast("long").alias("r"))

    def turn(s: Column, i: Column) -> Column:
        add = lambda own, other, size: (s[own] + _number(_noise(key, kind, i, s[other].cast("string")))) % size
        return F.struct(F.when(i % 2 == 0, add("l", "r", a)).otherwise(s["l"]).alias("l"),
                        F.when(i % 2 == 1, add("r", "l", b)).otherwise(s["r"]).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["l"] * b + s["r"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Check sum; from the right, digits at even places are doubled if ``doubled`` is 0, else those at odd places."""
    def add(total: Column, pair: Column) -> Column:
        twice = pair["d"] * F.when(pair["i"] % 2 == doubled, 2).otherwise(1)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    places = F.transform(F.split(F.reverse(digits), ""),
                         lambda c, i: F.struct(c.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(places, F.lit(0), add)


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order by ``digits``."""
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substr(digits, F.length(_digits(F.substr(form, F.lit(1), i + 1))), F.lit(1))
    ).otherwise(c)), "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - _luhn_sum(body, 0) % 10) % 10
    return _refilled(value, F.concat(body, check.cast("string")))


def _ipv4(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    number = sum((part[i].cast("long") * 256 ** (3 - i) for i in range(4)), F.lit(0).cast("long"))
    new = permute_number(number, (1 << 16, 1 << 16), key, "ipv4")
    return F.concat_ws(".", *[F.shiftright(new, 8 * (3 - i)).bitwiseAND(255).cast("string") for i in range(4)])


def _ssn(value: Column, key: str) -> Column:
    """Area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999, permuted as one number."""
    area, group, serial = (F.substring(value, *at).cast("long") for at in ((1, 3), (5, 2), (8, 4)))
    rank = F.when(area > 666, area - 2).otherwise(area - 1)
    new = permute_number((rank * 99 + group - 1) * 9999 + serial - 1, (898 * 99, 9999), key, "ssn")
    place = F.floor(new / (99 * 9999))
    return F.format_string("%03d-%02d-%04d", F.when(place >= 665, place + 2).otherwise(place + 1),
                           F.floor(new / 9999) % 99 + 1, new % 9999 + 1)


#: Written forms of a date and Spark's patterns for them.
DATE_FORMS = {r"\d{4}-\d\d-\d\d": "yyyy-MM-dd", r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
              r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy", r"\d\d/\d\d/\d{4}": "MM/dd/yyyy"}


def _as_date(value: Column) -> Column:
    out = F.lit(None).cast("date")
    for form, pattern in DATE_FORMS.items():
        out = F.when(value.rlike(_whole(form)), F.try_to_date(value, pattern)).otherwise(out)
    return out


def _date(value: Column, key: str) -> Column:
    day = F.datediff(_as_date(value), F.lit(FIRST_DAY).cast("date"))
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(day, DAY_RADIX, key, "date").cast("int"))
    out = value
    for form, pattern in DATE_FORMS.items():
        out = F.when(value.rlike(_whole(form)), F.date_format(new, pattern)).otherwise(out)
    return out


def _card_run(value: Column, key: str) -> Column:
    """Replace the first cards among groups of four digits; a group that belongs to none stays."""
    valid = lambda groups: _luhn_sum(_digits(F.array_join(groups, "")), 1) % 10 == 0

    def add(s: Column, group: Column) -> Column:
        held = F.concat(s["held"], F.array(group))
        card = (F.size(held) == 4) & valid(held)
        full = F.size(held) == 4
        return F.struct(F.concat(s["done"], F.when(card, _card(F.array_join(held, ""), key)).when(full, held[0]).otherwise("")).alias("done"),
                        F.when(card, F.slice(held, 1, 0)).when(full, F.slice(held, 2, 3)).otherwise(held).alias("held"))

    start = F.struct(F.lit("").alias("done"), F.array().cast("array<string>").alias("held"))
    return F.aggregate(F.regexp_extract_all(value, F.lit(r"[ -]?\d{4}"), 0), start, add, lambda s: F.concat(s["done"], F.array_join(s["held"], "")))


def _email(value: Column, key: str) -> Column:
    """Permute the part before ``@`` without regard to case, and write its capitals where they were."""
    name = F.substring_index(value, "@", 1)
    new = permute_text(F.lower(name), key, "email")
    capital = lambda char, i: F.when(F.substr(name, i + 1, F.lit(1)).between("A", "Z"), F.upper(char)).otherwise(char)
    return F.concat(F.array_join(F.transform(F.split(new, ""), capital), ""), F.substr(value, F.length(name) + 1, F.length(value)))


def _phone(value: Column, key: str) -> Column:
    """The calling code stays; the other digits are permuted, however the number is spaced."""
    digits = _digits(value)
    country = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise("")
    return _refilled(value, F.concat(country, permute_text(F.substr(digits, F.length(country) + 1, F.length(digits)), key, "phone")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a candidate, or the candidate itself where validation fails."""
    digits = _digits(value)
    octets = F.forall(F.split(value, r"\."), lambda p: p.cast("int") <= 255)
    day = F.datediff(_as_date(value), F.lit(FIRST_DAY).cast("date"))
    run = F.regexp_extract(value, rf"^{CARD_RUN}(?!\d)", 0)
    # the value without a number that follows it
    form = F.regexp_extract(value, rf"^(?:{CARD_FORM})(?!\d)", 0)
    card = F.when((form != "") & (_luhn_sum(_digits(form), 1) % 10 == 0), form).otherwise(value)
    phone = F.when(F.length(digits) > 15, F.regexp_extract(value, r"^\+(?:[ .()-]*\d){8,15}(?!\d)", 0)).otherwise(value)
    after = lambda part: F.substr(value, F.length(part) + 1, F.length(value))
    return (F.when(value.contains("@"), _email(value, key))
            .when(value.rlike(_whole(IPV4)), F.when(octets, _ipv4(value, key)).otherwise(value))
            .when(value.rlike(_whole(DATE)), F.when(day.between(0, DAY_RADIX[0] * DAY_RADIX[1] - 1), _date(value, key)).otherwise(value))
            .when(value.rlike(_whole(SSN)), F.when(value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"), _ssn(value, key)).otherwise(value))
            .when(run != "", F.concat(_card_run(run, key), after(run)))
            .when(value.rlike(_whole(CARD)) & (_luhn_sum(_digits(card), 1) % 10 == 0), F.concat(_card(card, key), after(card)))
            .when(value.rlike(_whole(PHONE)) & F.length(_digits(phone)).between(8, 15), F.concat(_phone(phone, key), after(phone)))
            .otherwise(value))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal values in ``text`` and add ``n_pseudonyms``.

    ``key`` is the secret; it appears in query plans and event logs, so guard those.  One row per input row, other columns unchanged.  NULL stays NULL with
    0 pseudonyms; texts of any length are handled whole.
    """
    body = F.col(text)
    before, after = spare_name(docs, "_old"), spare_name(docs, "_new")
    has = F.size(before) > 0
    rows = docs.withColumn(before, F.when(body.rlike("[0-9@]"), F.regexp_extract_all(body, F.lit(CANDIDATE), 0)))
    rows = rows.withColumn(after, F.transform(before, lambda v: pseudonym(v, key)))
    changed = F.size(F.filter(F.zip_with(before, after, lambda old, new: old != new), lambda x: x))
    joined = F.array_join(F.zip_with(F.split(body, CANDIDATE, -1), after,
                                     lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    return (rows.withColumns({"n_pseudonyms": F.when(has, changed).otherwise(0),
                              text: F.when(has, joined).otherwise(body)})
            .drop(before, after))
