"""Replace personal data in texts by format-preserving pseudonyms, with built-in expressions only.

Every value is permuted within its own format by a keyed Feistel network: a card number becomes another
valid card number, a date another date.  Equal values get equal pseudonyms, so documents stay linked,
and whoever holds the key can undo them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.llm.common import free_name, let

KEY_SETTING = "spark.topicmix.pseudonymKey"
DIGITS = "0123456789"
LETTERS_AND_DIGITS = "0123456789abcdefghijklmnopqrstuvwxyz"
ROUNDS = 6  # even, so that halves of unequal length end where they began

# Dates are numbered from 1900-01-01; 270 * 270 days reach into August 2099.
FIRST_DAY = "1900-01-01"
DATE_SIDE = 270

EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ISO_DATE = r"\d{4}-\d\d-\d\d"
DOTTED_DATE = r"\d\d\.\d\d\.\d{4}"
SLASHED_DATE = r"\d\d/\d\d/\d{4}"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
SOCIAL = r"\d{3}-\d\d-\d{4}"
PHONE = r"(?:\+1[ .-]?\(\d{3}\) ?\d{3}[ .-]\d{4}|(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4})"
WORLD_PHONE = r"\+[2-9]\d{0,2}(?:[ .-]?\d{2,4}){2,5}"
# Digits that may hold a card number, with a security code, expiry date or other short number beside it.
# They end where another value begins.
_OTHER = "|".join([EMAIL, ISO_DATE, DOTTED_DATE, SLASHED_DATE, ADDRESS, SOCIAL, PHONE])
CARD = (
    r"(?:\d{4}(?:[ -]\d{4}){4}(?![ -]?\d)"
    rf"|\d(?:(?:-| (?=\d)(?!(?:{_OTHER})(?![A-Za-z0-9]|[.-]\d)))?\d){{12,18}})"
)
CARD_GROUPS = r"\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,4}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}"
ACCESS_KEY = r"A[KS]IA[0-9A-Z]{16}"
PASSWORD = r"(?i:password|passwd|pwd)=[^\s\"']{4,128}"

# Values begin and end where a run of letters and digits does.
ANY = (
    r"(?<![A-Za-z0-9._%+-])(?:"
    + "|".join([EMAIL, ISO_DATE, DOTTED_DATE, SLASHED_DATE, ADDRESS, SOCIAL, ACCESS_KEY, PASSWORD])
    + r")(?![A-Za-z0-9]|[.-]\d)|(?<![A-Za-z0-9.])(?:"
    + "|".join([PHONE, WORLD_PHONE, CARD])
    + r")(?![A-Za-z0-9]|[.-]\d)"
)


def _number(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that depend on the key and every part."""
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def _symbols(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda symbol: symbol != "")


def permute(symbols: Column, alphabet: str, key: str) -> Column:
    """A keyed permutation of the strings of one length over ``alphabet``."""

    def shifted(half: Column, other: Column, turn: Column) -> Column:
        def shift(stream: Column) -> Column:
            def one(symbol: Column, at: Column) -> Column:
                by = F.conv(F.substr(stream, 2 * (at % 32) + 1, F.lit(2)), 16, 10).cast("int")
                place = (F.position(symbol, F.lit(alphabet)) - 1 + by) % len(alphabet)
                return F.substr(F.lit(alphabet), place + 1, F.lit(1))

            return F.array_join(F.transform(_symbols(half), one), "")

        return let(_number(key, turn.cast("string"), other), shift)

    def turn(halves: Column, at: Column) -> Column:
        return F.struct(halves["r"].alias("l"), shifted(halves["l"], halves["r"], at).alias("r"))

    middle = F.floor(F.length(symbols) / 2).cast("int")
    halves = F.struct(
        F.substr(symbols, F.lit(1), middle).alias("l"), F.substr(symbols, middle + 1, F.length(symbols)).alias("r")
    )
    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(turns, halves, turn, lambda end: F.concat(end["l"], end["r"]))


def _refill(value: Column, symbols: Column, kind: str) -> Column:
    """``value`` with its characters of class ``kind`` replaced in turn by ``symbols``."""

    def one(symbol: Column, at: Column) -> Column:
        before = F.regexp_replace(F.substr(value, F.lit(1), at + 1), f"[^{kind}]", "")
        return F.when(symbol.rlike(f"[{kind}]"), F.substr(symbols, F.length(before), F.lit(1))).otherwise(symbol)

    return F.array_join(F.transform(_symbols(value), one), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(value: Column, key: str) -> Column:
    """First digit and a right check digit stay; the digits between are permuted."""

    def body(digits: Column) -> Column:
        inner = permute(F.substr(digits, F.lit(2), F.length(digits) - 2), DIGITS, key)
        return F.concat(F.substr(digits, F.lit(1), F.lit(1)), inner)

    def checked(start: Column) -> Column:
        ends = F.transform(F.array(*map(F.lit, DIGITS)), lambda last: F.concat(start, last))
        return F.filter(ends, _passes_luhn)[0]

    return let(let(body(_digits(value)), checked), lambda digits: _refill(value, digits, "0-9"))


def _card_within(value: Column, key: str) -> Column:
    """``value`` with the first run of its groups that is a card number replaced, if there is one."""

    def runs(groups: Column) -> Column:
        def joined(start: Column, count: Column) -> Column:
            return F.regexp_replace(F.array_join(F.slice(groups, start, count), ""), "[ -]$", "")

        counts = F.array(*map(F.lit, (5, 4, 3, 1)))
        starts = F.sequence(F.lit(1), F.size(groups))
        return F.flatten(F.transform(starts, lambda start: F.transform(counts, lambda count: joined(start, count))))

    cards = F.filter(
        let(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), 0), runs),
        lambda run: run.rlike(f"^(?:{CARD_GROUPS})$") & _passes_luhn(_digits(run)),
    )
    return let(F.get(cards, F.lit(0)), lambda card: F.when(card.isNull(), value).otherwise(F.replace(value, card, _card(card, key))))


def _phone(value: Column, key: str) -> Column:
    """Ten digits: the leading digits of area and exchange stay, so the number stays dialable."""

    def local(digits: Column) -> Column:
        part = lambda start, length: F.substr(digits, F.length(digits) - 10 + start, F.lit(length))
        moved = permute(F.concat(part(2, 2), part(5, 6)), DIGITS, key)
        return let(
            moved,
            lambda m: F.concat(
                F.substr(digits, F.lit(1), F.length(digits) - 10), part(1, 1), F.substr(m, F.lit(1), F.lit(2)),
                part(4, 1), F.substr(m, F.lit(3), F.lit(6)),
            ),
        )

    return let(let(_digits(value), local), lambda digits: _refill(value, digits, "0-9"))


def _tail(value: Column, kept: int, key: str) -> Column:
    """All digits but the first ``kept`` are permuted."""
    moved = let(
        _digits(value),
        lambda d: F.concat(F.substr(d, F.lit(1), F.lit(kept)), permute(F.substr(d, F.lit(kept + 1), F.length(d)), DIGITS, key)),
    )
    return let(moved, lambda digits: _refill(value, digits, "0-9"))


def _social(value: Column, key: str) -> Column:
    """All digits are permuted, again and again until the number is one that can be given out.

    This keeps different numbers different.  One turn in nine gives no such number, so 20 turns always suffice.
    """
    again = lambda moved, _: F.when(_is_social(moved), moved).otherwise(_tail(moved, 0, key))
    return F.aggregate(F.array(*[F.lit(turn) for turn in range(20)]), _tail(value, 0, key), again)


def _is_social(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


def _address(value: Column, key: str) -> Column:
    """Four bytes, permuted as eight hexadecimal digits."""
    octets = F.split(value, r"\.")
    written = F.array_join(F.transform(octets, lambda x: F.lpad(F.lower(F.conv(x, 10, 16)), 2, "0")), "")
    return let(
        permute(written, "0123456789abcdef", key),
        lambda h: F.array_join(
            F.transform(F.array(*map(F.lit, (1, 3, 5, 7))), lambda at: F.conv(F.substr(h, at, F.lit(2)), 16, 10)), "."
        ),
    )


def _words(value: Column, key: str) -> Column:
    """Letters and digits are permuted together; punctuation stays, and letters come out in lower case."""
    symbols = F.regexp_replace(F.lower(value), "[^a-z0-9]", "")
    return let(permute(symbols, LETTERS_AND_DIGITS, key), lambda moved: _refill(value, moved, "A-Za-z0-9"))


def _day_number(value: Column, pattern: str) -> Column:
    return F.datediff(F.try_to_timestamp(value, F.lit(pattern)), F.lit(FIRST_DAY).cast("date"))


def _is_date(value: Column, pattern: str) -> Column:
    return F.coalesce(_day_number(value, pattern).between(0, DATE_SIDE**2 - 1), F.lit(False))


def _date(value: Column, pattern: str, key: str) -> Column:
    day = _day_number(value, pattern)

    def turn(halves: Column, at: Column) -> Column:
        drawn = F.conv(F.substr(_number(key, at.cast("string"), halves["r"].cast("string")), F.lit(1), F.lit(8)), 16, 10)
        return F.struct(
            halves["r"].alias("l"), ((halves["l"] + drawn.cast("long")) % DATE_SIDE).cast("int").alias("r")
        )

    halves = F.struct(F.floor(day / DATE_SIDE).cast("int").alias("l"), (day % DATE_SIDE).cast("int").alias("r"))
    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])
    moved = F.aggregate(turns, halves, turn, lambda end: end["l"] * DATE_SIDE + end["r"])
    return F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved), pattern)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; values that fail their format's check stay as they are."""
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    octets = F.forall(F.split(value, r"\."), lambda x: x.cast("int") <= 255)
    at = F.position(F.lit("@"), value)
    equals = F.position(F.lit("="), value)
    return (
        F.when(is_a(EMAIL), F.concat(_words(F.substr(value, F.lit(1), at - 1), key), F.substr(value, at, F.length(value))))
        .when(is_a(PASSWORD), F.concat(F.substr(value, F.lit(1), equals), _words(F.substr(value, equals + 1, F.length(value)), key)))
        .when(is_a(ACCESS_KEY), F.concat(F.substr(value, F.lit(1), F.lit(4)), F.upper(_words(F.substr(value, F.lit(5), F.lit(16)), key))))
        .when(is_a(ISO_DATE), F.when(_is_date(value, "yyyy-MM-dd"), _date(value, "yyyy-MM-dd", key)).otherwise(value))
        .when(is_a(DOTTED_DATE), F.when(_is_date(value, "dd.MM.yyyy"), _date(value, "dd.MM.yyyy", key)).otherwise(value))
        .when(
            is_a(SLASHED_DATE),
            F.when(_is_date(value, "MM/dd/yyyy"), _date(value, "MM/dd/yyyy", key))
            .when(_is_date(value, "dd/MM/yyyy"), _date(value, "dd/MM/yyyy", key))
            .otherwise(value),
        )
        .when(is_a(ADDRESS), F.when(octets, _address(value, key)).otherwise(value))
        .when(is_a(SOCIAL), F.when(_is_social(value), _social(value, key)).otherwise(value))
        .when(is_a(PHONE), _phone(value, key))
        .when(is_a(CARD), F.when(_passes_luhn(_digits(value)), _card(value, key)).otherwise(_card_within(value, key)))
        .when(is_a(WORLD_PHONE), F.when(F.length(_digits(value)).between(8, 15), _tail(value, 2, key)).otherwise(value))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """All rows and columns of ``docs`` with the personal data in ``text`` replaced.

    Replaced are card numbers with a right check digit, also next to other short numbers, social security
    numbers, phone numbers, IPv4 addresses, calendar dates (1900 to August 2099), the local part of e-mail addresses, and access keys
    and passwords.  ``n_pseudonyms`` counts the changed values; a column of that name is overwritten.  A
    null text stays null with a count of 0.  Rows are changed where they are read, without a shuffle.
    """

    def rebuilt(found: Column) -> Column:
        def placed(new: Column) -> Column:
            pieces = F.split(F.col("text"), ANY, -1)
            text = F.array_join(F.transform(pieces, lambda p, i: F.concat(p, F.coalesce(F.get(new, i), F.lit("")))), "")
            changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x))
            return F.struct(text.alias("text"), changed.cast("long").alias("n"))

        return let(F.transform(found, lambda value: pseudonym(value, key)), placed)

    same = F.struct(F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n"))
    done = F.when(F.col("text").rlike(ANY), let(F.regexp_extract_all("text", F.lit(ANY), 0), rebuilt)).otherwise(same)
    kept = [name for name in docs.columns if name != "n_pseudonyms"]
    new = free_name(docs, "_done")
    columns = [F.col(f"{new}.text") if name == "text" else F.col(f"`{name}`") for name in kept]
    return docs.withColumn(new, done).select(*columns, F.col(f"{new}.n").alias("n_pseudonyms"))


def pseudonymise_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal data replaced, by the secret key in ``spark.topicmix.pseudonymKey``."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        raise ValueError(f"set {KEY_SETTING} to a secret of your own")
    return pseudonymise(spark.read.parquet(f"{tables}/documents.parquet"), key)
