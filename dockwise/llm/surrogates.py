"""Replacing personal data by invented values, with native expressions.

Each detected value gets a surrogate derived from it with a secret key: the
same value has the same surrogate in every document, and two values never
share one.  Surrogates keep the type and form: digits stay digits, letters
stay letters of the same script and case, addresses stay valid, and names
after a form of address keep its gender.  Letters of scripts without an
alphabet here become Latin ones, and where a form has too few values,
surrogates get longer.  A masked value, one sign repeated, stays as it is.

Detected are e-mail and IP addresses, phone, card, bank account and US social
security numbers, secrets after a label, and names after a form of address.
Once a document has a name in this way, its other mentions there are replaced
too.  A null text stays null, texts
without personal data stay as they are, repeated rows are treated alike and
other columns are handed through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import documents, stored

_FEMALE = "Mrs|Ms|Miss|Mme|Madame|Frau|Sra|Señora|Signora|Госпожа|госпожа|Κυρία"
_MALE = "Mr|Monsieur|Herr|Sr|Señor|Signor|Господин|господин|Κύριος"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+)*"
# What may stand between a form of address and a surname besides a given name; it is kept.
_BETWEEN = r"(?:(?:\p{Lu}\.|van|von|der|den|de|la|le|du|di|da|del|dos|bin|ibn) )"
_LABEL = r"\b(?:token|secret|password|passwd|api_key|apikey|key) ?[=:] ?"
_KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    # Without quotation marks, only a value with a digit is taken for a secret.
    "secret": rf"(?<={_LABEL}[\"'])[^\"'\s]{{8,}}|(?<={_LABEL})(?=[^\"'\s]*\d)[^\"'\s]{{8,}}",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ipv6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w.]*\d)",
    "card": r"(?<![\w.+-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "phone": r"(?<![\w.])(?:\+\d(?:[ .-]?\d){7,14}|0[1-9](?:[ .-]\d{2}){4}"
             r"|(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\) ?\d{3,4}[ .-]?\d{3,4}"
             r"|0\d{1,3}[ .-]\d{3,4}[ .-]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\w)",
    "name": rf"(?<!\p{{L}})(?:{_FEMALE}|{_MALE}|Dr|Prof)\.? {_BETWEEN}*{_NAME}(?: {_BETWEEN}*{_NAME})?",
}
_ANY = "(" + "|".join(f"(?:{pattern})" for pattern in _KINDS.values()) + ")"

_WORD_EDGE = r"(?<=[\p{L}-])(?![\p{L}-])|(?<![\p{L}-])(?=[\p{L}-])"

# Country codes that start with 1 or 7 count as one digit, others as two where
# the number goes on without a break.
_COUNTRY = r"^\+(?:[17]|\d{2,3}(?!\d)|\d{2})"

# Letters by script and case; a letter is replaced by one of its own row.
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
              "àâäéèêëîïíìñóòôöúùûüç", "ÀÂÄÉÈÊËÎÏÍÌÑÓÒÔÖÚÙÛÜÇ",
              "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
              "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
# Alphabets for letters and digits that are in none, later rows first.
_OTHERS = ((r"[\p{L}\p{N}]", 1), (r"\p{Lu}", 2), (r"[\p{IsCyrillic}&&\p{L}]", 5), (r"[\p{IsCyrillic}&&\p{Lu}]", 6),
           (r"[\p{IsGreek}&&\p{L}]", 7), (r"[\p{IsGreek}&&\p{Lu}]", 8))
_MASKED = r"^([^\p{L}\p{N}])\1*$"
# After so many attempts each, a surrogate gets one more character.
_ATTEMPTS_PER_LENGTH = 4
# Endings that mark a given name's gender, by script.
_ENDINGS = {("latin", "f"): "ina", ("latin", "m"): "ero", ("cyrillic", "f"): "ина", ("cyrillic", "m"): "ов",
            ("greek", "f"): "ίνα", ("greek", "m"): "ος"}


def keyed_digest(message: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a string column as 64 hexadecimal digits."""
    padded = key.ljust(64, b"\0")
    inner = F.sha2(F.concat(F.lit(bytes(b ^ 0x36 for b in padded)), F.encode(message, "UTF-8")), 256)
    return F.sha2(F.concat(F.lit(bytes(b ^ 0x5C for b in padded)), F.unhex(inner)), 256)


def _number(digest: Column, at: Column) -> Column:
    """A number below 2**16 from the digest's digits at a place."""
    return F.conv(F.substring(digest, 1 + 4 * at, F.lit(4)), 16, 10).cast("int")


def _same_shape(value: Column, digests: Column) -> Column:
    """Every letter and digit replaced by another of its alphabet; in a value
    without any, every character by a letter."""
    signs_only = ~value.rlike(r"[\p{L}\p{N}]")

    def one(char: Column, i: Column) -> Column:
        number = _number(F.get(digests, F.floor(i / 16) % F.size(digests)), i % 16)
        alphabet = F.when(signs_only, _ALPHABETS[1])
        for pattern, row in _OTHERS:
            alphabet = F.when(char.rlike(pattern), _ALPHABETS[row]).otherwise(alphabet)
        for letters in _ALPHABETS:
            alphabet = F.when(F.instr(F.lit(letters), char) > 0, letters).otherwise(alphabet)
        pick = F.transform(F.array(alphabet), lambda x: F.substring(x, 1 + number % F.length(x), F.lit(1)))
        return F.coalesce(F.get(pick, F.lit(0)), char)
    return F.array_join(F.transform(F.split(value, ""), one), "")


def surrogate(value: Column, kind: Column, attempt: Column, key: bytes) -> Column:
    """An invented value of the same kind and form."""
    digests = F.array(*(keyed_digest(F.concat_ws("\x1f", F.lit(str(block)), attempt.cast("string"), value), key)
                        for block in range(4)))
    more = F.floor(attempt / _ATTEMPTS_PER_LENGTH).cast("int")
    name = F.when(kind == "email", F.substring_index(value, "@", 1)).otherwise(value)
    longer = F.concat(name, F.repeat(F.substring(name, -1, 1), more), F.substring(
        value, F.length(name) + 1, F.length(value)))
    bound = F.transform(F.array(digests), lambda d: _by_kind(longer, kind, d))
    return F.element_at(bound, 1)


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit fits the others."""
    others = F.split(F.reverse(F.regexp_replace(F.substring(number, 1, F.length(number) - 1), r"\D", "")), "")
    # Every second digit from the right counts twice, as the sum of its digits.
    counted = F.transform(others, lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(counted, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, 1, F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _by_kind(value: Column, kind: Column, digests: Column) -> Column:
    shaped, first = _same_shape(value, digests), F.get(digests, F.lit(0))
    octets = F.concat_ws(".", *((1 + _number(first, F.lit(i)) % 254).cast("string") for i in range(4)))
    hexadecimal = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.substring(
        F.get(digests, F.floor(i / 64) % F.size(digests)), 1 + i % 64, F.lit(1))), "")
    domain = F.concat(F.lit("@mail"), (1 + _number(first, F.lit(15)) % 9).cast("string"), F.lit(".example.com"))
    script = (F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek")
              .otherwise("latin"))
    country = F.regexp_extract(value, _COUNTRY, 0)
    named = F.concat(shaped, F.lit(""))
    for (written, gender), ending in _ENDINGS.items():
        named = F.when((script == written) & (kind == f"given_{gender}"),
                       F.concat(shaped, F.lit(ending))).otherwise(named)
    groups = F.array_join(F.zip_with(F.split(value, ""), F.split(hexadecimal, ""), lambda old, new: F.when(
        old == ":", old).otherwise(new)), "")
    return (F.when(kind == "ip", octets)
            .when(kind == "ipv6", groups)
            .when(kind == "iban", F.concat(F.substring(value, 1, 2), F.substring(shaped, 3, F.length(shaped))))
            .when(kind == "card", _with_check_digit(shaped))
            .when(kind == "email", F.concat(F.substring_index(shaped, "@", 1), domain))
            .when((kind == "secret") & value.rlike("^[0-9a-f]+$"), hexadecimal)
            .when(kind.startswith("given") | (kind == "surname"), named)
            .when((kind == "phone") & value.startswith("+"),
                  F.concat(country, F.substring(shaped, F.length(country) + 1, F.length(shaped))))
            .otherwise(shaped))


def detected(text: Column) -> Column:
    """Personal data in a text, in order; a name comes with its form of address."""
    return F.regexp_extract_all(text, F.lit(_ANY), F.lit(1))


def _parts(matches: DataFrame) -> DataFrame:
    """What is replaced in each match: the whole, or each name after the form
    of address.  Columns `match`, `place`, `value`, `kind`."""
    kind = F.when(F.col("match").rlike(f"^(?:{_KINDS['name']})$"), "name")
    for name in ("email", "ip", "iban", "ipv6", "social", "card", "phone"):
        kind = kind.when(F.col("match").rlike(f"^(?:{_KINDS[name]})$"), name)
    gender = (F.when(F.col("match").rlike(rf"^(?:{_FEMALE})\b"), "f")
              .when(F.col("match").rlike(rf"^(?:{_MALE})\b"), "m").otherwise("n"))
    # The last word is the surname; a name before it is a given name.
    words = F.transform(F.split("match", " "), lambda word, i: F.struct(
        i.alias("place"), word.alias("value"), F.concat(F.lit("given_"), gender).alias("kind")))
    names = F.filter(F.slice(words, 2, F.size(words)), lambda w: w["value"].rlike(f"^{_NAME}$"))
    names = F.transform(names, lambda w: F.struct(w["place"].alias("place"), w["value"].alias("value"), F.when(
        w["place"] == F.size(words) - 1, "surname").otherwise(w["kind"]).alias("kind")))
    whole = F.array(F.struct(F.lit(0).alias("place"), F.col("match").alias("value"),
                             F.col("found_kind").alias("kind")))
    typed = matches.withColumn("found_kind", kind.otherwise("secret"))
    return typed.select("match", F.inline(F.when(F.col("found_kind") == "name", names).otherwise(whole)))


def assign_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """A surrogate for each distinct `value` (with its `kind`).

    A surrogate that another value already has, or that is itself a
    detected value, is derived anew until all differ.
    """
    def derived(rows: DataFrame) -> DataFrame:
        invented = surrogate(F.col("value"), F.col("kind"), F.col("attempt"), key)
        return rows.select("value", "kind", "attempt", invented.alias("surrogate"))

    masked = F.col("value").rlike(_MASKED)
    given = stored(derived(values.filter(~masked).select("value", "kind", F.lit(0).alias("attempt"))), "surrogates")
    while True:
        owners = given.groupBy("surrogate").agg(F.min("value").alias("owner"))
        real = given.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = stored(given.join(owners, "surrogate").join(real, "surrogate", "left").select(
            "value", "kind", "attempt", "surrogate",
            (F.col("real").isNotNull() | (F.col("owner") != F.col("value"))).alias("clash")), "surrogates")
        if checked.filter("clash").isEmpty():
            return checked.select("value", "surrogate").union(values.filter(masked).select("value", "value"))
        again = derived(checked.filter("clash").withColumn("attempt", F.col("attempt") + 1))
        given = stored(checked.filter("not clash").select(*again.columns).union(again), "surrogates")


def _renamed(text: Column) -> Column:
    """Text with the names replaced that the document also has after a form of address."""
    words = F.transform(F.split(text, _WORD_EDGE), lambda word: F.coalesce(F.col("names")[word], word))
    return F.when(F.size("names") > 0, F.array_join(words, "")).otherwise(text)


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """The documents with surrogates in place of personal data; same columns.

    Replacements reach a document by the hash of its text, so copies share
    one list, and equal hashes of different texts only merge their lists.
    """
    body = F.col(f"`{text}`")
    found = stored(docs.select(F.xxhash64(body).alias("text_hash"), F.explode(F.array_distinct(detected(body)))
                               .alias("match")).distinct(), "personal-data")
    parts = _parts(found.select("match").distinct())
    named = assign_surrogates(parts.groupBy("value").agg(F.min("kind").alias("kind")), key)
    pieces = parts.join(named, "value").groupBy("match").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "surrogate"))).alias("pieces"),
        F.collect_list(F.when(F.col("place") > 0, F.struct("value", "surrogate"))).alias("names"))
    words = F.transform(F.split("match", " "), lambda word, i: F.coalesce(F.col("pieces")[i], word))
    # Stored sides let adaptive execution split a value that very many texts
    # have, and a text with very many copies.
    renamed = stored(pieces.select("match", "names", F.coalesce(F.when(F.size("names") == 0, F.col("pieces")[0]),
                                                         F.array_join(words, " ")).alias("replacement")),
                     "surrogates")
    lists = stored(found.join(renamed, "match").groupBy("text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("match", "replacement"))).alias("replacements"),
        F.map_from_entries(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names")),
        "surrogates")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.xxhash64(body).alias("text_hash"))
    old = F.col(f"row.`{text}`")
    new = F.when(F.col("replacements").isNull(), old).otherwise(F.array_join(F.zip_with(
        F.split(old, _ANY, -1), detected(old),
        lambda between, match: F.concat(_renamed(between), F.coalesce(F.col("replacements")[match], match, F.lit("")))), ""))
    return rows.join(lists, "text_hash", "left").select(
        *(new.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def surrogate_key() -> bytes:
    """The key from SURROGATE_KEY.

    Without one, a random key is drawn: surrogates can't be traced back, but
    differ from those of other runs.
    """
    return (os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32))[:64]


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document's text without its personal data."""
    return replace_personal_data(documents(spark, tables_dir, "doc_id", "text"), surrogate_key())
