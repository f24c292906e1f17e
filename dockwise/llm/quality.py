"""Line-first text cleaning with native column expressions.

Each line is judged by itself first: lines without closing punctuation,
navigation lines and boilerplate are removed.  A document is rejected when
that removes too much of its text, or when the whole text is too short or
repeats itself.

Null and empty texts have no words and are rejected.  Repeated rows are
judged alike, an empty table gives an empty result, and columns of the
input never clash with those computed here: they are only handed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import documents, nested

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of a text's characters that line cleaning may remove.
MAX_LOST = 0.5

_WORD = r"([^\x20\x09-\x0D]+)"
_SYMBOL = r"[#*$%&|<>]"
# A sentence, a quotation, a list introduction or a closing bracket ends so.
_CLOSING = ".!?:;…。！？؟।\"'”’»)]"
# Menus and bread crumbs: short entries between three or more separators.
_NAVIGATION = r"[|>»•·][^|>»•·]{1,40}[|>»•·][^|>»•·]{1,40}[|>»•·]"
_BOILERPLATE = (
    r"(?i)\b(?:cookie policy|accept (?:all )?cookies|privacy policy|terms of (?:use|service)|all rights reserved"
    r"|enable javascript|javascript is (?:disabled|required)|lorem ipsum|click here|sign up for our newsletter"
    r"|alle rechte vorbehalten|datenschutzerkl|tous droits réservés|mentions légales|todos los derechos reservados"
    r"|política de privacidad)")


def line_passes(line: Column) -> Column:
    """Whether a line is text: closed by punctuation, no menu, no boilerplate."""
    last = F.right(F.rtrim(line, F.lit(" \t\r\x0b\x0c")), F.lit(1))
    return (F.instr(F.lit(_CLOSING), last) > 0) & ~line.rlike(_NAVIGATION) & ~line.rlike(_BOILERPLATE)


def _repeated_window_words(words: Column, windows: Column) -> Column:
    """Words in three-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash: sorted with their positions, equal
    ones are neighbours, and each repeated window adds the words that the
    one before it did not cover.
    """
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(ranked: Column) -> Column:
        found = F.transform(ranked, lambda x, k: F.when(
            (x["h"] == F.get(ranked, k - 1)["h"]) | (x["h"] == F.get(ranked, k + 1)["h"]), x["i"]))
        return F.sort_array(F.filter(found, lambda i: i.isNotNull()))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    # transform over a one-element array binds a value for use in several places
    bound = F.transform(F.array(ranked), repeated)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        F.element_at(F.transform(bound, covered), 1))


def judge_documents(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
                    max_repeated_percent: int = MAX_REPEATED_PERCENT, max_lost: float = MAX_LOST) -> DataFrame:
    """Statistics, cleaned text and verdict of every document.

    Returns `row` (the input's columns as a struct), `clean_text`, the
    counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and
    `n_repeat_words`, the share `lost` of characters on removed lines,
    `base_failed` and `kept`.
    """
    body = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    split = nested(docs).select(
        "row", body.alias("body"), F.regexp_extract_all(body, F.lit(_WORD), F.lit(1)).alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windowed = split.select(
        "*", F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"),
        F.filter("lines", line_passes).alias("good_lines"))
    measured = windowed.select(
        "row", F.array_join("good_lines", "\n").alias("clean_text"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("words"), F.col("windows")).cast("long").alias("n_repeat_words"),
        F.length(F.array_join("lines", "")).alias("chars"), F.length(F.array_join("good_lines", "")).alias("good_chars"))
    lost = F.when(F.col("chars") > 0, 1 - F.col("good_chars") / F.col("chars")).otherwise(0.0)
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return measured.select(
        "row", "clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        lost.alias("lost"), base_failed.alias("base_failed"), (~base_failed & (lost <= max_lost)).alias("kept"))


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are kept, without their removed lines; same columns."""
    # A filter moves below the columns it needs and then computes them inside
    # each other's lambdas; a row number in it keeps it above them.
    judged = judge_documents(docs, text).withColumn("number", F.monotonically_increasing_id())
    kept = judged.filter("kept and number >= 0")
    return kept.select(*(F.col("clean_text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
                         for c in docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every stored document."""
    judged = judge_documents(documents(spark, tables_dir, "doc_id", "text"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lost")
