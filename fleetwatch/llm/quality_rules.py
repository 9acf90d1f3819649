"""Rule-based document quality: a table of thresholds over counts of the text.

The counts and the rules become one projection of Spark expressions, so nothing
is shuffled and no Python runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "with", "as", "was", "on", "by",
    "der", "die", "und", "den", "das", "von", "zu", "mit", "ist", "des", "nicht", "ein", "eine",
    "le", "la", "les", "et", "des", "en", "un", "une", "du", "est", "que", "pour", "dans",
    "el", "los", "las", "de", "y", "que", "del", "se", "por", "con", "una", "para", "no")

#: Ratio, least and greatest allowed value.  None: no limit on that side.
RULES = (
    ("word_length", 2.0, 15.0),         # characters a word
    ("symbol_ratio", None, 0.1),        # symbol characters a word
    ("stop_word_ratio", 0.02, None),    # share of words that are stop words in lower case
    ("dup_line_ratio", None, 0.5),      # share of lines that repeat an earlier one
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more, the first one included.

    Windows are compared by a hash.  Most texts repeat none, which one pass over the
    hashes tells.  In the others each hash takes the window's place into its low bits,
    and sorting brings equal ones together, so the work stays close to the number of
    words even for long, repetitive texts.  The places found are sorted once more with
    their whole hashes, as few bits are left of those in a very long text.
    """
    n = F.size(words)
    # The last two windows lack words and so repeat nothing.
    hashes = F.transform(words, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ceil(F.log2(n)).cast("int")) - 1

    def repeated(values: Column, same: Callable[[Column, Column], Column]) -> Column:
        return let(F.sort_array(values), lambda p: F.filter(p, lambda x, i: same(
            x, F.get(p, i + 1)) | ((i > 0) & same(x, F.get(p, i - 1)))))

    def covered(h: Column, mask: Column) -> Column:
        maybe = repeated(
            F.transform(h, lambda x, i: x.bitwiseOR(mask).bitwiseXOR(mask).bitwiseOR(i.cast("bigint"))),
            lambda a, b: a.bitwiseOR(mask) == b.bitwiseOR(mask))
        whole = F.transform(maybe, lambda x: F.struct(
            F.get(h, x.bitwiseAND(mask).cast("int")).alias("hash"), x.bitwiseAND(mask).alias("place")))
        places = let(repeated(whole, lambda a, b: a["hash"] == b["hash"]),
                     lambda p: F.sort_array(F.transform(p, lambda x: x["place"])))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(3)), F.lit(3))),
            F.lit(0).cast("bigint"), lambda total, x: total + x))

    return F.when(n < 4, F.lit(0)).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == n, F.lit(0)).otherwise(
            let(low, lambda mask: covered(h, mask))))).cast("bigint")


def text_counts(text: Column) -> Column:
    """Struct of counts over the whole text."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: x.isin(*dict.fromkeys(STOP_WORDS)))).alias("n_stop_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
    return F.struct(of_words.alias("w"), of_lines.alias("l"),
                    F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"))


def within(rules=RULES) -> Column:
    """True if every ratio lies within its limits; a ratio over nothing passes."""
    ok = F.lit(True)
    for name, least, most in rules:
        if least is not None:
            ok &= F.coalesce(F.col(name) >= least, F.lit(True))
        if most is not None:
            ok &= F.coalesce(F.col(name) <= most, F.lit(True))
    return ok


def judge(docs: DataFrame, rules=RULES) -> DataFrame:
    """Counts, ratios and verdict of every row's whole text.

    ``base_failed`` is true for texts under 50 words and for those of which over
    half the words lie in repeated three-word windows.  ``kept`` is true if the text
    passes that and every rule.  Null and empty texts have no words and fail.  Rows
    are judged one by one, so repeated rows get equal verdicts; a null doc_id is
    passed on.
    """
    c = docs.select("doc_id", text_counts(text_or_empty()).alias("c")).select(
        "doc_id", "c.w.*", "c.l.*", "c.n_symbols")
    some = F.nullif("n_words", F.lit(0))
    ratios = c.withColumns({
        "word_length": F.col("word_chars") / some,
        "symbol_ratio": F.col("n_symbols") / some,
        "stop_word_ratio": F.col("n_stop_words") / some,
        "dup_line_ratio": F.col("n_dup_lines") / F.nullif("n_lines", F.lit(0)),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))})
    return ratios.withColumn("kept", ~F.col("base_failed") & within(rules))
