"""Line-first text cleaning with built-in Spark functions only.

Every line is judged by itself: odd punctuation, navigation menus and
boilerplate. Failing lines are removed, and a document that loses too much of
its text that way is rejected, as is one that is very short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
WINDOW = 5

#: Phrases of web pages' own furniture, not of their text; matched without regard to case.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "enable javascript", "javascript is disabled",
    "lorem ipsum", "privacy policy", "terms of service", "terms of use", "use of cookies",
)


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but space and ASCII control spaces."""
    bare = F.trim(text, F.lit(SPACE_CHARS))
    return F.when(bare != "", F.split(bare, SPACE)).otherwise(F.array().cast("array<string>"))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``n_repeat_words`` counts the words inside five-word windows that occur at least
    twice in the text, the first occurrence included. Windows are compared by 64-bit
    hashes inside their row, sorted rather than compared pairwise, so a very
    long text costs little more than its length. A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    beside = lambda k: F.get("_placed", k)["h"]
    starts = F.sort_array(F.transform(
        F.filter("_placed", lambda x, k: F.coalesce(x["h"] == beside(k - 1), F.lit(False))
                 | F.coalesce(x["h"] == beside(k + 1), F.lit(False))),
        lambda x: x["i"]))
    covered = F.aggregate(
        F.transform("_starts", lambda at, k: F.coalesce(
            F.least(F.get("_starts", k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    return docs.withColumns({
        "_words": words_of(text),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACE_CHARS)) != ""),
    }).withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_windows": hashed,
    }).withColumn("_placed", placed).withColumn("_starts", starts).withColumn(
        "n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint")),
    ).drop("_words", "_lines", "_windows", "_placed", "_starts")


def line_fails(line: Column) -> Column:
    """Whether a line is odd punctuation, a navigation menu or boilerplate.

    Odd punctuation: more than a fifth of the words, and at least three, end in a doubled
    mark such as ``!!`` or ``***``. Navigation: at least three separators such
    as ``|``, one or more for every five words. Boilerplate: one of ``BOILERPLATE``
    in a line of at most 40 words.
    """
    spaces = F.regexp_count(F.trim(line, F.lit(SPACE_CHARS)), F.lit(SPACE)) + 1
    doubled = F.regexp_count(line, F.lit(r"([!?#*$%&~^=_])\1(?=[\x20\x09-\x0D]|$)"))
    separators = F.regexp_count(line, F.lit(r"(?<=[\x20\x09-\x0D])[|»›•·>](?=[\x20\x09-\x0D])"))
    lowered = F.lower(line)
    furniture = F.lit(False)
    for phrase in BOILERPLATE:
        furniture |= F.contains(lowered, F.lit(phrase))
    return ((doubled >= 3) & (doubled * 5 > spaces)) | ((separators >= 3) & (separators * 5 >= spaces)) | (
        furniture & (spaces <= 40))


def clean_lines(docs: DataFrame, max_lost: float = 0.3, text_col: str = "text") -> DataFrame:
    """Add the text statistics, ``clean_text``, ``lost_share``, ``base_failed`` and ``kept``.

    ``clean_text`` is the text without its failing lines and ``lost_share`` the
    share of characters that went with them. ``base_failed`` marks texts of fewer than ten
    words and those with over a fifth of their words in repeated windows; they
    are not kept, and neither are texts that lose more than ``max_lost``. Columns of
    these names are replaced, all others stay. A null text is never kept.
    """
    # The verdict comes out of a generator of one row: a filter on it then stays behind the statistics
    # instead of repeating their nested expressions beneath each other.
    docs = docs.drop("kept")
    text = F.coalesce(F.col(text_col), F.lit(""))
    good = F.filter(F.split(text, "\n"), lambda line: ~line_fails(line))
    return text_statistics(docs, text_col).withColumn("clean_text", F.array_join(good, "\n")).withColumns({
        "lost_share": F.coalesce(1 - F.length("clean_text") / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    }).select("*", F.explode(F.array(~F.col("base_failed") & (F.col("lost_share") <= max_lost))).alias("kept"))
