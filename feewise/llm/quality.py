"""Line-first quality rules: clean a document line by line, then judge what is left.

Punctuation, navigation and boilerplate rules look at each line alone. Lines that fail
go; a document that loses too much of its text is rejected as a whole. Everything is a
column expression, so documents never leave their partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.llm.expressions import WORD, let, read_table

SYMBOL = r"[#*$%&|<>]"
SHOUT = r"[!?]{2,}"
SEPARATOR = r"[|»›•·]"
# The same word four times in a row.
STUTTER = r"(?:^|[ \t])([^ \t]++)(?:[ \t]++\1){3}(?![^ \t])"
# Phrases that mark page furniture; a line made up mostly of them is boilerplate. Longer
# forms of a phrase come first.
BOILERPLATE = (
    "(?:we use|this (?:web)?site uses) cookies(?: to (?:improve|enhance) your (?:browsing )?experience)?",
    "accept (?:all )?cookies", "cookie (?:policy|settings|preferences|notice)", "cookies?",
    "(?:please )?enable javascript", "javascript is (?:disabled|required)", "javascript",
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "log in", "sign in", "sign up",
    "subscribe to(?: our)? newsletter", "subscribe to", "skip to content", "click here", "read more", "share this",
    "home(?: ?page)?", "about us", "contact(?: us)?", "site ?map", "main menu", "faqs?", "back to top", "(?:next|previous) page",
)
FURNITURE = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules. Shares are between 0 and 1.

    max_symbol_share: symbols per word in a line. max_shout_share: doubled exclamation or
    question marks per word. min_separators: bars, bullets or arrows that make a line a
    menu, when there is one to every four words at least. max_boilerplate_share: share of a line's
    letters and digits that boilerplate phrases may make up. max_lost_share: share of a document's word
    characters that may go with failed lines. min_words: fewest words of a document.
    max_repeat_share: share of words in repeated eight-word windows.
    """

    max_symbol_share: float = 0.3
    max_shout_share: float = 0.3
    min_separators: int = 2
    max_boilerplate_share: float = 0.5
    max_lost_share: float = 0.5
    min_words: int = 20
    max_repeat_share: float = 0.3


def words_of(text: Column) -> Column:
    """Words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def repeated_words(hashes: Column) -> Column:
    """Number of words covered by eight-word windows that occur twice or more.

    ``hashes`` are the words' 64-bit hashes, and windows are compared by hashes of these.
    """
    width = 8

    def paired(values: Column, step: int) -> Column:
        """Every element hashed with the one ``step`` places on: twice the words."""
        return let(values, lambda v: F.transform(v, lambda x, i: F.xxhash64(x, F.get(v, i + step))))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: let(
            F.sort_array(F.transform(
                F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
                lambda x: x["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda x, k: F.coalesce(F.least(F.lit(width), x - F.get(at, k - 1)), F.lit(width))),
                F.lit(0).cast("bigint"), lambda a, n: a + n)))

    windows = F.slice(paired(paired(paired(hashes, 1), 2), 4), F.lit(1), F.size(hashes) - width + 1)
    zero = F.lit(0).cast("bigint")
    return F.when(F.size(hashes) <= width, zero).otherwise(
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), zero).otherwise(covered(h))))


def letters(text: Column) -> Column:
    """Number of letters and digits of a text."""
    return F.length(F.regexp_replace(text, r"[^\p{L}\p{N}]+", ""))


def line_passes(line: Column, stutters: Column, rules: LineRules) -> Column:
    """Whether one line passes the punctuation, navigation and boilerplate rules.

    ``stutters`` tells whether the document has the same word four times in a row at all.
    A line without words always passes.
    """

    def punctuated(n: Column) -> Column:
        symbols = F.regexp_count(line, F.lit(SYMBOL))
        shouts = F.regexp_count(line, F.lit(SHOUT))
        separators = F.regexp_count(line, F.lit(SEPARATOR))
        return (n > 0) & ((symbols > n * rules.max_symbol_share) | (shouts > n * rules.max_shout_share)
                          | ((separators >= rules.min_separators) & (separators * 4 >= n)))

    # Most lines hold none of these marks, so one look spares them the counting.
    marked = line.rlike(f"{SYMBOL}|{SHOUT}|{SEPARATOR}")
    low = F.lower(line)
    furniture = low.rlike(FURNITURE) & (
        letters(F.regexp_replace(low, FURNITURE, "")) < letters(low) * (1 - rules.max_boilerplate_share))
    # A chance run of one word is no fault; runs all over the line are.
    stuttered = stutters & line.rlike(STUTTER) & (F.regexp_count(line, F.lit(STUTTER)) * 16 >= F.regexp_count(line, F.lit(WORD)))
    return ~((marked & let(F.regexp_count(line, F.lit(WORD)), punctuated)) | furniture | stuttered)


def word_chars(text: Column) -> Column:
    """Code points of a text that belong to words."""
    return F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("bigint")


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), text_col: str = "text") -> DataFrame:
    """``docs`` with its measures, its cleaned text and the verdict on each document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words``, ``clean_text`` (the text without failed
    lines), ``lost_share``, ``base_failed`` (too short or too repetitive) and ``kept``. A
    column of ``docs`` with one of these names is replaced. A null text counts as empty: no
    words, rejected. Repeated rows and ids are judged row by row; an empty table stays empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")

    def counts(words: Column) -> Column:
        return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            repeated_words(h).alias("n_repeat_words"),
            F.exists(F.transform(h, lambda x, i: (x == F.get(h, i + 1)) & (x == F.get(h, i + 2)) & (x == F.get(h, i + 3))),
                     lambda same: F.coalesce(same, F.lit(False))).alias("stutters")))

    def judged(c: Column) -> Column:
        clean = F.array_join(F.filter(lines, lambda line: line_passes(line, c["stutters"], rules)), "\n")
        duplicates = let(F.filter(lines, lambda line: line.rlike(WORD)), lambda w: F.size(w) - F.size(F.array_distinct(w)))
        return let(clean, lambda kept_text: F.struct(
            c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
            duplicates.cast("bigint").alias("n_dup_lines"), c["n_repeat_words"].alias("n_repeat_words"),
            kept_text.alias("clean_text"),
            F.when((c["word_chars"] == 0) | (F.length(kept_text) == F.length(text)), F.lit(0.0)).otherwise(
                1 - word_chars(kept_text) / c["word_chars"]).alias("lost_share"),
            ((c["n_words"] < rules.min_words) | (c["n_repeat_words"] > c["n_words"] * rules.max_repeat_share)).alias("base_failed")))

    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "lost_share", "base_failed", "kept")
    # Rows come out of a generator, so that later filters can't have the rules run again.
    rows = docs.select(*[c for c in docs.columns if c.lower() not in added],
                       F.inline(F.array(let(let(words_of(text), counts), judged))))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")
