"""Quality rules that clean a document line by line before judging it.

Lines that look like navigation, boilerplate or mostly marks are removed. A document
that loses too much of its text that way, or that fails the basic counts of words and
repeats, is rejected. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.expressions import bind
from carelens.llm.tables import read_table

SPACES = " \t\n\x0b\f\r"
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MARK = r"[\p{P}\p{S}]"
# Marks of other scripts count half, as words take fewer characters in some of them.
OTHER_SCRIPTS = r"[\p{P}&&[^\x00-\x7F]]"
# Marks as prose has them: one after a word, quotes and brackets around words, those inside
# words, and all of other scripts, which often stand without blanks.
PUNCTUATION = (r"(?<=[\p{L}\p{N}\"”’')])[.,;:!?](?=[\s\"”’')]|$)|(?<=[\p{L}\p{N}.,;:!?])[\"”’')](?=[\s.,;:!?]|$)"
               r"|(?<=^|\s)[\"“‘'(](?=[\p{L}\p{N}])|(?<=\p{L})['’-](?=\p{L})|" + OTHER_SCRIPTS)
# Program code has calls, indexes, assignments and comparisons, or ends in a semicolon or brace.
CODE = r"\w[(\[]|[\w)\]\"'] ?(?:[-+*/%<>!=:]?=|->|=>) ?[\w\"'(\[{]|[;{}]\s*$"
MARKS_IN_A_ROW = r"([#$%&*!?|~^])\1\1"
SEPARATOR = r"(?:^|\s)(?:[|»›>•·/]|::|->)(?=\s|$)"
# A list or quote mark before text, which separates nothing.
ITEM = r"^\s*+[>•·]\s++[^\s|»›>•·/]"
WINDOW_WORDS = 5

# How licence, consent and page furniture lines start.
BOILERPLATE = (
    "all rights reserved", "copyright ", "licensed under", "released under the", "this work is licensed",
    "terms of use", "terms of service", "privacy policy", "cookie policy", "accept cookies", "please enable javascript",
    "subscribe to our", "click here to", "sign in to continue",
    "alle rechte vorbehalten", "datenschutzerklärung", "cookies akzeptieren", "tous droits réservés",
    "politique de confidentialité", "accepter les cookies", "todos los derechos reservados", "política de privacidad",
    "aceptar las cookies",
)


@dataclass(frozen=True)
class Limits:
    """``line_chars``: shorter lines are not judged by their marks, as a single full
    stop weighs much there. Punctuation of sentences counts apart from other marks and
    may be more. Percentages are of words, characters or text."""

    min_words: int = 10
    max_repeated_percent: int = 20
    line_chars: int = 20
    max_mark_percent: int = 12
    max_punctuation_percent: int = 30
    max_separator_percent: int = 5
    max_lost_percent: int = 60


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many of ``words`` lie in a run of ``window`` words that occurs twice or more."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.coalesce(F.least(F.lit(window), F.get(places, i + 1) - p), F.lit(window)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)

    def places(runs: Column) -> Column:
        same = lambda e, i: (F.get(runs, i - 1)["run"] == e["run"]) | (F.get(runs, i + 1)["run"] == e["run"])
        return F.sort_array(F.transform(F.filter(runs, lambda e, i: F.coalesce(same(e, i), F.lit(False))), lambda e: e["place"]))

    def count(runs: Column) -> Column:
        tagged = F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(
            bind(tagged, lambda t: bind(places(t), covered)))

    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    return F.when(F.size(words) <= window, F.lit(0).cast("long")).otherwise(bind(words, lambda w: bind(runs(w), count)))


def _good_line(line: Column, limits: Limits) -> Column:
    share = lambda pattern: 100 * F.regexp_count(line, F.lit(pattern))
    furniture = line.rlike(r"(?iu)^\W*+(?:" + "|".join(BOILERPLATE) + ")")
    menu = (share(SEPARATOR) > limits.max_separator_percent * F.length(line)) & ~((share(SEPARATOR) == 100) & line.rlike(ITEM))
    # Punctuation is only looked for where all marks together are too many.
    few_marks = (F.length(line) < limits.line_chars) | (share(MARK) <= limits.max_mark_percent * F.length(line)) | (
        (share(MARK) - share(PUNCTUATION) <= limits.max_mark_percent * F.length(line))
        & (share(PUNCTUATION) - share(OTHER_SCRIPTS) / 2 <= limits.max_punctuation_percent * F.length(line))) | (
        line.rlike(CODE) & ~line.rlike(MARKS_IN_A_ROW))
    return ~furniture & ~menu & few_marks


def with_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` plus n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, cleaned_text and kept.

    Null texts count as texts without words, and fail. Lines without words are
    neither failures nor repeats. ``cleaned_text`` is the text without failed lines.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.split(text, "\n")
    filled = F.filter(lines, lambda line: line.rlike(WORD))
    counted = (docs
               .withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE)))
               .withColumns({
                   "n_words": F.size("_words").cast("long"),
                   "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                   "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
                   "n_dup_lines": bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                   "n_repeat_words": repeated_words(F.col("_words")),
                   "cleaned_text": F.array_join(F.filter(lines, lambda line: _good_line(line, limits)), "\n")})
               .drop("_words"))
    failed = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeated_percent * F.col("n_words"))
    lost = 100 * (F.length(text) - F.length("cleaned_text")) > limits.max_lost_percent * F.length(text)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & ~lost)


def clean_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, without their failed lines. Columns are unchanged, whatever their names."""
    passed = with_quality(docs.select("text", F.struct(*docs.columns).alias("row")), limits).where("kept")
    new = {"text": F.col("cleaned_text"), "n_chars": F.length("cleaned_text").cast("long")}
    return passed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                     "base_failed", "kept")
