"""Line-first cleaning of documents with built-in column functions.

Every line is judged by rules for punctuation, navigation and boilerplate.
Failing lines are removed, and a document that loses too much text goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?:;…。"
# Phrases of page furniture: consent, accounts, newsletters, sharing and legal links.
FURNITURE = (
    r"(?i)\b(?:(?:uses?|accept(?: all)?|manage|our) cookies|cookie (?:policy|settings|preferences)|privacy policy|terms (?:of (?:use|service)|and conditions)"
    r"|all rights reserved|subscribe (?:to|now|today)|sign up (?:for|to|now)|(?:log|sign) in|create an account|forgot (?:your )?password"
    r"|click here|read more|learn more|share (?:this|on)|follow us|back to top|skip to (?:main )?content|add to cart|leave a comment|related (?:posts|articles))\b"
)
FURNITURE_WORDS = 15  # most words of a line that such a phrase condemns
MENU_WORDS = 3  # most words of a menu line


def word_list(text: Column) -> Column:
    """The words of a text, between ASCII white space."""
    return F.array_remove(F.split(text, WHITE), "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(pairs: Column) -> Column:
    """Words that lie in a 3-word window found twice or more, from (hash, place) pairs of all windows in hash order."""
    same = F.transform(
        pairs,
        lambda x, i: F.when((x["hash"] == F.get(pairs, i - 1)["hash"]) | (x["hash"] == F.get(pairs, i + 1)["hash"]), x["place"]),
    )
    places = F.array_compact(same)
    return F.size(F.array_distinct(F.concat(places, F.transform(places, lambda p: p + 1), F.transform(places, lambda p: p + 2))))


def line_fails(line: Column, has_symbols: Column, has_furniture: Column) -> Column:
    """Whether a rule removes one line (struct of text and words) by itself.

    * punctuation: over 60 words for each sentence end, or a "!" for every two words or fewer;
    * navigation: a "|" for every 12 words or fewer;
    * boilerplate: a phrase of ``FURNITURE`` in a short line, symbols on more than a third of the
      words, or 20 words and more of which under a third differ.

    Cheap tests stand first, since most lines need no character count.
    """
    text, words = line["text"], line["words"]
    n = F.size(words)
    return (
        ((n > 60) & (n > 60 * (1 + count_of(text, SENTENCE_ENDS))))
        | ((n >= 5) & F.contains(text, F.lit("!")) & (2 * count_of(text, "!") > n))
        | ((n >= 5) & has_symbols & ((12 * count_of(text, "|") >= n) | (3 * count_of(text, SYMBOLS) > n)))
        | ((n > 0) & (n <= FURNITURE_WORDS) & has_furniture & text.rlike(FURNITURE))
        | ((n >= 20) & (3 * F.size(F.array_distinct(words)) < n))
    )


def first_of_equals(by_text: Column) -> Column:
    """Lines (text, place, n, menu, fails) sorted by text, put back in their places; all but the first of equal ones fail."""
    return F.sort_array(
        F.transform(
            by_text,
            lambda x, i: F.struct(
                x["place"].alias("place"), x["text"].alias("text"), x["n"].alias("n"), x["menu"].alias("menu"),
                (x["fails"] | ((x["n"] > 0) & x["text"].eqNullSafe(F.get(by_text, i - 1)["text"]))).alias("fails"),
            ),
        )
    )


def in_menu(lines: Column, i: Column) -> Column:
    """Whether line ``i`` is one of three or more menu lines in a row."""
    near = {k: F.coalesce(F.get(lines, i + k)["menu"], F.lit(False)) for k in (-2, -1, 1, 2)}
    return (near[-1] & (near[-2] | near[1])) | (near[1] & near[2])


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_lost: float = 0.5) -> DataFrame:
    """Each text without its failing lines, counts of the whole text, and whether the document is kept.

    Besides failing lines, a text loses repeated lines (the first stays) and menus: three or more
    lines in a row of at most ``MENU_WORDS`` words without a sentence end.

    Returns the id column, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or more than half of them in repeated 3-word windows),
    ``kept`` (not failed, and at most the share ``most_lost`` of its words lost),
    ``n_lost_words`` and ``text`` (the lines that pass, blank ones included).
    Null and empty texts have no words and fail.  Repeated rows are judged alike.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = docs.select(
        F.col(id_column).alias("id"),
        F.transform(F.split(text, "\n"), lambda line: F.struct(line.alias("text"), word_list(line).alias("words"))).alias("every"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        text.rlike(FURNITURE).alias("furniture"),
    )
    words = lines.select(
        "*",
        F.flatten("every.words").alias("words"),
        F.filter("every", lambda line: F.size(line["words"]) > 0).alias("lines"),
        F.transform(
            "every",
            lambda line, i: F.struct(
                i.alias("place"), line["text"].alias("text"), F.size(line["words"]).alias("n"),
                (F.size(line["words"]).between(1, MENU_WORDS) & ~line["text"].rlike(f"[{SENTENCE_ENDS}]")).alias("menu"),
                line_fails(line, F.col("n_symbols") > 0, F.col("furniture")).alias("fails"),
            ),
        ).alias("judged"),
    )
    repeats = F.col("n_dup_lines") > 0
    by_text = F.transform("judged", lambda x: F.struct(*[x[c].alias(c) for c in ("text", "place", "n", "menu", "fails")]))
    words = words.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines.text"))).cast("long"))
    words = words.withColumn("by_text", F.when(repeats, F.sort_array(by_text)))
    words = words.withColumn("judged", F.when(repeats, first_of_equals(F.col("by_text"))).otherwise(F.col("judged")))
    lost = F.transform("judged", lambda x, i: F.struct(x["text"].alias("text"), F.when(x["fails"] | (x["menu"] & in_menu(F.col("judged"), i)), x["n"]).otherwise(0).alias("lost")))
    words = words.withColumn("judged", lost)
    following = [F.expr(f"slice(words, {k}, size(words))").alias(f"w{k}") for k in (1, 2, 3)]
    windows = F.slice(F.arrays_zip(*following), 1, F.greatest(F.size("words") - 2, F.lit(0)))
    pairs = F.transform(windows, lambda w, i: F.struct(F.xxhash64(w["w1"], w["w2"], w["w3"]).alias("hash"), i.alias("place")))
    counted = words.select("*", F.sort_array(pairs).alias("pairs")).select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        repeated_words(F.col("pairs")).cast("long").alias("n_repeat_words"),
        F.aggregate("judged", F.lit(0).cast("long"), lambda total, line: total + line["lost"]).alias("n_lost_words"),
        F.array_join(F.transform(F.filter("judged", lambda line: line["lost"] == 0), lambda line: line["text"]), "\n").alias("text"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~failed & (F.col("n_lost_words") <= most_lost * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select(F.col("id").alias(id_column), *counts, failed.alias("base_failed"), kept.alias("kept"), "n_lost_words", "text")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and judge every document line by line."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
