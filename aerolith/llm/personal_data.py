"""Find personal data with built-in column functions and boosted trees written as SQL.

Strict formats (e-mail, IP address, payment card, phone number) always count.
Looser generators propose further spans, which may overlap; trees judge
their format and context, and a threshold calibrated for precision selects.
The trees learn from sentences that this module writes in those formats.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm import boosted_trees

KINDS = ["email", "ip", "card", "phone"]

# Strict formats. Possessive and anchored forms of the plain patterns: the same matches, in linear time and flat stack.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Loose formats: spelled-out e-mail signs, IPv6, cards with other separators, phone numbers without a country.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+])\(?[0-9]{2,4}\)?[\x20./-]{1,2}[0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9])",
}

# What every match of a format holds, in the order (strict, loose). It is quick to look for, and texts without it need no search.
HELD = {
    "email": ("@", r"at[\])]"),
    "ip": (r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", ":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]{0,4}:"),
    "card": (r"[0-9][\x20-]?[0-9]", "[0-9][./_][0-9]{4}[./_][0-9]"),
    "phone": (r"\+[0-9]", r"[0-9]\)?[\x20./-]{1,2}[0-9]{3,4}[\x20.-][0-9]{3}"),
}

CONTEXT = 24
CUES = {
    "email": "mail|contact|write|reach",
    "ip": "ip|host|address|server|login",
    "card": "card|visa|pay|credit|account",
    "phone": "phone|call|tel|mobile|fax|whatsapp",
}
FEATURES = ["length", "digits", "letters", "groups", "brackets", "checksum", "cue", "other_cue", "kind_no"]


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of up to 19 digits; a valid number's is a multiple of 10."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    parts = [F.substring(doubled if i % 2 == 0 else padded, i + 1, 1).cast("int") for i in range(20)]
    return reduce(lambda a, b: a + b, parts)


def matches_of(text: Column, kind: str, strict: bool) -> Column:
    """All matches of a pattern in order, each with the length of the text since the last one and its surroundings."""
    pattern = (STRICT if strict else LOOSE)[kind]
    zipped = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gap"))
    return F.transform(
        F.filter(zipped, lambda m: m["found"].isNotNull()),
        lambda m, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind_no"),
            F.lit(strict).alias("strict"),
            i.alias("nth"),
            m["found"].alias("found"),
            F.length(m["gap"]).alias("gap"),
            F.right(m["gap"], F.lit(CONTEXT)).alias("before"),
        ),
    )


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Every match of every format in ``docs`` (row, id, text), with begin and end in characters; one null match for texts without any."""
    text, no_match = F.col("text"), matches_of(F.lit(""), "ip", True)

    def matches(kind: str, strict: bool) -> Column:
        held = text.rlike(HELD[kind][0 if strict else 1])
        wordy = kind == "email" or (kind == "ip" and not strict)  # may have no digit
        return F.when(held if wordy else F.col("digit") & held, matches_of(text, kind, strict)).otherwise(no_match)

    every = [matches(kind, strict) for kind in KINDS for strict in (True, False)]
    texts = docs.select("row", "id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digit", text.rlike("[0-9]"))
    rows = texts.select("row", "id", F.inline_outer(F.concat(*every))).repartition("row")
    so_far = Window.partitionBy("row", "kind_no", "strict").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return rows.withColumn("end", end).withColumn("begin", F.col("end") - F.length("found"))


def with_features(spans: DataFrame) -> DataFrame:
    """``spans`` with the trees' features of format and context, and ``valid`` for the strict formats."""
    found, digits = F.col("found"), F.regexp_replace("found", "[^0-9]", "")
    n = F.length(digits)
    checksum = F.when((n >= 14) & (n <= 19), luhn_sum(digits) % 10 == 0).otherwise(False)
    cues = [F.lower("before").rlike(rf"\b(?:{c})") for c in CUES.values()]
    own_cue = reduce(lambda a, b: a | b, [(F.col("kind_no") == i) & c for i, c in enumerate(cues)])
    small_parts = found.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$")
    return spans.withColumns(
        {
            "length": F.length(found).cast("double"),
            "digits": n.cast("double"),
            "letters": F.length(F.regexp_replace(found, "[^A-Za-z]", "")).cast("double"),
            "groups": F.size(F.split(found, "[^A-Za-z0-9]+")).cast("double"),
            "brackets": F.length(F.regexp_replace(found, r"[^()\[\]]", "")).cast("double"),
            "checksum": checksum.cast("double"),
            "cue": own_cue.cast("double"),
            "other_cue": (F.lower("before").rlike(r"\b(?:order|version|isbn|date|part|invoice|page|no|time)\b") & ~own_cue).cast("double"),
            "valid": F.col("strict")
            & F.when(F.col("kind_no") == 0, True).when(F.col("kind_no") == 1, small_parts).when(F.col("kind_no") == 2, checksum).otherwise(n.between(10, 15)),
        }
    )


def example_sentences(n: int = 3000, seed: int = 11) -> list[tuple[int, str, int]]:
    """Made-up sentences, each with one span in a loose format: (number, sentence, 1 if the span is personal data)."""
    rng = np.random.default_rng(seed)

    def pick(*options: str) -> str:
        return options[int(rng.integers(0, len(options)))]

    def number(digits: int) -> str:
        return "".join(map(str, rng.integers(0, 10, digits)))

    rows = []
    for i in range(n):
        kind, real = pick(*KINDS), int(rng.random() < 0.5)
        cue = pick(*CUES[kind].split("|")) if real and rng.random() < 0.9 else pick("see", "the", "with", "of")
        if not real:
            cue = pick("order", "version", "date", "part", "invoice", "page", "no", "time", "the", "of")
        if kind == "email":
            span = f"{pick('ann', 'bo.li', 'k.roe7')} {pick('(at)', '[at]')} {pick('mail', 'post')}{pick('.', ' (dot) ', ' [dot] ')}{pick('com', 'org')}" if real else f"{pick('meet', 'look')} (at) {pick('noon', 'home')}. {pick('Then', 'We')}"
        elif kind == "ip":
            span = ":".join(f"{int(x):x}" for x in rng.integers(256, 65536, 8)) if real else ":".join(number(2) for _ in range(4))
        elif kind == "card":
            body = number(15)
            check = next(d for d in "0123456789" if sum(sum(divmod(2 * int(c), 10)) if k % 2 else int(c) for k, c in enumerate((body + d)[::-1])) % 10 == 0)
            digits = body + (check if real else str((int(check) + 1 + int(rng.integers(0, 9))) % 10))
            span = pick(".", "/", "_").join(digits[k : k + 4] for k in range(0, 16, 4))
        else:
            span = f"{pick('(', '')}{number(3)}" + ") " + f"{number(3)}-{number(4)}" if real else f"{number(2)}.{number(3)}.{number(3)}"
            span = span if span.startswith("(") or not real else span.replace(") ", pick("-", " ", "."))
        rows.append((i, f"Please {cue} {span} now", real))
    return rows


def fit_span_trees(spark: SparkSession, precision: float = 0.99) -> tuple[str, float]:
    """The trees as a SQL expression over ``FEATURES``, and the least score that reaches ``precision`` on sentences kept from training."""
    examples = spark.createDataFrame(example_sentences(), "row long, text string, real int")
    spans = with_features(candidate_spans(examples.select("row", F.col("row").alias("id"), "text")).where("found is not null and not strict"))
    rows = spans.join(examples.select("row", "real"), "row").select("row", "real", *FEATURES).orderBy("row", "kind_no", "begin").collect()
    x, y = np.array([[r[f] for f in FEATURES] for r in rows], float), np.array([r.real for r in rows], float)
    held = np.array([r.row % 4 == 0 for r in rows])
    model = boosted_trees.fit(x[~held], y[~held], trees=20, depth=3)
    scores = model.score(x[held])
    right = np.cumsum(y[held][np.argsort(-scores, kind="stable")]) / np.arange(1, held.sum() + 1)
    enough = np.flatnonzero(right >= precision)
    return model.sql(FEATURES), float(np.sort(scores)[::-1][enough[-1]]) if len(enough) else 1.0


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every whole text: one row for each row of ``docs``.

    Returns the id column and ``spans``, an array of (begin, kind_no, end, kind,
    strict) in that order; places count characters, the end is exclusive.
    Strict matches are taken leftmost first for each kind and may overlap those of
    other kinds.  Added spans (``strict`` false) never overlap a strict one.
    Null counts as empty; repeated rows each get their own result.
    """
    trees, threshold = fit_span_trees(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    judged = with_features(candidate_spans(rows)).withColumn("taken", F.col("valid") | (~F.col("strict") & (F.expr(trees) >= threshold)))
    by_place = Window.partitionBy("row").orderBy("begin", "end")
    earlier, later = by_place.rowsBetween(Window.unboundedPreceding, -1), by_place.rowsBetween(1, Window.unboundedFollowing)
    clear = (F.coalesce(F.max(F.when(F.col("valid"), F.col("end"))).over(earlier), F.lit(0)) <= F.col("begin")) & (
        F.coalesce(F.min(F.when(F.col("valid"), F.col("begin"))).over(later), F.col("end")) >= F.col("end")
    )
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind_no") + 1)
    span = F.struct("begin", "kind_no", "end", kind.alias("kind"), "strict")
    kept = judged.withColumn("clear", clear).groupBy("row", "id").agg(F.sort_array(F.collect_list(F.when(F.col("taken") & (F.col("strict") | F.col("clear")), span))).alias("spans"))
    return kept.select(F.col("id").alias(id_column), "spans")


def span_text(spans: Column) -> Column:
    """Spans as kind:begin:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict formats, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    strict = found.withColumn("strict", F.filter("spans", lambda s: s["strict"]))
    counts = [F.expr(f"size(filter(strict, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return strict.select("doc_id", *counts, F.sha2(span_text(F.col("strict")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
