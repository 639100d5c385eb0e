"""Rule-based quality filter whose cut-offs carry a guarantee.

Fixed base rules drop texts that are too short or mostly repeat themselves.
Further rules reject a text when a rate (symbols, capitals, repetition)
reaches a cut-off.  The cut-offs are not guessed: for each stratum (by
default the language) and rule, every cut-off on a grid is tried on labelled
documents.  It is certified when the exact binomial bound shows that it
rejects at most ``max_false_rejection`` of the stratum's good texts.  Both
that rate and the error probability are split over the rules, the latter over
the strata too (Bonferroni), so the guarantee holds for all of them together;
inside one rule a lower cut-off only rejects more, so testing the grid from
the top down needs no further correction.  Of the certified cut-offs the one
that best separates the labels is used.  Where none is certified, or none
gains more from bad texts than it costs in good ones, the rule rejects nothing.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import words_of

PASSAGE = 5  # words of a repeated passage
STEPS = 200  # grid cut-offs between 0 and 1
RULES = ("symbol_rate", "upper_rate", "repeat_rate", "dup_line_rate")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(
    docs: DataFrame, stratum: str = "lang", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Counts and rates of every whole text.

    Returns ``row`` (the document as it came), ``id``, ``stratum`` (null as
    an empty text), ``text_key`` (equal for equal texts), the counts of ``MEASURES`` and the rates of ``RULES``.  A
    null text counts as empty: all its counts and rates are zero.
    """
    none = F.array().cast("array<long>")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        text.alias("text"),
        words_of(text).alias("words"),
    )
    # A passage is known by a 64-bit hash of its words' hashes.
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    starts = F.sequence(F.lit(0), F.size("hashes") - PASSAGE)
    passages = F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(PASSAGE)]))
    rows = rows.withColumn("passages", F.when(F.size("hashes") >= PASSAGE, passages).otherwise(none))
    # Equal passages become neighbours; most texts have none and skip the sort.
    placed = F.array_sort(F.transform("passages", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn(
        "placed", F.when(F.size(F.array_distinct("passages")) < F.size("passages"), placed).otherwise(F.array())
    )
    same = lambda x, k: F.coalesce(F.get("placed", k)["h"] == x["h"], F.lit(False))
    repeated = F.filter("placed", lambda x, k: same(x, k - 1) | same(x, k + 1))
    rows = rows.withColumn("at", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    # Each repeated passage adds its words up to the start of the next one.
    covered = F.transform("at", lambda i, k: F.least(F.lit(PASSAGE), F.coalesce(F.get("at", k + 1) - i, F.lit(PASSAGE))))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "row",
        "id",
        "stratum",
        F.xxhash64("text").alias("text_key"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_upper"),
        lines.alias("lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
    )
    rows = rows.withColumn("n_lines", F.size("lines"))
    rows = rows.withColumn("n_dup_lines", (F.col("n_lines") - F.size(F.array_distinct("lines"))).cast("long"))
    rate = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    measures = F.struct(
        *MEASURES,
        rate("n_symbols", "word_chars").alias("symbol_rate"),
        rate("n_upper", "word_chars").alias("upper_rate"),
        rate("n_repeat_words", "n_words").alias("repeat_rate"),
        rate("n_dup_lines", "n_lines").alias("dup_line_rate"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
    )
    # Generated columns are computed once: a filter on them isn't pushed down and written out over the steps above.
    return rows.select("row", "id", "stratum", "text_key", F.inline(F.array(measures)))


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series eight places further up."""
    x = n + 9.0
    series = (x - 0.5) * F.ln(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return series - F.ln(math.prod((n + float(k) for k in range(2, 9)), start=n + 1.0))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials of probability ``rate``; 1 if
    k is at or above the mean.  At most ``max rate`` false rejections are shown
    with confidence 1 - d exactly when this is at most d (Clopper-Pearson).

    Terms are added downwards from k until they no longer change a double.
    """
    k, n = k.cast("double"), n.cast("double")
    first = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    first = first + k * math.log(rate) + (n - k) * math.log1p(-rate)
    down = F.sequence(F.lit(0), F.least(k, 10 * F.sqrt(n) + 50).cast("int"))
    terms = F.aggregate(
        down,
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct(
            (s["term"] * (k - i) / (n - k + i + 1) * ((1 - rate) / rate)).alias("term"),
            (s["sum"] + s["term"]).alias("sum"),
        ),
        lambda s: s["sum"],
    )
    return F.when(k >= n * rate, 1.0).otherwise(F.exp(first) * terms)


def certified_cutoffs(
    measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.04, error: float = 0.05
) -> DataFrame:
    """One row for each stratum with a certified rule that separates the labels:
    ``stratum`` and a map ``cutoffs`` from rule to cut-off.

    ``labels`` has (id, good); a label that is null or repeated with different
    values is left out.  Only documents that pass the base rules count.  Copies of a
    text in a stratum are one trial, as the bound needs independent ones; it is good if
    any copy is.
    """
    key, good = labels.columns
    labels = labels.groupBy(F.col(key).alias("id")).agg(F.min(good).alias("good"), F.max(good).alias("most"))
    labelled = measured.where("not base_failed").join(labels.where("good = most"), "id")
    labelled = labelled.groupBy("stratum", "text_key").agg(F.max("good").alias("good"), *[F.first(r).alias(r) for r in RULES])
    rates = F.array(*[F.struct(F.lit(r).alias("rule"), F.floor(F.col(r) * STEPS).alias("step")) for r in RULES])
    steps = labelled.select("stratum", "good", F.explode(rates).alias("r")).groupBy("stratum", "r.rule", "r.step")
    steps = steps.agg(F.sum(F.col("good").cast("int")).alias("good"), F.count("*").alias("n"))
    rule = Window.partitionBy("stratum", "rule")
    above = rule.orderBy(F.desc("step"))
    steps = steps.select(
        "stratum",
        "rule",
        (F.col("step") / STEPS).alias("cutoff"),
        F.sum("good").over(above).alias("good_out"),
        F.sum(F.col("n") - F.col("good")).over(above).alias("bad_out"),
        F.sum("good").over(rule).alias("good"),
        F.sum(F.col("n") - F.col("good")).over(rule).alias("bad"),
        (F.row_number().over(above) == 1).cast("int").alias("first"),
    )
    steps = steps.withColumn("strata", F.sum("first").over(Window.partitionBy("rule")))
    shown = binomial_tail(F.col("good_out"), F.col("good"), max_false_rejection / len(RULES))
    gain = F.col("bad_out") / F.col("bad") - 5 * F.col("good_out") / F.col("good")  # a good text lost weighs five times
    certified = steps.where("cutoff > 0 and bad_out > 0 and good > 0").where(
        shown <= error / len(RULES) / F.col("strata")
    )
    certified = certified.where(gain > 0)
    best = certified.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff"))
    return best.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: passes the base rules and stays below every
    certified cut-off of its stratum."""
    judged = measured.join(cutoffs, "stratum", "left")
    over = [F.coalesce(F.col(r) >= F.col("cutoffs")[r], F.lit(False)) for r in RULES]
    kept = ~F.col("base_failed")
    for rejected in over:
        kept = kept & ~rejected
    return judged.withColumn("kept", kept).drop("cutoffs")


def document_verdicts(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for every document, texts left out."""
    measured = measure(docs, **columns).drop("row").checkpoint()
    return judge(measured, certified_cutoffs(measured, labels))


def keep_good_documents(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged.  Texts are measured twice,
    which costs less than moving them."""
    measured = measure(docs, **columns)
    return judge(measured, certified_cutoffs(measured.drop("row"), labels)).where("kept").select("row.*")
