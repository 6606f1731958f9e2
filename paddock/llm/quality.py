"""Quality rules for documents, judged together with the domain that they come from.

Each document is measured in one pass. Failures of the rules are counted by domain, and each
domain's failure rate is shrunk towards the rate of all domains with a beta prior fitted to
the domains themselves, so that a domain with three documents is not judged by three documents.
A document that breaks a rule is dropped wherever it comes from, and every document of a domain
that mostly fails is dropped with it.

Null texts count as empty, a null domain is a domain of its own, and repeated rows are judged
alike. Whatever further columns the documents have stays untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import let, lookup_join, read_table, staged

SPACE = "[ \\t-\\r]+"
WINDOW = 8
#: Words of a text in which fewer than this many words stand on their own cannot be judged.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A domain whose shrunk failure rate of any one rule is above this loses all documents.
REJECTED_RATE = 0.6
RULES = ("word_length", "symbols", "repeated_lines", "capitals")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more in the same text."""

    def covered(pairs: Column) -> Column:
        same = lambda i, j: F.get(pairs, i)["h"].eqNullSafe(F.get(pairs, j)["h"])
        starts = F.sort_array(
            F.transform(
                F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: same(i, i - 1) | same(i, i + 1)),
                lambda i: F.get(pairs, i)["at"],
            )
        )
        first = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        step = lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(WINDOW), at - a["last"])).alias("n"))
        return F.aggregate(starts, first, step, lambda a: a["n"])

    def of_windows(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(pairs, covered))

    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return let(F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])), of_windows)

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes))


def measures(text: Column) -> Column:
    """A struct of what the rules need to know about a text."""
    text = F.coalesce(text, F.lit(""))
    count = lambda chars: F.length(text) - F.length(F.regexp_replace(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, SPACE, "")) > 0)
    by_words = let(
        F.array_remove(F.split(text, SPACE), ""),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).cast("long").alias("n_repeat_words")),
    )
    by_lines = let(
        lines,
        lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")),
    )
    by_chars = F.struct(
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        count("[#*$%&|<>]+").cast("long").alias("n_symbols"),
        count("[A-Z]+").cast("long").alias("n_capitals"),
    )
    return F.struct(by_words.alias("words"), by_lines.alias("lines"), by_chars.alias("chars"))


def judged(docs: DataFrame, text: str = "text", domain: str = "source") -> DataFrame:
    """For each document a struct ``doc`` of its own columns, and its measures, base failure and ``failed`` rules."""
    measured = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.coalesce(F.col("doc")[domain].cast("string"), F.lit("")).alias("domain"), measures(F.col("doc")[text]).alias("m")
    )
    flat = measured.select("doc", "domain", "m.words.*", "m.lines.*", "m.chars.*")
    n = F.greatest(F.col("n_words"), F.lit(1))
    failed = {
        "word_length": ~(F.col("word_chars") / n).between(2, 14),
        "symbols": F.col("n_symbols") > 0.1 * n,
        "repeated_lines": F.col("n_dup_lines") > 0.3 * F.col("n_lines"),
        "capitals": F.col("n_capitals") > 0.3 * F.col("word_chars"),
    }
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return flat.withColumns({"base_failed": base, "failed": F.struct(*[failed[r].alias(r) for r in RULES])})


def domain_rates(documents: DataFrame) -> DataFrame:
    """The shrunk failure rate of each rule for each domain.

    The prior's mean and weight come from the spread of the domains' own rates (method of
    moments): the more alike the domains are, the more a single one is pulled to the mean.
    """
    counts = staged(
        documents.groupBy("domain").agg(F.count("*").alias("n"), *[F.sum(F.col("failed")[r].cast("long")).alias(r) for r in RULES]),
        "domain-failures",
    )
    moments = counts.agg(
        F.sum("n").alias("n"),
        F.avg(1 / F.col("n")).alias("noise"),
        *[F.sum(r).alias(f"{r}_sum") for r in RULES],
        *[F.var_pop(F.col(r) / F.col("n")).alias(f"{r}_var") for r in RULES],
    ).first()
    rates = []
    for r in RULES:
        mean = ((moments[f"{r}_sum"] or 0) + 0.5) / ((moments["n"] or 0) + 1)
        spread = mean * (1 - mean)
        between = max((moments[f"{r}_var"] or 0) - spread * (moments["noise"] or 0), spread / 10_000)
        weight = max(spread / between - 1, 1)
        rates.append(((F.col(r) + mean * weight) / (F.col("n") + weight)).alias(r))
    return counts.select("domain", F.struct(*rates).alias("rates"))


def with_verdicts(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``kept`` to judged documents by their own failures and their domain's rates."""
    rejected = F.greatest(*[F.col("rates")[r] for r in RULES]) > REJECTED_RATE
    bad = F.col("base_failed") | rejected
    for r in RULES:
        bad = bad | F.col("failed")[r]
    return lookup_join(documents, rates, ["domain"]).withColumns({"domain_rejected": rejected, "kept": ~bad})


def keep_good_documents(docs: DataFrame, text: str = "text", domain: str = "source") -> DataFrame:
    """The documents, with all their columns, that pass the rules. An empty table stays empty."""
    documents = judged(docs, text, domain)
    return with_verdicts(documents, domain_rates(documents)).where("kept").select("doc.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document: one row for each row of ``documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    narrow = judged(docs).select(F.struct("doc.doc_id").alias("doc"), *judged(docs).columns[1:])
    documents = staged(narrow, "document-measures")
    return with_verdicts(documents, domain_rates(documents)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("domain").alias("source"), "failed", "rates", "domain_rejected",
    )
