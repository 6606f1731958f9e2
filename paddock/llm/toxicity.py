"""Toxicity scores from boosted trees over a few dense features, calibrated to probabilities.

The lexicon is learned: words and word beginnings that labelled toxic texts use and others
don't, so that inflected or joined forms in any language count too. Features are densities of
lexicon words (plain and obfuscated), their nearness to second-person words, and the shares of
capitals, exclamation marks and words with digits or symbols inside. Gradient-boosted trees
score them and an isotonic regression turns the trees' output into a probability.

Null and empty texts get the score of a text without any feature. Repeated rows are scored
alike. Without labels of both kinds every score is 0. Further columns stay untouched.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, staged, word_hashes

#: The model is fitted on at most this many labelled documents, taken in the order of a hash of their ids.
TRAINING_ROWS = 20_000
TOXIC_FROM = 0.7
SECOND_PERSON = re.compile(r" (?:you|your|yours|youre|u|ur|tu|toi|te|vous|votre|vos|du|dich|dir|dein|deine|sie|ihr|usted|ustedes|ti|su|tus) ")
FEATURES = ("lexicon", "lexicon_hits", "obfuscated", "second_person", "capitals", "exclamations", "mixed_words")
#: Digits and symbols that stand for letters.
LOOKALIKES = bytes.maketrans(b"013457@$!|", b"oleastasil")
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
SPACED = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
INSIDE = re.compile(rb"[A-Za-z][0-9@$*!]+[A-Za-z]")
#: A character that could stand for a letter, next to one.
DISGUISED = re.compile(rb"[A-Za-z\x80-\xff][013457@$!|]|[013457@$!|][A-Za-z\x80-\xff]")
CHAR_KINDS = np.zeros(256, np.uint8)
CHAR_KINDS[65:91] = 1
CHAR_KINDS[97:123] = 2
CHAR_KINDS[33] = 3


def spaced(text: bytes) -> str:
    """Words between single blanks or more, without punctuation."""
    return " " + text.translate(SPACED).decode("utf-8", "replace") + " "


def stems(text: str) -> set[str]:
    """Lexicon entries that a text could support: whole words, and word beginnings of four to six letters."""
    words = set(spaced(text.lower().encode("utf-8", "replace")).split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:k]}" for w in words for k in (4, 5, 6) if len(w) >= k}


def likeness(text: str | None) -> int:
    """The smallest hash of a text's long words, which most near copies of the text share."""
    long_words = " ".join(w for w in (text or "").split() if len(w) > 8)
    return int(word_hashes(long_words or "".join((text or "-").split())).min(initial=2**64 - 1).view(np.int64))


def learned_lexicon(labelled: DataFrame) -> list[str]:
    """Entries that occur in five or more labelled texts, nearly all of them toxic. Near copies count once."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total, toxic = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                found = stems(text or "")
                total.update(found)
                if label:
                    toxic.update(found)
            if total:
                yield pd.DataFrame({"entry": list(total), "toxic": [toxic[e] for e in total], "n": list(total.values())})

    @F.pandas_udf("long")
    def like(texts: pd.Series) -> pd.Series:
        return texts.map(likeness)

    one_each = labelled.select("text", "toxic", like("text").alias("like")).dropDuplicates(["like"])
    counts = one_each.select("text", "toxic").mapInPandas(counted, "entry string, toxic long, n long")
    found = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    entries = {r.entry for r in found.where("toxic >= 5 and toxic >= 0.95 * n").select("entry").collect()}
    return sorted(e for e in entries if not any(e[:k] in entries for k in range(5, len(e))))


def feature_column(lexicon: list[str], text: Column) -> Column:
    """A struct of the dense features of a text."""

    @F.pandas_udf(", ".join(f"{f} double" for f in FEATURES))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for entry in lexicon:
            automaton.add_word(entry, len(entry))
        if lexicon:
            automaton.make_automaton()

        def hits(text: str) -> list[int]:
            return [at for at, _ in automaton.iter(text)] if lexicon else []

        def of(text: str | None) -> tuple[float, ...]:
            raw = (text or "").encode("utf-8", "replace")
            lowered = (text or "").lower().encode("utf-8", "replace")
            plain = spaced(lowered)
            n = max(len(raw.split()), 1)
            found = hits(plain)
            mixed = len(INSIDE.findall(raw))
            # Places are compared, as a plain word before an exclamation mark may be found in the plain text only.
            hidden = len(set(hits(spaced(lowered.translate(LOOKALIKES)))) - set(found)) if DISGUISED.search(raw) else 0
            near = sum(1 for at in found if SECOND_PERSON.search(plain, max(at - 40, 0), at + 40))
            kinds = np.bincount(CHAR_KINDS[np.frombuffer(raw, np.uint8)], minlength=4)
            letters = max(kinds[1] + kinds[2], 1)
            return len(found) / n, len(found), hidden, near, kinds[1] / letters, kinds[3] / n, mixed / n

        for texts in batches:
            yield pd.DataFrame([of(t) for t in texts], columns=FEATURES, dtype=float)

    return measured(text)


class ToxicityModel:
    """A learned lexicon, boosted trees and their calibration."""

    def __init__(self, labelled: DataFrame, seed: int = 7):
        """``labelled``: rows of ``text`` and ``toxic`` (0 or 1), of which at most ``TRAINING_ROWS`` are given."""
        rows = staged(labelled.where("toxic is not null").withColumn("part", F.pmod(F.xxhash64("text"), F.lit(10))), "labelled-texts")
        self.lexicon = learned_lexicon(rows.where("part < 6"))
        self.assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
        self.trees = self.calibration = None
        features = rows.where("part >= 6").select("part", F.col("toxic").cast("double").alias("label"), feature_column(self.lexicon, F.col("text")).alias("f"))
        points = staged(features.select("part", "label", "f.*"), "toxicity-features")
        fitting, held = points.where("part < 8"), points.where("part >= 8")
        if fitting.select("label").distinct().count() < 2 or held.isEmpty():
            return
        self.trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=15, maxDepth=3, seed=seed).fit(self.assembler.transform(fitting.coalesce(2)))
        self.calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(self._raw(held.coalesce(2)))

    def _raw(self, points: DataFrame) -> DataFrame:
        return self.trees.transform(self.assembler.transform(points)).withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """A struct ``doc`` of each row's own columns, and its ``score`` from 0 to 1."""
        points = docs.select(F.struct("*").alias("doc")).select("doc", feature_column(self.lexicon, F.col("doc")[text]).alias("f")).select("doc", "f.*")
        if self.trees is None:
            return points.select("doc", F.lit(0.0).alias("score"))
        score = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
        return self.calibration.transform(self._raw(points).select("doc", "raw")).select("doc", score.alias("score"))


def held_out(doc_id: Column) -> Column:
    """True for the third of ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fitted_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the labelled documents outside the held-out third. A document counts as toxic if any of its labels says so."""
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = staged(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS), "chosen-labels")
    return ToxicityModel(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, with all their columns, that score below the bar."""
    return model.score(docs).where(F.col("score") < TOXIC_FROM).select("doc.*")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The score of every row of ``documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = fitted_model(docs, read_table(spark, root, "labels")).score(docs)
    doc_id = F.col("doc.doc_id")
    return scored.select(doc_id, held_out(doc_id).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
