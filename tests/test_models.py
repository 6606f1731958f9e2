"""Learned models: held-out accuracy and leakage-free history features."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paddock import entrypoints as E
from paddock.plans import inputs as I
from paddock.sources.raw import FeedTables

from .conftest import data_dir


def auc(score: pd.Series, label: pd.Series) -> float:
    ranks = score.rank()
    pos = int(label.sum())
    neg = len(label) - pos
    return (ranks[label == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_retirement_scores_the_second_half_season_with_held_out_auc(spark):
    root = data_dir("sf0.1")
    pred = E.predict_retirement(spark, root)
    assert pred.columns == ["race_id", "driver_id", "p_retire"]
    p = pred.toPandas()
    assert not p.duplicated(["race_id", "driver_id"]).any()
    assert p.p_retire.between(0.0, 1.0).all()
    feeds = FeedTables(spark, root)
    late = I.races(feeds).where(F.col("date") >= F.lit("2024-07-01").cast("date")).select("race_id")
    labels = (
        I.results(feeds).join(late, "race_id", "left_semi")
        .select("race_id", "driver_id", F.col("position").isNull().cast("int").alias("y")).toPandas()
    )
    scored = labels.merge(p, on=["race_id", "driver_id"], how="left")
    assert scored.p_retire.notna().all()  # every result of the scored races gets a score
    assert len(scored) == len(p)
    assert auc(scored.p_retire, scored.y) >= 0.55
