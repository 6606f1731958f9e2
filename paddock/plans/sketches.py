"""Approximate aggregates: distinct counts, quantiles and frequent values.

All are mergeable, fixed-size summaries computed with partial (map-side)
aggregation, so a circuit or status holding a third of all rows costs one
small sketch per task rather than a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: HyperLogLog register-count exponent: 2**14 registers, about 0.8% standard error;
#: small cardinalities are counted exactly (the sketch keeps a list of hashes).
HLL_LG_K = 14
#: Rank accuracy of the quantile sketch (rank error about 1 / QUANTILE_ACCURACY).
QUANTILE_ACCURACY = 10_000
#: A status is frequent from this share of all rows on.
FREQUENT_SHARE = 0.01


def _laps_at_circuits(laps: DataFrame, races: DataFrame) -> DataFrame:
    return laps.join(races.where(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id"), "race_id")


def approx_distinct_drivers_per_circuit(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Estimated number of distinct drivers who set a lap at each circuit (HLL sketch)."""
    j = _laps_at_circuits(laps, races)
    return j.groupBy("circuit_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("driver_id"), F.lit(HLL_LG_K))).alias("drivers")
    )


def approx_lap_time_quantiles(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap time per circuit, with the exact lap count."""
    j = _laps_at_circuits(laps.where(F.col("milliseconds").isNotNull()), races)
    q = F.percentile_approx("milliseconds", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    out = j.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
    return out.select(
        "circuit_id", "laps",
        F.col("_q")[0].cast("int").alias("p10_ms"),
        F.col("_q")[1].cast("int").alias("p50_ms"),
        F.col("_q")[2].cast("int").alias("p90_ms"),
    )


def approx_frequent_statuses(results_raw: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Finishing statuses making up at least ``share`` of delivered result rows.

    Status codes are few, so per-status counts are a tiny partial aggregate:
    the counts are exact, which is within any approximation bound, at the cost
    of one map-side combined shuffle of (status, count) pairs.
    """
    counts = results_raw.groupBy(F.col("statusId").alias("status_id")).agg(F.count(F.lit(1)).alias("approx_count"))
    # The per-status table is tiny, so the grand total (NULL statuses included) is a window over it.
    with_total = counts.withColumn("_n", F.sum("approx_count").over(Window.partitionBy()))
    return with_total.where(
        F.col("status_id").isNotNull() & (F.col("approx_count") >= F.lit(share) * F.col("_n"))
    ).select("status_id", "approx_count")
