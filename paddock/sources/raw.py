"""Access to raw feed deliveries.

A *feed table* holds every row a feed ever delivered, each tagged with the
``batch_date`` of its landing folder. Feed tables are read from Parquet (one
dataset per feed under a root folder) or assembled from landing text files
(:mod:`paddock.sources.landing`). Everything downstream only needs the
DataFrames, so both origins feed the same jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.feeds import BATCH_COL, FEED_ORDER, FEEDS


@dataclass
class FeedTables:
    """The raw deliveries of the eight feeds, read lazily from ``root``."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def feed(self, name: str) -> DataFrame:
        """All deliveries of one feed, declared columns first, then ``batch_date``."""
        if name not in self._cache:
            spec = FEEDS[name]
            df = self.spark.read.parquet(f"{self.root}/{name}.parquet")
            self._cache[name] = df.select(*spec.columns, BATCH_COL)
        return self._cache[name]

    def batch(self, name: str, batch: str) -> DataFrame:
        """Rows of one feed delivered in one landing batch (pushed down to the scan)."""
        return self.feed(name).where(F.col(BATCH_COL) == F.lit(batch))

    def through(self, name: str, batch: str | None) -> DataFrame:
        """Rows delivered in batches up to and including ``batch`` (all when None)."""
        df = self.feed(name)
        return df if batch is None else df.where(F.col(BATCH_COL) <= F.lit(batch))

    def batch_dates(self) -> DataFrame:
        """Distinct landing batch dates over all feeds (one row each, small)."""
        dates = None
        for name in FEED_ORDER:
            d = self.feed(name).select(BATCH_COL).distinct()
            dates = d if dates is None else dates.union(d)
        return dates.distinct()

    def batch_list(self) -> list[str]:
        """Sorted landing batch dates. Bounded by the calendar (one per day at most)."""
        if "_batches" not in self.__dict__:
            self.__dict__["_batches"] = sorted(r[0] for r in self.batch_dates().collect())
        return list(self.__dict__["_batches"])

    def last_batch(self) -> str:
        return self.batch_list()[-1]
