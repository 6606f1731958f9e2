"""paddock: incremental lakehouse loading and racing analytics on Spark.

Raw landing feeds (CSV / JSON text, or Parquet feeds carrying a ``batch_date``)
are loaded into a typed, audit-stamped raw layer (``bronze``), conformed into
snapshot dimensions and keyed facts (``silver``) through deduplication and
partition-scoped upserts, and published as marts (``gold``) built from star
joins, conditional aggregates and rankings.

Every job is a plain DataFrame function planned by Catalyst; the package needs
nothing beyond Spark itself.
"""

__version__ = "0.1.0"
