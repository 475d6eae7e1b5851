"""triplake: a Spark batch and streaming pipeline for monthly taxi-trip files.

Layers: monthly feed files land in a raw layer (one Parquet dataset per
service, partitioned by file month); a refine job harmonises both services,
applies the quality filter and writes one partitioned refined table; publish
jobs recompute the trusted indicator tables. Reports and audits read the
refined trips; streaming jobs keep the same results current as files arrive.
"""

__version__ = "0.1.0"
