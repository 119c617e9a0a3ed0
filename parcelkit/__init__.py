"""parcelkit: parcel-shipment analytics on Apache Spark.

The library turns raw, appended load logs of shipments, scans, customers,
locations, fleet and weather into a cleaned staging layer, a star schema
(two facts, four dimensions and a calendar), feature tables for customer,
lane and delivery models, data-quality results, profiles and serving
lookups.  Every job is a composition of DataFrame operations so Catalyst
plans it and the cluster runs it; nothing is collected to the driver.

Layout
------
functions   Column expressions: text folding, ladders, whole-hour and
            UTC-day arithmetic, rounding, surrogate keys, lookup maps.
sources     Raw table schemas and readers, landed-file loads, exports and
            the versioned table store used for atomic replacement.
operators   Reusable relational building blocks: newest-row dedup, scan
            lag, dimension lookups, upserts, check results, profiles.
plans       The jobs themselves: staging, warehouse, features, serving,
            quality, profiling, operations reports and per-row rules.
streaming   Structured Streaming landings and merges for scan messages
            and landed scan files.
jobs        One entry per job taking (spark, source_dir), reading the raw
            tables from a folder of Parquet files.
"""

__version__ = "0.1.0"
