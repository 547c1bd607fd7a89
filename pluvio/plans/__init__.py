"""Composed jobs. `pluvio.plans.jobs` has one function of (spark, root) per published
query, where `root` is the folder holding the input tables as `<name>.parquet`."""
