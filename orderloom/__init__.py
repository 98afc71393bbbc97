"""orderloom: retail order analytics, repairs and data-quality checks on Spark.

Every operator takes and returns DataFrames. Reports, repairs and quality rules are
declared with Spark's own expressions so Catalyst can prune, push down and fuse them;
jobs in :mod:`orderloom.jobs` wire them to Parquet folders.
"""

__version__ = "0.1.0"
