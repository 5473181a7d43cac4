"""recordflow: table-to-table batch and streaming jobs on Spark DataFrames.

Records arrive in batches, are deduplicated, parsed and validated; clean rows go to a
partitioned table and failures become rows of a reject table instead of stopping the job.
Operators are plain functions from DataFrame to DataFrame built on Spark's public API, so
Catalyst plans every step.
"""

__version__ = "0.1.0"
