"""wellspark: consolidation and analytics of monthly well-production data on Spark.

Entry points: `wellspark.jobs` (one function per output table, taking
(spark, folder)), `wellspark.plans.run.run_all_outputs` (the scheduled run) and
`python -m wellspark` (the same from a shell).
"""

__version__ = "0.1.0"
