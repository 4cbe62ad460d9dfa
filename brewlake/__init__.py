"""brewlake: a medallion (bronze, silver, gold) lake for a paginated brewery directory, on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can prune, push down and pre-aggregate.  Batches of many
runs are processed in one plan, keyed by ``run_id``.
"""

__version__ = "0.1.0"
