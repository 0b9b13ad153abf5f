"""stagekit: stage source tables into a warehouse with Spark.

The package copies application tables into staging targets: it maps source column types to
staging types, cleans text, adds audit columns, replaces or upserts targets, reconciles row counts
before publishing, exchanges headerless delimited files, and runs parameterised Spark SQL jobs.
Every step is a DataFrame transform or a Spark SQL statement, so the work runs on the executors.
"""

from stagekit.context import RunContext

__all__ = ["RunContext"]
__version__ = "0.1.0"
