"""apiary: hive-sensor feature engineering and colony-strength classification on Spark.

The library turns raw hive readings into validated feature tables and random-forest
predictions.  Every operator takes and returns Spark DataFrames; fitted state is stored
as tables, never collected, so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions`` - column expressions (null handling, flags, clipping, hashing, metrics).
* ``sources``   - table loading, raw CSV lines, JSON scoring records, stored state and models.
* ``operators`` - data-quality checks, imputation, per-sensor statistics, joins, quantiles,
  filters, splits, the forest and its metrics.
* ``plans``     - end-to-end compositions: feature fit/apply, training, evaluation, scoring.
* ``streaming`` - Structured Streaming ingestion and scoring with checkpointed progress.
* ``jobs``      - one function per named job over a folder of Parquet tables.
"""

__version__ = "0.1.0"
