"""DataFrame-in, DataFrame-out operators for hive readings."""
