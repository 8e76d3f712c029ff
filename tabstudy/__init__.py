"""tabstudy: a PySpark-native toolkit for profiling, cleaning, encoding and modelling tables.

Every operator takes and returns Spark DataFrames, so the work runs on the cluster:
statistics are single aggregates, joins are size-checked, and only bounded results
(per-column statistics, fitted coefficients, vocabularies under a checked size) reach
the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
