"""tallyframe: DataFrame jobs for logistics reports, record tables, catalogue cleaning,
profiling and regression, page extraction, image classification and period series.

Every job is a function over Spark DataFrames; the heavy work runs as Spark joins,
aggregations, windows and Arrow-batched tasks, so the same code runs on one machine
or a cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
