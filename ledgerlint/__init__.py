"""ledgerlint: ERP data-quality, compliance and monitoring jobs on Spark.

Every job is a function of DataFrames (operators) or of a folder of tables
(plans). The work runs as Spark DataFrame plans: scans with pushed-down
filters, projections of built-in expressions, joins, aggregations, windows
and Structured Streaming state.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
