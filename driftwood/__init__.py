"""driftwood: tabular classification data work on Spark.

Loading and profiling client tables, deriving features, exact reproducible samples and
stratified splits, boosted-tree training and scoring with MLlib, evaluation metrics and curves,
feature attributions, table perturbation for robustness tests, and drift and quality monitoring
between a baseline and current data. Operators take and return DataFrames.
"""

__version__ = "0.1.0"
