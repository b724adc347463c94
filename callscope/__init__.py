"""callscope: recorded-call analytics on Apache Spark.

The package turns diarized speech segments, call recordings and a call
registry into per-segment emotion labels, per-call language-model insights
and the reports that combine them.  Every operator is a function from
DataFrames to DataFrames (or Columns to Columns); only the jobs in
``callscope.plans`` and ``callscope.streaming`` write tables.
"""

__all__ = ["session", "schemas"]
