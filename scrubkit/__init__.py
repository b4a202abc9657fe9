"""scrubkit: profile, correct and deduplicate large tables with Spark DataFrames.

Every operator is a function from DataFrames to DataFrames.  Fitting steps
(column-level decisions such as "is this a date column?") return a handful of
numbers or booleans to the driver; rows never pass through it.
"""

__version__ = "0.1.0"
