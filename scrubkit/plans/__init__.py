"""Jobs over a folder of named tables: each takes ``(spark, folder)`` and returns a DataFrame."""
