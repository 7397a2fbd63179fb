"""strata: batch and streaming analytics over raw logs, text corpora, a rating star and folder trees.

Every job is a function from DataFrames to DataFrames (or from a folder of tables to a DataFrame),
written against the DataFrame API so that Catalyst plans it and Spark runs it at any scale.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
