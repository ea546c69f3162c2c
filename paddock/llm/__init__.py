"""Training-data preparation: cleaning, deduplicating, filtering and tokenising text at scale.

Each module holds one operator on DataFrames.  Operators that need Python work
on whole Arrow batches with numpy; Spark partitions and shuffles the rows.  A
null text counts as an empty one.  Operators that add columns to the given rows
replace a column of the same name, as ``withColumn`` does.
"""
