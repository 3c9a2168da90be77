"""DataFrame operators.  Each takes DataFrames and column names and returns a
DataFrame (or a fitted ``pyspark.ml`` model); none knows the project tables."""
