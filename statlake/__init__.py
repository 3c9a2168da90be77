"""statlake: statistics, data preparation and supervised learning on Spark.

Every operator takes and returns Spark DataFrames (or fitted ``pyspark.ml``
models) and is written with built-in Spark SQL expressions, so the work runs
on the executors and Catalyst can push filters and prune columns.

Sub-packages:

* ``sources``    -- table reading and writing, raw-line parsers (LIBSVM, CSV)
* ``functions``  -- column-level helpers: seeded random draws, text
                    normalisation, distribution functions
* ``operators``  -- DataFrame operators: relational steps, missing values,
                    sampling, statistics, matrices, features, outliers,
                    evaluation and model training
* ``plans``      -- the named jobs that bind operators to the project tables
* ``streaming``  -- Structured Streaming jobs over the commission feed and the
                    delivered community CSV files
"""

__version__ = "0.1.0"
