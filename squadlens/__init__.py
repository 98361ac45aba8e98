"""squadlens: football workload and injury-risk analytics on Apache Spark.

The package is a set of DataFrame functions and Spark ML pipelines:

* ``sources``   - reading the stored tables and raw extracts, and writing results.
* ``functions`` - column expressions: score formulas, ladders, name and date parsing,
  keyed random draws.
* ``operators`` - reusable distributed building blocks that Spark lacks as one call:
  exact ranks and quantiles without single-task windows, tree Shapley values.
* ``plans``     - the analytical jobs (workload, injuries, quality, features, model,
  evaluation). Every job takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - continuous ingestion of injury reports.
"""

__version__ = "0.1.0"
