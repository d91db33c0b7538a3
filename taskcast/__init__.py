"""taskcast: completion-time estimation for computing tasks on Apache Spark.

The library reads task records, derives per-group run-time thresholds, trains
tree-ensemble duration models, scores open tasks into completion-time
estimates (ETAs), publishes them as messages and backtests stored estimates.
Everything is expressed with DataFrames, Spark SQL, Structured Streaming and
``pyspark.ml``; no session is created on import.
"""

__version__ = "0.1.0"
