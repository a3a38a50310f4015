"""claimsight: warranty-claim fraud analytics on Apache Spark.

Profiling, validation and cleaning of claim data; fraud reports over the claim
ledger; feature preparation, resampling and splitting; model training and
evaluation with Spark ML; and batch or streaming scoring of new claims.
Every job is a function from DataFrames (or a table folder) to a DataFrame, so
Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
