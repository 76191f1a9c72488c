"""Loan-repayment feature engineering and cash-flow forecasting on Apache Spark.

The package turns raw loan tables (loans, first instalments, repayment logs,
borrower profiles, tag snapshots and app events) into per-borrower feature
tables, profiles the portfolio, encodes features, trains repayment-day
classifiers with Spark MLlib and turns their class probabilities into the
amount expected from each loan on each day.

Layout:

* ``sources``   - reading and writing tables (typed reads, versioned commits, text exports)
* ``functions`` - column expressions (labels, day arithmetic, hashing, score arrays)
* ``operators`` - DataFrame-to-DataFrame building blocks (features, joins, encoders, metrics, models)
* ``plans``     - end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``streaming`` - incremental jobs over the event log and profile versions
"""

__version__ = "0.1.0"
