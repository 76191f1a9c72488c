"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named after the raw tables
(``listing_info.parquet``, ``loan_train.parquet`` and so on).
"""
