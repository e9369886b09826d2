"""The business domains and order-table questions, composed from the operators.

Every public function whose first two parameters are ``(spark, data_dir)``
reads the tables it needs from ``data_dir`` and returns a DataFrame.
"""
