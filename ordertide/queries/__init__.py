"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that persist tables write to
a new directory under ``spark.checkpoint.dir`` and return the data read back from it. Monetary
values use exact decimals and are cast to double only in the returned DataFrame.

Each module has a ``<module>_sql`` counterpart in DuckDB SQL; the tests compare their results.
"""
