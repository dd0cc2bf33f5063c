"""Ready-to-run queries: functions that take ``(spark, data_dir)``, run one job or report and return its result.

``data_dir`` contains the Parquet tables described in ``tallymart.queries.inputs``. Queries that write tables use
a new database in the cluster's shared directory and never modify their input. Each module has a ``<name>_sql``
counterpart with reference queries in DuckDB SQL, which the tests compare results against.
"""
