"""Built-in plans: functions that take ``(spark, data_dir)`` and run one job over a directory of tables.

The tables are defined in ``spendlake.sources.dataset``. Plans never write to the data directory. Those that
publish output write it to a new working directory in the shared workspace and return the published data.

Plans whose result can be expressed in SQL have a DuckDB query of the same name alongside them.
"""
