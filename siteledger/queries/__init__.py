"""Ready-made queries: functions of a session and a folder of Parquet tables.

Each binds an operator or job to the tables with standard parameters. Those that write do so in a
scratch folder; call the job itself to choose where. Beside each module, ``<module>_sql`` states
the same results in plain DuckDB SQL, without the rewrites made for scale, and the tests compare
the two.
"""
