"""Ready-made analyses. Each takes a session and the input folder, and publishes nothing.

Beside each module, `*_sql.py` states its results once more in plain DuckDB SQL, which the tests
compare them with.
"""
