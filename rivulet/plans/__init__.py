"""Jobs: each takes a session and the folder holding the tables and returns its result DataFrame.

Oracle SQL beside a job (``*_SQL``) states the same result in DuckDB's dialect over views named
after the tables; the tests compare the two.
"""
