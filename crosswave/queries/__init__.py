"""Ready-to-run queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write data use a scratch directory and return the data read back from it; use `crosswave.plans` to
write to your own output path. A `*_sql` module next to a query provides an equivalent DuckDB SQL query, which
the tests use as a reference implementation.
"""
