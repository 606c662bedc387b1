"""Job entry points: each takes a Spark session and a folder of Parquet tables.

A job reads the tables it needs with their fixed schemas, runs one library
operator, writes its result where the operator produces a table, and returns
the result as a DataFrame.
"""
