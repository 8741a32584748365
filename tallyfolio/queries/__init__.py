"""Built-in queries and jobs. Each is a function that takes a SparkSession and the input data directory.

Each query group includes ``.sql`` files with independent reference implementations in DuckDB SQL.
"""
