"""Jobs and reports by subject area. Each takes a SparkSession and the input directory and returns a DataFrame.

Each subpackage includes `.sql` files with equivalent queries in plain DuckDB SQL.
"""
