"""Predefined queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries never modify their inputs. Any tables or reports they write go to a new workspace under the cluster's shared
directory; use `staycast.plans` to run the same jobs on a workspace of your choice. Each module has a companion
`*_sql` module with DuckDB reference SQL for its queries, and the tests compare the two.
"""
