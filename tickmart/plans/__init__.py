"""Named queries. Each takes a SparkSession and a data folder, and returns a DataFrame.

Queries pass the input tables to the library's functions. Queries that write use a scratch warehouse
in the cluster's shared folder and never modify the data folder.
"""
