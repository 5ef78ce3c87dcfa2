"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

The data directory contains the tables in `schemas.INPUT_TABLES` and is read-only. Queries that
write output use a new scratch directory under the cluster's shared directory.
"""
