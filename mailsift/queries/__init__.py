"""Predefined jobs and reports. Each takes (spark, data_dir) and returns a DataFrame.

`data_dir` contains the input tables as <name>.parquet. Jobs that write output use a new directory
under the cluster's shared directory and return the data read back from it. To keep the outputs or
use different options and rules, call the underlying plans and operators directly.
"""
