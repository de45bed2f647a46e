"""Audit and clean large tables on Spark.

Given any Spark DataFrame (or a folder of uploaded CSV files), the library
profiles its columns, finds missing values, duplicates, wrong types,
inconsistent text, outliers and correlated features, measures drift against a
baseline table, scores the table from 0 to 100, and produces a cleaned copy.
Every check is a function from DataFrames to a DataFrame.
"""
