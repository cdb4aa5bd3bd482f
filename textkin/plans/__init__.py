"""Batch jobs.

A job takes a SparkSession and the location of the input tables, and returns a DataFrame. Jobs that persist data
also take ``output``, which defaults to a new scratch folder. Each ``*_sql`` module is a simple, unoptimized DuckDB SQL
reference implementation of the matching job module, and the tests compare the jobs' results against it.
"""
