"""Predefined queries, each taking a Spark session and a directory of input tables.

Queries write only to scratch storage and never modify the input directory. Each ``*_sql`` module
holds the equivalent DuckDB SQL for its sibling module, which the tests use as a reference.
"""
