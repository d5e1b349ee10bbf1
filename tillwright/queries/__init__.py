"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Queries that run a job publish its output to scratch space and read the result back. Most queries
have a matching ``..._SQL`` constant with the equivalent DuckDB query; the tests compare their
results.
"""
