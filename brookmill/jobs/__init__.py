"""The jobs, one package per subject.

In each package ``queries`` runs the jobs over a folder of tables, and ``sql`` states the same results as
DuckDB SQL for the tests, where SQL can. The other modules take DataFrames, topics and paths.
"""
