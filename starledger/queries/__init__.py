"""Built-in queries. Each takes ``(spark, folder)`` and runs one job or report end to end.

The folder contains the input tables described in :mod:`starledger.queries.dataset`. Each query that
writes tables uses its own scratch warehouse, so queries are isolated from each other.
"""
