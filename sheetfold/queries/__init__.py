"""Predefined queries over a data folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that write output use a new location inside the shared checkpoint folder and return the
stored data. To retain the output, call the job in :mod:`sheetfold.plans` with an explicit location.

Where a result can be specified exactly, ``sql/`` has a reference implementation in DuckDB SQL.
"""
