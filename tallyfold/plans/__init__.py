"""Named queries over the tables of a folder: ``query(spark, folder) -> DataFrame``.

Each module binds operators to input tables and carries, next to each query,
DuckDB SQL stating the same result over views named after the tables (used by
the test suite as an independent check).
"""
