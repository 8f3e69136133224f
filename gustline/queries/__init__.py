"""Entry points for running each job and report on an archive folder. All take `(spark, archive)`.

These functions only wire the archive's tables to the library. Jobs that persist tables write them
to a new warehouse in the session's scratch space and return the data read back from it. The `sql`
folder holds independent DuckDB SQL reference implementations that the tests compare against.
"""
