"""Preconfigured queries that run each job on a snapshot folder, called with `(spark, folder)`.

Queries use the default settings, treat the snapshot as read-only and write only under the session's
`spark.checkpoint.dir`. Most have a reference SQL implementation in `sql/` for the tests.
"""
