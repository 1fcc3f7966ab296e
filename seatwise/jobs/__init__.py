"""Ready-to-run jobs: one function per question, each taking (spark, data_dir).

``data_dir`` is a folder holding ``booking``, ``company``, ``users`` and
``upload_lines`` Parquet tables. Jobs that write (loads, exports, streams) place
their output under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is a shared file system.
"""
