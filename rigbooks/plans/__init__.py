"""Batch jobs that read tables from ``data_dir``, apply operators and return the result.

Jobs that write files also accept ``out_dir`` and return their output as read back from it.
If ``out_dir`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
