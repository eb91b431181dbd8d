"""Batch jobs grouped by domain. Each package lists its jobs in ``__all__``.

Jobs are called as ``job(spark, source, ...)``, where ``source`` is a directory of staged files, a
``Warehouse`` or a dict of DataFrames. Jobs that write also take a ``target`` directory, which defaults
to a new directory under ``spark.checkpoint.dir``.

Unless documented otherwise, jobs do not validate their input tables. An id is "known" if it
exists in its table.
"""
