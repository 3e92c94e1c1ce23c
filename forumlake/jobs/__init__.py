"""Entry points that run the operators on a data directory.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write also
take ``out_dir``, manage it as a :class:`forumlake.Store`, and return the written data. Reuse the
same ``out_dir`` to resume or run incrementally. If it is omitted, the job writes to a new
directory under ``spark.checkpoint.dir``.
"""
