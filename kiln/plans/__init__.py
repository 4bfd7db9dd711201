"""Complete jobs over named tables.

Each public job takes ``(spark, base_dir)`` and reads
``<base_dir>/<table>.parquet``; jobs that persist results write them under a
fresh folder of the session's shared work folder (``spark.checkpoint.dir``)
and return what they wrote.
"""
