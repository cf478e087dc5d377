"""Named jobs. Each takes ``(spark, base)``, where ``base`` is the folder
holding the logs and price tables as ``{base}/{table}.parquet``, and returns
a lazy DataFrame."""
