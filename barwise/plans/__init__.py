"""Named jobs.  Each public job takes ``(spark, data_dir, ...)`` where ``data_dir``
holds the stored tables as ``<name>.parquet``; parameters such as the as-of
date have the production defaults."""
