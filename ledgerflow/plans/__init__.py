"""Named queries and end-to-end jobs, each a function of ``(spark, tables_dir)``."""
