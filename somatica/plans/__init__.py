"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)``, reads the
input tables it needs from ``<tables_dir>/<table>.parquet`` and returns a
DataFrame; jobs that persist results write them below a fresh run folder in
the session's checkpoint root."""
