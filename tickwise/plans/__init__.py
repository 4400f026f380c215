"""End-to-end jobs.  Each public job takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns the result DataFrame (lazily where possible)."""
