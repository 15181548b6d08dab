"""End-to-end plans: the report, the daily run, and every job as a function of (spark, source_dir)."""
