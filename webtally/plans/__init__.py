"""Query plans: each function takes ``(spark, base_dir)``, reads the landed
tables under ``base_dir`` and returns the result DataFrame of one job."""
