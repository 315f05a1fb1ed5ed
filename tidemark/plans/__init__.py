"""Reports and jobs.  Each public ``*_report``/``*_job`` takes DataFrames and
parameters; each ``run_*`` function takes ``(spark, tables_dir)``, reads the
named Parquet tables from that folder and returns the result DataFrame."""
