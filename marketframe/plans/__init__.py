"""One job per query: ``job(spark, base)`` reads the stored tables under ``base`` and
returns the result, with the option-signal system's default parameters. Each module also
holds DuckDB check SQL for the jobs SQL can state."""
