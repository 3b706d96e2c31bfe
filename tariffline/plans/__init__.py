"""Jobs: each public ``name(spark, folder)`` reads the stored tables in ``folder``
and returns the job's result as a DataFrame."""
