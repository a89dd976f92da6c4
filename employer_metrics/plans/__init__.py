"""Jobs: each reads the tables from a folder and runs one analysis with its standard parameters.

Every job is a function of ``(spark, tables_dir)`` returning a DataFrame. Next
to each job whose result can be stated exactly stands a ``*_SQL`` constant
that states the same result for DuckDB over the same tables, used to check
the job.
"""
