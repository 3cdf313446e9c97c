"""Complete jobs over the intake tables.

Each job comes in two forms: a function of DataFrames (and parameters) that
does the work, and a function of ``(spark, root)`` that reads the tables from
the folder ``root`` and runs it.  Constants of the original console programs
(quotas of 10 and 6, thresholds 50, 10-20 and 40 kg, grade bands, ballot codes)
are defaults of the DataFrame functions.

Modules ending in ``_sql`` hold DuckDB SQL stating what each job returns, used
by the test-suite as an independent check.
"""
