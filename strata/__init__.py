"""strata: layered (bronze, silver, gold) lakehouse jobs on Apache Spark.

Subpackages:

* ``functions`` - column expressions (money, calendar, code labels)
* ``sources``   - declared schemas, readers and writers of tables and files
* ``operators`` - DataFrame-to-DataFrame transforms (cleaning, reports, checks, SCD, ...)
* ``plans``     - jobs over a folder of input tables, each returning a DataFrame
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""
