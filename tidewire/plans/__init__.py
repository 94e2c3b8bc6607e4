"""Jobs: each reads the named tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root)`` plus keyword parameters with the defaults
the dashboards and the processing cycle use.
"""
