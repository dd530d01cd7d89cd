"""Query plans: each function reads the tables under a root folder and returns a DataFrame.

Every plan takes ``(spark, root)`` plus keyword parameters. ``as_of=None``
means no time window: the plan runs over the whole history of its tables.
"""
