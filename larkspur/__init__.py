"""larkspur: Spark-native analytics over news text, parts hierarchies,
university records and two-party chat logs.

Every job is a plain function from DataFrames to a DataFrame (the
``operators`` and ``functions`` packages), composed into named jobs that read
tables from a folder (the ``plans`` package) or from file streams (the
``streaming`` package).  Sources, sinks and the versioned table store live in
``sources``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
