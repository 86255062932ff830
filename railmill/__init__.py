"""Railway reports, loads, audits, streams and forecasts as Apache Spark jobs.

Every job is a function ``job(spark, source, **options)`` that returns a DataFrame. ``source``
is the directory containing the twelve raw tables, a mapping of table names to DataFrames, or a
:class:`~railmill.sources.railway.Railway`.
"""

__version__ = "0.1.0"
