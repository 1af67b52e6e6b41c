"""warestar: a dimensional sales warehouse built on Spark DataFrames.

The package lands operational tables with snapshot change detection and
repeatable incremental loads (bronze), cleans them into staging tables
(silver), maintains a star schema with type 2 slowly changing dimensions
(gold), checks the result with data-quality and profiling jobs, and answers
revenue, customer, salesperson, delivery and receivables questions.

Every transformation is a ``DataFrame -> DataFrame`` function; only the
storage helpers in :mod:`warestar.plans.warehouse` and the load jobs write.
"""

__version__ = "0.1.0"
