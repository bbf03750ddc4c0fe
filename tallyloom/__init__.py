"""Product and business analytics on Apache Spark.

``functions`` builds column expressions, ``operators`` and ``models`` transform DataFrames,
``sources`` reads and writes tables, ``plans`` contains the runnable reports and jobs, and
``streaming`` incrementally updates stored tables from streams.
"""

__version__ = "0.1.0"
