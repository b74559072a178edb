"""Trade surveillance and market analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` pure DataFrame transformations, ``sources`` readers and
table storage, ``jobs`` and ``streaming`` the pipelines that write tables, and ``plans`` predefined queries over a
directory of raw tables.
"""

__version__ = "0.1.0"
