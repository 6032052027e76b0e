"""Clickstream analytics and add-to-cart recommendations on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` end-to-end batch jobs and ``streaming`` continuously updated tables.
"""

__version__ = "0.1.0"
