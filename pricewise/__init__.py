"""Spark-native price modelling over property sales records.

Subpackages:

* ``sources``    readers and writers: CSV landing, Parquet tables, model files
* ``functions``  column expressions: dates, postcodes, errors, keyed hashing
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      jobs that read a folder of tables and return a result
* ``streaming``  continuous ingestion and change application
"""

__version__ = "0.1.0"
