"""tessera: recommendation, page classification, text similarity, link ranking and
purchase-stream analytics as Spark DataFrame jobs.

Subpackages:

- ``sources``   explicit table schemas, line-format parsers and stream feeds
- ``functions`` Column expressions (splitting, Java string hashing, vector algebra)
- ``operators`` DataFrame -> DataFrame building blocks and small model trainers
- ``plans``     whole jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
- ``streaming`` Structured Streaming jobs over the purchase, point and phrase feeds
"""

__version__ = "0.1.0"
