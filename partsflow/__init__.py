"""partsflow: Spark analytics for a parts distributor's ERP data.

The package turns raw ERP extracts (document headers and lines, partners,
products, book and warehouse stock, commitments, quotations, receipts) into
a Parquet lake and into sales, purchasing, stock, commitment, forecasting,
anomaly, segmentation and text-retrieval results.  Everything is expressed
as lazy Spark DataFrame plans:

* ``partsflow.sources``   reading and writing tables, CSV/JSON, envelopes, text files
* ``partsflow.functions`` column expressions (timestamps, Brazilian formatting, cleaning)
* ``partsflow.operators`` reusable DataFrame -> DataFrame building blocks
* ``partsflow.plans``     the business queries, each ``fn(spark, root, **params)``
* ``partsflow.streaming`` incremental upserts of landed extracts
"""

__version__ = "0.1.0"
