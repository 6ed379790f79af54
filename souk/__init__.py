"""souk: a Spark-native batch analytics engine for marketplace order exports.

The package turns raw exports of an online marketplace (customers, orders,
order items, payments, reviews, products, sellers, geolocation points and a
category translation lookup) into a star schema and a small set of business
metrics, and profiles the raw exports for data quality on the way.

Every job is a composition of Spark DataFrame operations, so Catalyst plans
it and the cluster executes it; nothing is gathered on the driver.

Sub-packages:

* ``functions``  column expressions (date parsing, amounts, missing values)
* ``operators``  DataFrame-to-DataFrame building blocks (joins, metrics,
  profiling, cleaning, quantiles)
* ``sources``    CSV reading with encoding detection and type inference,
  source extraction and input validation
* ``plans``      whole jobs: the transform, the publish steps and the run
* ``streaming``  incremental versions of the metrics and the item ingest
"""

__version__ = "0.1.0"
