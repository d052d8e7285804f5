"""pricelake: shop-price monitoring on Apache Spark.

Offers collected from marketplaces and an offline CSV feed are landed as raw
snapshot files, cleaned, converted to roubles and loaded into a product
dimension and an append-only observation table.  From those tables the
library derives daily history, price movers, category averages, alerts and a
linear forecast for every product.  Every operator is a function from
DataFrames to DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
