"""Order-experience analytics on Spark.

Turns the eight raw tables of a marketplace (orders, item lines, payments, reviews,
customers, sellers, products and category names) into an order-grain mart, descriptive
reports, data-quality audits, low-review risk models and their evaluation tables.

Everything is expressed with the DataFrame / Spark SQL / ``pyspark.ml`` APIs so that Catalyst
plans the joins and aggregations and the work runs distributed over the cluster.
"""

from deliverlens.sources.tables import SourceTables, read_tables

__all__ = ["SourceTables", "read_tables"]
