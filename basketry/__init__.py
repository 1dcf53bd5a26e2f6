"""basketry: marketplace order analytics on Apache Spark.

Reads the seven marketplace order tables (orders, items, payments, reviews,
customers, sellers, products) or the raw CSV drop files they arrive in, and
builds the order fact table plus the reports and streaming jobs around it.
Every job is a DataFrame plan made of built-in Spark expressions, so Catalyst
prunes columns, pushes filters into the scans and plans the shuffles.
"""

__version__ = "0.1.0"
