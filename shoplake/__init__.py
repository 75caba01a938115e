"""shoplake: an online shop's warehouse on Spark.

Bulk loading and validation, order placement with exact pricing, stock levels
from batches or streams, and sales, customer, city, courier and stock reports.
Runnable jobs live in :mod:`shoplake.jobs`; ``python -m shoplake`` runs one.
"""
