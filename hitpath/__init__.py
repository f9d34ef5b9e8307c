"""Clickstream journey and order-outcome analytics on Spark.

Sessions of a delivery app (one row per visit, hits nested inside) and the
backend's order attempts are turned into visit counts, time to conversion,
funnel journeys, location-change flags, order outcomes and per-visitor
summaries. Every analysis is a lazy DataFrame transformation made of
built-in Spark functions; ``hitpath.jobs`` runs each one over a folder of
tables.
"""

__version__ = "0.1.0"
