"""Box-office revenue warehouse on Spark.

Daily film revenue is ingested incrementally (batch or stream), cleaned, enriched
with film metadata replies, shaped into a star schema with daily and weekly
performance metrics, checked for quality and summarised in dashboard reports.
Every operator is a DataFrame transform; I/O lives in ``sources``, ``plans`` and
``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
