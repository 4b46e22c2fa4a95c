"""loglens: web-server and client log analytics on Spark.

Raw log lines become typed access and client tables; three metrics are
computed over 15-second event-time windows (page popularity per site
section, request latency, suspicious-request counts from a decision tree);
results are upserted into a date-partitioned, versioned result store and
read back as time series. Every transformation is a ``DataFrame -> DataFrame``
function that works unchanged on batch and streaming input.
"""

__all__ = ["schemas"]
