"""Structured Streaming jobs whose results are independent of arrival order, batch size and restarts.

Rows can arrive arbitrarily late, so no job uses a watermark to drop late data. Without a watermark, previously
seen ids would never be evicted from Spark's state store. State is therefore stored in sorted Parquet tables,
and each micro-batch reads only the time ranges and keys it affects.
"""
