"""Skew-resistant joins, top-k, running totals and exact percentiles for data with hot keys.

This package has no transit or model logic. Each operator returns exactly the same result as its standard Spark
equivalent, and falls back to the standard plan for small inputs.
"""
