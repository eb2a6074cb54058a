"""Subscription-payment and marketing analytics as composable Spark DataFrame jobs.

The package labels payments within their subscription (promo, first full
payment, renewal), attributes them to install trackers, reports conversions
and revenue by ISO week and month, turns landed analytics responses into
daily acquisition and campaign KPIs, and merges results into keyed tables.

Layout:

* ``functions``  - column expressions (text, dates, numbers)
* ``sources``    - readers for landed files and tables, and report sinks
* ``operators``  - reusable DataFrame operators (dedup, classification,
  attribution, merges, approximate distinct counts)
* ``plans``      - the reports and scheduled jobs built from them
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
