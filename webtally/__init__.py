"""webtally: web-traffic, live-count and shop statistics as Spark jobs.

The package turns landed access-log lines, topic records and delimited text
into page-view reports, windowed counts and user/order statistics.  Every job
is a DataFrame transformation planned and executed by Spark; sources and sinks
stay at the edges so batch and streaming share the same operators.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
