"""termtrends: term and trend analytics over social-media posts on Spark.

The library turns raw tweet and forum-comment captures into one posts table and
answers questions about it with DataFrame jobs: which terms dominate, how their
ranks move between periods, which terms occur together, how long posts are,
how threads and reply graphs look, and how live feeds evolve.  Every operator
takes and returns DataFrames; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
