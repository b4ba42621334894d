"""flowtally: clickstream traffic reports and change-data-capture mirrors on Spark.

Two flows share one library of DataFrame-to-DataFrame operators that work the
same in batch and in Structured Streaming:

* click messages become typed clicks, first-visit flags and traffic reports
  (page views, unique visitors, new and returning visitors) per channel and
  per area, carrier, browser or referrer, at hour, day and month grain;
* database change logs become change messages, cell mutations and current
  mirror tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
