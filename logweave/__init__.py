"""logweave: turn vehicle and robot recordings into queryable time-series tables on Spark.

The library is a set of DataFrame -> DataFrame functions over a few canonical frames
(messages, cells, records, points, wide frames), plus batch and streaming jobs that
compose them. Every job takes its input location as an argument.
"""

__version__ = "0.1.0"
