"""linelens: batch and streaming analytics over landed text records on Spark.

Raw lines (call records, play events, payroll, temperature readings, daily
station records, patent citations and free prose) are parsed into typed
DataFrames by ingest rules and summarised by DataFrame-in, DataFrame-out jobs.
"""

__version__ = "0.1.0"
