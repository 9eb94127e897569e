"""Bike-share trip analytics on Spark.

The package cleans raw trip exports into a typed ride table, reports on
station popularity, rider mix, hourly and daily volume and trip duration,
forecasts next-hour station demand with an MLlib regression forest, and
counts live station events with Structured Streaming.

Layout:

* ``sources``    - readers and writers for raw exports, the clean table and streams
* ``functions``  - Column expressions (time parsing, durations, name checks)
* ``operators``  - DataFrame-in, DataFrame-out building blocks
* ``streaming``  - streaming aggregations and the sinks that run them
* ``plans``      - ready-made jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"
