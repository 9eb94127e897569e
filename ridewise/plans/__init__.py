"""Ready-made jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder holding the tables
(``trips_raw``, ``target_stations``, ``station_events``, ``station_feed``,
one ``<name>.parquet`` each) and returns a DataFrame.  Where a job's result
can be stated in SQL, the module keeps that SQL beside the job as a
``*_SQL`` constant written for DuckDB over the same tables; the tests run
both and compare.
"""
