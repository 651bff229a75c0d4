"""eventide: clickstream and event analytics on Apache Spark.

Batch jobs are plain functions from DataFrames (and parameters) to DataFrames;
streaming jobs wrap the same logic in Structured Streaming queries.  No job
collects table data to the driver: every job is a Spark plan that scales with
its input tables.
"""

__version__ = "0.1.0"
