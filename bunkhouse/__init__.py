"""bunkhouse: roster ingest, validation, storage and reporting on Spark.

Rooms and the students assigned to them arrive as raw feeds, as JSON or XML
landing files and as appended batches.  The package reads them into typed
DataFrames, checks keys, required values and column limits as distributed
jobs, publishes clean loads whole, and reports per-room headcounts, ages,
age gaps and mixed-sex rooms using built-in DataFrame operations only.
"""

__all__ = ["schema"]
