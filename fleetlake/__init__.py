"""fleetlake: engine-fleet telemetry analytics on Spark.

Raw sensor-log lines and alarm-workbook rows go in; clean, de-duplicated
histories, maintenance forecasts and trend reports come out.  Every job is a
chain of DataFrame transformations over the whole fleet, so Catalyst plans
one query per job and Spark distributes the work.

Sub-packages:

* ``functions``  - column expressions (timestamp layouts, numeric text, serials, load bands)
* ``operators``  - DataFrame -> DataFrame building blocks (headers, readings, history, ...)
* ``sources``    - readers and writers (table folders, zip archives, CSV, workbooks)
* ``plans``      - the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
* ``streaming``  - the refresh jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
