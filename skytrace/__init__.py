"""Aircraft-telemetry analytics on Spark.

Raw position snapshots and message streams become typed state rows; jobs
summarise airborne traffic per minute and country, add region and continent,
raise low-altitude and high-speed alerts and keep a position log; reports
answer headline, ranking and trend questions over the results.

Subpackages:

* ``functions`` -- column expressions (time, text, numbers, JSON records)
* ``sources`` -- readers of the inputs and of job outputs
* ``operators`` -- DataFrame-to-DataFrame steps, batch and streaming
* ``streaming`` -- the stream jobs and their sinks
* ``plans`` -- end-to-end plans over a folder of tables, reports and SQL
"""

__version__ = "0.1.0"
