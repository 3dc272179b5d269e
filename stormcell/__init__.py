"""stormcell: weather-station and retail analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   - typed readers for the reading, station and retail tables, and
  the parser that turns raw uploaded reading lines into typed rows.
* ``functions`` - column expressions (calendar bounds, great-circle distance,
  Gaussian kernels, rounding in whole tenths).
* ``operators`` - DataFrame-in, DataFrame-out building blocks: extremes,
  counts, means, precipitation totals, screens, anomalies, forecasts,
  ingestion quality checks and the retail queries.
* ``plans``     - end-to-end jobs that read the tables from a folder, run the
  operators with their documented defaults, write any report, and return the
  result as a DataFrame.
* ``streaming`` - Structured Streaming jobs that keep result tables current
  while deliveries arrive.
"""

__version__ = "0.1.0"
