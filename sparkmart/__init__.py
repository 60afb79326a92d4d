"""sparkmart: commerce analytics jobs on Spark SQL and MLlib.

The package is organised by layer:

* ``sources``   - table scans, declared schemas, report sinks.
* ``functions`` - Column-level helpers (calendar, business days, rounding, rule tables).
* ``operators`` - DataFrame -> DataFrame building blocks (padding, unions, latest row per key,
  profiling, feature preparation, model fitting and scoring).
* ``plans``     - the end-to-end jobs: fulfillment, lead times, sales reporting, dashboard
  extract, shop revenue models and house price models.

Every job takes a ``SparkSession`` and a table root (a folder of Parquet tables, or ``None`` for
catalog tables) and returns a lazy DataFrame, so Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
