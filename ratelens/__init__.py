"""ratelens: segmented outcome-rate analytics on Spark.

The library finds where an outcome, such as a cancelled service appointment,
concentrates in a large table. Everything is expressed with Spark DataFrame
and SQL operators so that Catalyst plans it and the work runs on executors:

* ``functions``  column expressions: outcome flags, rounding, binning, draws
* ``sources``    typed readers, CSV and table sinks, prepared inputs
* ``operators``  rates, shares, rankings, data quality, change feeds, models
* ``plans``      composed reports built from one additive segment cube
* ``streaming``  Structured Streaming versions of the ingest and upserts
* ``jobs``       entry points that read a folder of tables and run one job
"""

__version__ = "0.1.0"
