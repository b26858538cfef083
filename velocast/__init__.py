"""velocast: hourly bike-rental demand on Spark.

The package profiles and cleans hourly rental reports, derives calendar and
category features, trains and compares regressors with Spark ML, and scores
both batch tables and landed text streams with one saved pipeline.

Sub-packages:

* ``functions`` - column expressions (date text, category indicators, line parsing).
* ``operators`` - DataFrame-to-DataFrame steps (profiling, validation, features, models).
* ``sources``   - tables, CSV, JDBC, saved models and the landing area.
* ``streaming`` - Structured Streaming jobs over landed feed files.
* ``plans``     - the named reports and jobs, each a function of (spark, data_dir).

``python -m velocast <module>.<query> <data_dir>`` runs one of them.
"""

__version__ = "0.1.0"
