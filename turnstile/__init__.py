"""turnstile: ticketing and season-renewal analytics on Spark.

The package turns raw ticketing feeds (schedule, seats, customers, ticket
sales extracts, renewals, gate scans and stored forecasts) into a star
schema, KPI tables at any grain, time-intelligence series, forecasts and
report tables.  Every operator is a function from DataFrames to a
DataFrame, so Catalyst plans the whole job and nothing is gathered on the
driver.

Sub-packages:

* ``sources``   - table schemas, typed feed readers and table writers
* ``functions`` - column expressions shared by the operators
* ``operators`` - loads, measures, time intelligence, forecasts, security,
                  refresh, quality checks and report tables
* ``plans``     - ready-to-run jobs that read a folder of feed tables
* ``streaming`` - incremental ingest of landed extract files
"""

__version__ = "0.1.0"
