"""Growth and promotion metrics on Spark.

The library turns operational extracts (accounts, orders, coupons and loyalty
points) into date-keyed reports: coupon spend and usage per category, signup
and repeat-order cohort funnels, and campaign point spend.  Every report is a
lazy DataFrame plan built from composable operators; the sinks keep
date-keyed report tables current through idempotent, key-based upserts.

Sub-packages:

* ``functions``  - column helpers: business day, window bounds, ratios.
* ``sources``    - declared schemas, strict Parquet loading, JDBC and stream readers.
* ``operators``  - DataFrame -> DataFrame building blocks and the reports.
* ``sinks``      - key-based updates of report cell tables.
* ``plans``      - configured jobs that read a folder of sources end to end.
* ``streaming``  - continuously maintained daily aggregates.
"""

__version__ = "0.1.0"
