"""Spark-native analytics for entity x period panels.

The library cleans monthly client-position extracts, derives demographic,
regional, portfolio-diversification and income-risk features, publishes
dashboard summary tables (marts), and fits pooled, fixed-effects and
random-effects regressions with robust or clustered errors.  Every step
that touches rows runs as a Spark DataFrame plan; the driver only sees
results whose size is fixed by the model (k x k matrices, a handful of
quantile brackets, dimension tables of a few dozen rows).

Subpackages:

* ``sources``   - reading extracts, validation, quarantine, file writers,
                  the seeded synthetic panel.
* ``functions`` - Column-level building blocks (recodes, shares, logs,
                  text rules) and small numeric helpers.
* ``operators`` - generic DataFrame operators: deduplication, panel
                  windows, exact quantiles, summaries, regression.
* ``plans``     - the investor study: its configuration, features, marts,
                  dashboard queries and whole jobs.
* ``streaming`` - Structured Streaming versions of the current-position
                  table and the monthly regional mart.
"""

__version__ = "0.1.0"
