"""Predefined pipelines over a folder of tables. Each plan takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only selects tables and parameters and calls the library. Outputs are written under ``location`` if it is
set, and otherwise to a new folder in the cluster's shared folder. ``sql/`` contains equivalent reference SQL
for each plan that has an exact result.
"""

import datetime as dt

# Default dates used by plans. Operators take dates as arguments.
BOOK_START_DATE = dt.date(2022, 1, 1)
YEAR_START_DATE = dt.date(2025, 1, 1)
LEDGER_DATE = dt.date(2025, 6, 30)
FEED_START_DATE = dt.date(2025, 7, 1)
PREVIOUS_CLOSE_DATE = dt.date(2025, 9, 30)
LAST_QUARTER_START_DATE = dt.date(2025, 10, 1)
BOOK_CLOSE_DATE = dt.date(2025, 12, 31)
