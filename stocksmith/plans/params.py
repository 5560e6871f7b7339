"""Default parameters of the jobs.

A batch is stamped with one business date, chosen when the batch is cut,
rather than the wall clock: a rerun after a failure must write exactly the
rows the first attempt would have written. Callers pass their own date; the
defaults below are the business date of the current batch cycle.
"""

from __future__ import annotations

import datetime as dt

# business date stamped on new rows and used for ages (batch cycle default)
BUSINESS_DATE = dt.date(2026, 1, 2)

# date of the mid-year ledger balance report
BALANCE_DATE = dt.date(2025, 6, 30)

# length of the dashboard's recent window, in calendar months
RECENT_MONTHS = 3

# number of products in the top-sellers report
TOP_PRODUCTS = 10
