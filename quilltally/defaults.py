"""Default values for the jobs' date parameters.

Jobs never read the system clock, so results are deterministic for the same input tables. Scheduled
runs pass explicit dates.
"""

from datetime import date

# Weekly and monthly reporting periods
WEEK_END = date(2024, 1, 28)
WEEK_DAYS = 7
MONTH_END = date(2024, 2, 1)
MONTH_DAYS = 30

# Backfills and catch-up runs for missed reports both end on MONTH_END
BACKFILL_START = date(2024, 1, 2)
CATCH_UP_START = date(2024, 1, 26)

# A date on which the daily, weekly and monthly reports are all due
NIGHTLY_REPORT_DATE = date(2023, 10, 1)

# Date range covered by daily charts, and the corresponding report dates
HISTORY_START = date(2023, 9, 1)
HISTORY_END = date(2024, 2, 4)
FIRST_REPORT_DATE = date(2023, 9, 2)
LAST_REPORT_DATE = date(2024, 2, 5)

# Actions before 00:00 on this date are retained only as daily aggregates
RETENTION_CUTOFF = date(2024, 1, 2)

# Models are trained only on data from before 00:00 on these dates
JOB_MODEL_CUTOFF = date(2024, 1, 1)
CHURN_CUTOFF = date(2024, 1, 2)
FORECAST_CUTOFF = date(2024, 1, 22)
