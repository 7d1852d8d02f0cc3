"""Default dates and experiment arms for analyses and jobs."""

from datetime import UTC, date, datetime

from feedgauge.periods import Period

# The A/A test week, in which no arm was treated, and the two arms to compare.
AA_WEEK = Period(date(2022, 9, 14), date(2022, 9, 20))
AA_PAIR = (2, 3)

# The week of the two ranking A/B tests. Arm pairs are (control, treatment).
AB_WEEK = Period(date(2022, 9, 21), date(2022, 9, 27))
AB_PAIR = (1, 2)
AB_PAIRS = ((0, 3), (1, 2))
AB_ARMS = (0, 1, 2, 3)

REPORT_DAY = date(2022, 10, 1)
REPORT_WEEK = Period.ending(REPORT_DAY, 7)
CHECK_TIME = datetime(2022, 10, 2, 19, 0, tzinfo=UTC)
INTRADAY_TIME = datetime(2022, 10, 2, 19, 7, tzinfo=UTC)
FORECAST_WEEK = Period(date(2022, 9, 26), date(2022, 10, 2))
REPLAYED_DAYS = Period(date(2022, 9, 13), date(2022, 10, 2))

ON_CALL = "@on-call"
