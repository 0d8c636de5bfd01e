"""Default dates for the built-in jobs, fixed so that runs are reproducible."""

from datetime import date, datetime, timezone

from garoa.functions.clock import Period

NOW = datetime(2025, 11, 15, 2, 30, tzinfo=timezone.utc)
BACKFILL_PERIOD = Period(date(2025, 11, 5), date(2025, 11, 11))
# At NOW, the local date in this time zone is one day ahead of America/Sao_Paulo.
DEPLOYMENT_ZONE = "America/Noronha"
FIRST_LOAD_UNTIL = datetime(2025, 11, 3, tzinfo=timezone.utc)
MODEL_TEST_FROM = date(2025, 9, 1)
FORECAST_TEST_FROM = date(2025, 11, 12)
