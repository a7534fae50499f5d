"""Fixed default timestamps that make query results reproducible."""

from datetime import datetime, timezone

# As-of time for monitoring reports.
REPORT_TIME = datetime(2025, 7, 1, 8, tzinfo=timezone.utc)

# Timestamp that jobs set on the rows they write.
RUN_TIME = datetime(2025, 7, 10, tzinfo=timezone.utc)

# The operational store retains claims processed at or after this time.
RETENTION_CUT_OFF = datetime(2025, 6, 1, tzinfo=timezone.utc)
