"""Defaults shared by the jobs.

The raw data has no notion of "now"; every job that measures recency takes
an explicit ``as_of`` instant.  ``DEFAULT_AS_OF`` is the clock used when a
caller gives none: the first instant after the shipment calendar closes.
"""

from datetime import date, datetime, timezone

# Clock used by jobs when no as_of is given (UTC).
DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, 0, tzinfo=timezone.utc)

# Inclusive span of the calendar dimension.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Default creation-date window for training extracts.
TRAINING_START = date(2024, 1, 1)
TRAINING_END = date(2024, 12, 31)

# Default past instant for point-in-time package snapshots (UTC).
SNAPSHOT_TIME = datetime(2024, 6, 30, 0, 0, 0, tzinfo=timezone.utc)

# Default cutoff for the late-scan lag repair: scans loaded after it are late (UTC).
LATE_SCAN_CUTOFF = datetime(2024, 12, 31, 0, 0, 0, tzinfo=timezone.utc)

# First build of the stored facts: it knows what was loaded by then (UTC).
FIRST_BUILD = datetime(2024, 10, 1, 0, 0, 0, tzinfo=timezone.utc)

# Default days of a backfill, both included.
BACKFILL_START = date(2024, 9, 1)
BACKFILL_END = date(2024, 9, 30)

# Shipments created from this instant on are predicted, earlier ones are learned from (UTC).
MODEL_SPLIT = datetime(2024, 10, 1, 0, 0, 0, tzinfo=timezone.utc)
