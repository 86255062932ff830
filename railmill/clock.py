"""The reference timestamp that jobs use as the current time.

Jobs never read the wall clock: task retries, resumed runs and backfills must all use the same
timestamp. Time-dependent jobs take a ``now`` option.
"""

from datetime import datetime

# Cut-off time of the current source data, in railway local time like all timestamps.
DEFAULT_NOW = datetime(2026, 5, 3, 12, 0, 0)
