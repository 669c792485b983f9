"""Defaults shared by the jobs.

The report date and the cut-offs are arguments everywhere; these are only the
values used when a caller does not pass one.
"""

from __future__ import annotations

import datetime as _dt

# The customary report date of the email and customer-value reports.
DEFAULT_AS_OF = _dt.date(2023, 1, 31)

# Look-back windows, in days, of the engagement tiers.
WINDOWS = (90, 180, 365)

# Open-rate tier thresholds (percent) used when none are given.
DEFAULT_TIER_THRESHOLDS = (50.0, 80.0)

# A subscriber needs this many delivered mails before an open rate is judged,
# and this many days on file before leaving the "New Customer" tier.
MIN_DELIVERED = 3
NEW_CUSTOMER_DAYS = 30

# Campaign report date range used when none is given.
DEFAULT_REPORT_START = _dt.date(2022, 2, 1)
DEFAULT_REPORT_END = _dt.date(2023, 1, 31)

# Days between the earlier and the later as-of date of the lifecycle
# transition report when no earlier date is given (one quarter).
DEFAULT_TRANSITION_DAYS = 91

# Default number of names in a top or bottom campaign list.
DEFAULT_TOP_N = 5

# Default thresholds of the customer-value curves.
DEFAULT_FREQUENCY_THRESHOLDS = (3.0, 10.0)
DEFAULT_REVENUE_THRESHOLDS = (15.0, 30.0)
DEFAULT_OPEN_GAP_THRESHOLDS = (50.0, 80.0)

# Customer-value windows (days) and recency index cuts.
P12M_DAYS = 365
P6M_DAYS = 180
RECENCY_ACTIVE_DAYS = 180
RECENCY_ACTIVE_MAX_INDEX = 1.25
RECENCY_AT_RISK_MAX_INDEX = 2.0


def as_date(value) -> _dt.date:
    """Accept a date, datetime or ISO text and return a date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def check_thresholds(t1: float, t2: float) -> tuple[float, float]:
    """Tier and curve thresholds must be strictly increasing."""
    if t1 is None or t2 is None or not float(t1) < float(t2):
        raise ValueError(f"thresholds must satisfy t1 < t2, got t1={t1!r}, t2={t2!r}")
    return float(t1), float(t2)


# Session settings the jobs are designed for; applied only where the cluster
# has not set them. Adaptive execution coalesces the generous initial shuffle
# partitioning to ~256 MB partitions, splits skewed join partitions, and turns
# joins whose measured side is small into broadcasts at run time.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}
