"""Segment label rules as ordered CASE expressions (first rule that holds wins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inboxlens.config import (
    MIN_DELIVERED,
    NEW_CUSTOMER_DAYS,
    RECENCY_ACTIVE_MAX_INDEX,
    RECENCY_AT_RISK_MAX_INDEX,
    check_thresholds,
)

# Engagement tier labels.
NO_EMAILS_DELIVERED = "No Emails Delivered"
NEW_CUSTOMER = "New Customer"
NO_EMAILS_OPENED = "No Emails Opened"
LOW = "Low"
MEDIUM = "Medium"
HIGH = "High"
OTHER = "Other"

TIER_LABELS = (NO_EMAILS_DELIVERED, NEW_CUSTOMER, NO_EMAILS_OPENED, LOW, MEDIUM, HIGH, OTHER)

# Display order of the tier report ('Other' and 'No Emails Delivered' are not shown).
TIER_DISPLAY_ORDER = {LOW: 1, MEDIUM: 2, HIGH: 3, NEW_CUSTOMER: 4, NO_EMAILS_OPENED: 5}

# Lifecycle labels, in the column order of the tier-by-lifecycle cross-tabulation,
# with the column name each one gets there.
NOT_TARGETED = "Not Targeted"
NEVER_OPENED = "Never Opened"
ENGAGED = "Engaged"
ENGAGED_AT_RISK = "Engaged but at Risk"
INACTIVE = "Inactive"
DORMANT = "Dormant"

LIFECYCLE_COLUMNS = (
    (NO_EMAILS_DELIVERED, "no_emails_delivered"),
    (NEW_CUSTOMER, "new_customer"),
    (NOT_TARGETED, "not_targeted"),
    (NEVER_OPENED, "never_opened"),
    (ENGAGED, "engaged"),
    (ENGAGED_AT_RISK, "engaged_but_at_risk"),
    (INACTIVE, "inactive"),
    (DORMANT, "dormant"),
    (OTHER, "other"),
)

# Recency labels.
ACTIVE = "Active"
ACTIVE_AT_RISK = "Active_At_Risk"
DELAYED = "Delayed"
TBD = "TBD"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def engagement_tier(open_rate, delivered, days_on_file, t1: float, t2: float,
                    use_file_age: bool) -> Column:
    """Tier from a subscriber's open rate over one look-back window."""
    t1, t2 = check_thresholds(t1, t2)
    rate, deliv = _col(open_rate), _col(delivered)
    new_rule = deliv < MIN_DELIVERED
    if use_file_age:
        new_rule = new_rule | (_col(days_on_file) < NEW_CUSTOMER_DAYS)
    return (
        F.when(rate == -1, NO_EMAILS_DELIVERED)
        .when(new_rule, NEW_CUSTOMER)
        .when(rate == 0, NO_EMAILS_OPENED)
        .when((rate > 0) & (rate <= t1), LOW)
        .when((rate > t1) & (rate <= t2), MEDIUM)
        .when((rate > t2) & (rate <= 100), HIGH)
        .otherwise(OTHER)
    )


def lifecycle(delivered, days_on_file, days_since_last_sent, days_since_last_open,
              fix_never_opened: bool = False) -> Column:
    """Lifecycle label from send and open recency.

    A never-opening subscriber has no last open; by default that counts as an open
    0 days ago (so they land in 'Engaged'); ``fix_never_opened`` labels them
    'Never Opened' instead when they were mailed within the last year.
    """
    deliv, dof = _col(delivered), _col(days_on_file)
    dsls, dslo = _col(days_since_last_sent), _col(days_since_last_open)
    o = F.coalesce(dslo, F.lit(0))
    rule = (
        F.when(deliv == 0, NO_EMAILS_DELIVERED)
        .when((deliv < MIN_DELIVERED) | (dof < NEW_CUSTOMER_DAYS), NEW_CUSTOMER)
        .when(dsls >= 365, NOT_TARGETED)
    )
    if fix_never_opened:
        rule = rule.when(dslo.isNull() & (dsls <= 365), NEVER_OPENED)
    # Ordered upper limits, in days since the last open.
    return (
        rule.when(dsls.isNull() | (o >= 365), OTHER)
        .when(o <= 45, ENGAGED)
        .when(o <= 90, ENGAGED_AT_RISK)
        .when(o <= 180, INACTIVE)
        .otherwise(DORMANT)
    )


def final_recency(provisional, index, avg_gap) -> Column:
    """Final recency label from the provisional one and the recency index."""
    prov, idx, avg = _col(provisional), _col(index), _col(avg_gap)
    return (
        F.when(avg == 0, prov)
        .when((prov == TBD) & idx.between(0, RECENCY_ACTIVE_MAX_INDEX), ACTIVE)
        .when((prov == TBD) & (idx > RECENCY_ACTIVE_MAX_INDEX) & (idx <= RECENCY_AT_RISK_MAX_INDEX),
              ACTIVE_AT_RISK)
        .when((prov == TBD) & (idx > RECENCY_AT_RISK_MAX_INDEX), DELAYED)
        .when(prov != TBD, prov)
    )
