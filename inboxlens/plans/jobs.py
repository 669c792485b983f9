"""Job entry points: one function per report query, taking a Spark session and
the folder holding the extract tables (``<name>.parquet`` each).

Each job reads the raw extracts, runs the operators and returns the result as
a DataFrame. Jobs whose result feeds later reports store it with
:func:`inboxlens.sources.store.materialize` (overwrite, so a rerun leaves one
complete copy) and return the stored copy.

All report parameters are keyword arguments with the customary defaults: the
as-of date 2023-01-31, report range 2022-02-01..2023-01-31, tier thresholds
50/80, windows 90/180/365.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.config import (
    DEFAULT_AS_OF,
    DEFAULT_FREQUENCY_THRESHOLDS,
    DEFAULT_OPEN_GAP_THRESHOLDS,
    DEFAULT_REPORT_END,
    DEFAULT_REPORT_START,
    DEFAULT_REVENUE_THRESHOLDS,
    DEFAULT_TIER_THRESHOLDS,
    DEFAULT_TOP_N,
    DEFAULT_TRANSITION_DAYS,
    as_date,
)
from inboxlens.operators import audience as A
from inboxlens.operators import behaviour as B
from inboxlens.operators import campaigns as C
from inboxlens.operators import clusters
from inboxlens.operators import distribution as D
from inboxlens.operators import fact as FA
from inboxlens.operators import forecast
from inboxlens.operators import lifecycle as LC
from inboxlens.operators import open_times
from inboxlens.operators import persons as P
from inboxlens.operators import quality as Q
from inboxlens.operators import sales
from inboxlens.operators import subscribers as S
from inboxlens.operators import tiers as T
from inboxlens.operators import value as V
from inboxlens.operators.history import lifetime_history
from inboxlens.plans import erasure
from inboxlens.sources import extracts as X
from inboxlens.sources.store import cut_lineage, materialize

T1, T2 = DEFAULT_TIER_THRESHOLDS

# Threshold pairs tried by the sweep when the caller gives none: every pair of
# multiples of 10 between 10 and 90 with t1 < t2.
DEFAULT_SWEEP_PAIRS = tuple((float(a), float(b)) for a in range(10, 100, 10) for b in range(a + 10, 100, 10))

PURCHASE_COLUMNS = {"customer": "member_id", "date": "checkdate", "amount": "netsalesamount"}


# -- sources ---------------------------------------------------------------

def run_load_email_extracts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Check columns, write each event table with a parsed timestamp eventdate,
    quarantine rows whose time does not parse, and report the counts per table."""
    extracts = X.read_email_extracts(spark, base_dir)
    for name, df in extracts.events().items():
        materialize(X.parsed_events(df), f"loaded_{name}", root)
    materialize(extracts.send_jobs, f"loaded_{X.SEND_JOBS}", root)
    materialize(X.event_time_rejects(extracts), "event_time_rejects", root)
    return materialize(X.extract_load_report(extracts), "extract_load_report", root)


def run_event_time_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.event_time_rejects(X.read_email_extracts(spark, base_dir))


def run_load_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.purchase_load_report(X.read_purchases(spark, base_dir))


# -- engagement fact --------------------------------------------------------

def _extracts(spark, base_dir):
    return X.read_email_extracts(spark, base_dir)


def run_send_base(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ex = _extracts(spark, base_dir)
    return FA.send_base(ex.sends, ex.send_jobs, as_of)


def run_open_rollup(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return FA.open_rollup(_extracts(spark, base_dir).opens, as_of)


def run_click_rollup(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return FA.click_rollup(_extracts(spark, base_dir).clicks, as_of)


def run_bounce_rollup(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return FA.bounce_rollup(_extracts(spark, base_dir).bounces, as_of)


def run_unsubscribe_rollup(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return FA.unsubscribe_rollup(_extracts(spark, base_dir).unsubscribes, as_of)


def run_engagement_fact(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                        root: str | None = None) -> DataFrame:
    """Build and store the engagement fact, the base table of all email reports."""
    return materialize(FA.engagement_fact(_extracts(spark, base_dir), as_of), "engagement_fact", root)


def _fact(spark, base_dir, as_of):
    return FA.engagement_fact(_extracts(spark, base_dir), as_of)


def run_time_to_first_open(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return FA.time_to_first_open(_fact(spark, base_dir, as_of))


def run_time_to_first_open_hist(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return FA.time_to_first_open_hist(_fact(spark, base_dir, as_of))


# -- campaigns --------------------------------------------------------------

def run_campaign_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                         root: str | None = None) -> DataFrame:
    return materialize(C.campaign_summary(_fact(spark, base_dir, as_of)), "campaign_summary", root)


def _summary(spark, base_dir, as_of):
    return C.campaign_summary(_fact(spark, base_dir, as_of))


def run_campaign_kpis(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                      start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END) -> DataFrame:
    return C.campaign_kpis(_summary(spark, base_dir, as_of), start, end)


def run_daily_trend(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                    start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END) -> DataFrame:
    return C.daily_trend(_summary(spark, base_dir, as_of), start, end)


def _performance(spark, base_dir, as_of, start, end):
    return C.campaign_performance(_summary(spark, base_dir, as_of), start, end)


def run_campaign_performance(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                             start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END) -> DataFrame:
    return _performance(spark, base_dir, as_of, start, end)


def run_top_campaigns(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                      start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END, metric: str = "open",
                      n: int = DEFAULT_TOP_N) -> DataFrame:
    return C.top_campaigns(_performance(spark, base_dir, as_of, start, end), metric, n)


def run_bottom_campaigns(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                         start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END, metric: str = "open",
                         n: int = DEFAULT_TOP_N) -> DataFrame:
    return C.bottom_campaigns(_performance(spark, base_dir, as_of, start, end), metric, n)


def run_campaign_rankings(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                          start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END, n: int = DEFAULT_TOP_N) -> DataFrame:
    """All eight lists from one stored per-name performance table (small), so the
    fact is built once rather than once per list."""
    perf = cut_lineage(_performance(spark, base_dir, as_of, start, end))
    return C.campaign_rankings(perf, n)


def run_send_hour_engagement(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                             start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END) -> DataFrame:
    """Sends, deliveries, opens and clicks per UTC weekday and hour of sending."""
    return C.send_hour_engagement(_fact(spark, base_dir, as_of), start, end)


def run_bounce_category_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END) -> DataFrame:
    """Bounced mails and distinct bounced subscribers per bounce category."""
    return C.bounce_category_summary(_fact(spark, base_dir, as_of), start, end)


def run_campaign_reach_approx(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.campaign_reach_approx(_fact(spark, base_dir, as_of))


# -- subscribers and tiers ----------------------------------------------------

def _stored_fact(spark, base_dir, as_of):
    """The fact with its lineage cut: the subscriber operators read it twice."""
    return cut_lineage(_fact(spark, base_dir, as_of))


def run_unsubscribe_exclusion(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return S.unsubscribe_exclusion(_stored_fact(spark, base_dir, as_of))


def _activity(spark, base_dir, as_of):
    return S.subscriber_activity(cut_lineage(_fact(spark, base_dir, as_of).select(*S.ACTIVITY_COLUMNS)), as_of)


def run_windowed_engagement(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                            root: str | None = None) -> DataFrame:
    return materialize(S.windowed_engagement(_activity(spark, base_dir, as_of)), "windowed_engagement", root)


def run_lifetime_engagement(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                            root: str | None = None) -> DataFrame:
    return materialize(S.lifetime_engagement(_activity(spark, base_dir, as_of)), "lifetime_engagement", root)


def run_open_rate_hist(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window: int = 90) -> DataFrame:
    return T.open_rate_hist(_activity(spark, base_dir, as_of), window)


def run_open_rate_zero_bands(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                             window: int = 90) -> DataFrame:
    return T.open_rate_zero_bands(T.open_rate_hist(_activity(spark, base_dir, as_of), window))


def run_open_rate_cdf(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window: int = 90) -> DataFrame:
    return T.open_rate_cdf(T.open_rate_hist(_activity(spark, base_dir, as_of), window))


def run_engagement_tier(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window: int = 90,
                        t1: float = T1, t2: float = T2, use_file_age: bool | None = None) -> DataFrame:
    return T.engagement_tier(_activity(spark, base_dir, as_of), window, t1, t2, use_file_age)


def run_tier_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window: int = 90,
                     t1: float = T1, t2: float = T2, use_file_age: bool | None = None) -> DataFrame:
    return T.tier_summary(_activity(spark, base_dir, as_of), window, t1, t2, use_file_age)


def run_tier_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window: int = 90,
                    t1: float = T1, t2: float = T2, use_file_age: bool | None = None) -> DataFrame:
    return T.tier_report(T.tier_summary(_activity(spark, base_dir, as_of), window, t1, t2, use_file_age))


def run_tier_summary_all_windows(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                 t1: float = T1, t2: float = T2) -> DataFrame:
    return T.tier_summary_all_windows(_activity(spark, base_dir, as_of), t1, t2)


def run_tier_threshold_sweep(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window: int = 90,
                             pairs=DEFAULT_SWEEP_PAIRS, use_file_age: bool | None = None) -> DataFrame:
    return T.tier_threshold_sweep(_activity(spark, base_dir, as_of), pairs, window, use_file_age)


def run_open_rate_quantiles_approx(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                   window: int = 90) -> DataFrame:
    return T.open_rate_quantiles_approx(_activity(spark, base_dir, as_of), window)


# -- lifecycle ----------------------------------------------------------------

def _lifetime(spark, base_dir, as_of):
    return S.lifetime_engagement(_activity(spark, base_dir, as_of))


def run_open_gap_hist(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return LC.open_gap_hist(_lifetime(spark, base_dir, as_of))


def run_open_gap_cdf(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return LC.open_gap_cdf(LC.open_gap_hist(_lifetime(spark, base_dir, as_of)))


def run_lifecycle_segment(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                          fix_never_opened: bool = False) -> DataFrame:
    return LC.lifecycle_segment(_lifetime(spark, base_dir, as_of), fix_never_opened)


def run_lifecycle_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                          fix_never_opened: bool = False) -> DataFrame:
    return LC.lifecycle_summary(_lifetime(spark, base_dir, as_of), fix_never_opened)


def run_segment_cross(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window: int = 90,
                      t1: float = T1, t2: float = T2, fix_never_opened: bool = False,
                      root: str | None = None) -> DataFrame:
    cross = LC.segment_cross(_activity(spark, base_dir, as_of), window, t1, t2, fix_never_opened)
    return materialize(cross, "segment_cross", root)


def run_segment_pivot(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window: int = 90,
                      t1: float = T1, t2: float = T2, fix_never_opened: bool = False) -> DataFrame:
    return LC.segment_pivot(LC.segment_cross(_activity(spark, base_dir, as_of), window, t1, t2,
                                             fix_never_opened))


def run_segment_pivot_all_windows(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                  t1: float = T1, t2: float = T2, fix_never_opened: bool = False) -> DataFrame:
    return LC.segment_pivot_all_windows(_activity(spark, base_dir, as_of), t1, t2, fix_never_opened)


def run_subscriber_profile(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, t1: float = T1,
                           t2: float = T2, fix_never_opened: bool = False,
                           root: str | None = None) -> DataFrame:
    profile = LC.subscriber_profile(_activity(spark, base_dir, as_of), t1, t2, fix_never_opened)
    return materialize(profile, "subscriber_profile", root)



def run_lifecycle_transition(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, earlier_as_of=None,
                             fix_never_opened: bool = False) -> DataFrame:
    """Subscribers per (lifecycle label at the earlier date, label at as_of); the
    earlier date defaults to one quarter (91 days) before as_of."""
    later = as_date(as_of)
    earlier = as_date(earlier_as_of) if earlier_as_of is not None else later - dt.timedelta(
        days=DEFAULT_TRANSITION_DAYS)
    if not earlier < later:
        raise ValueError(f"earlier_as_of must precede as_of, got {earlier} and {later}")
    return LC.lifecycle_transition(_activity(spark, base_dir, earlier), _activity(spark, base_dir, later),
                                   earlier, later, fix_never_opened)


def run_lifecycle_history(spark: SparkSession, base_dir: str, start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END,
                          fix_never_opened: bool = False, root: str | None = None) -> DataFrame:
    """Each subscriber's lifecycle labels at the month ends from start to end, as periods."""
    ends = LC.month_ends(start, end)
    if not ends:
        raise ValueError(f"no month ends between {start} and {end}")
    labels = LC.lifecycle_segment(lifetime_history(_extracts(spark, base_dir), ends), fix_never_opened, "month_end")
    return materialize(LC.lifecycle_periods(labels), "lifecycle_history", root)

# -- customer value -----------------------------------------------------------

def _purchases(spark, base_dir):
    return X.read_purchases(spark, base_dir)


def run_transaction_flags(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.transaction_flags(_purchases(spark, base_dir), as_of=as_of, **PURCHASE_COLUMNS)


def _revenue(spark, base_dir, as_of):
    return V.revenue_rollup(V.transaction_flags(_purchases(spark, base_dir), as_of=as_of, **PURCHASE_COLUMNS))


def run_revenue_rollup(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       root: str | None = None) -> DataFrame:
    return materialize(_revenue(spark, base_dir, as_of), "revenue_rollup", root)


def run_frequency_hist(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.frequency_hist(_revenue(spark, base_dir, as_of))


def run_frequency_cdf(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.frequency_cdf(V.frequency_hist(_revenue(spark, base_dir, as_of)))


def run_revenue_hist(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.revenue_hist(_revenue(spark, base_dir, as_of))


def run_revenue_cdf(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.revenue_cdf(V.revenue_hist(_revenue(spark, base_dir, as_of)))


def run_purchase_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.purchase_gaps(_purchases(spark, base_dir), **PURCHASE_COLUMNS)


def run_recency_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.recency_rollup(_purchases(spark, base_dir), **PURCHASE_COLUMNS)


def run_recency_base(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.recency_base(V.recency_rollup(_purchases(spark, base_dir), **PURCHASE_COLUMNS), as_of)


def _segments(spark, base_dir, as_of):
    return V.recency_segment(V.recency_base(V.recency_rollup(_purchases(spark, base_dir), **PURCHASE_COLUMNS),
                                            as_of))


def run_recency_segment(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                        root: str | None = None) -> DataFrame:
    return materialize(_segments(spark, base_dir, as_of), "recency_segment", root)


def run_recency_index_cdf(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.recency_index_cdf(_segments(spark, base_dir, as_of))


# -- curves -------------------------------------------------------------------

CURVES = ("open_rate_90", "open_rate_180", "open_rate_365", "open_gap", "frequency", "revenue")
CURVE_DEFAULT_THRESHOLDS = {
    "open_rate_90": DEFAULT_TIER_THRESHOLDS,
    "open_rate_180": DEFAULT_TIER_THRESHOLDS,
    "open_rate_365": DEFAULT_TIER_THRESHOLDS,
    "open_gap": DEFAULT_OPEN_GAP_THRESHOLDS,
    "frequency": DEFAULT_FREQUENCY_THRESHOLDS,
    "revenue": DEFAULT_REVENUE_THRESHOLDS,
}


def curve(spark: SparkSession, base_dir: str, name: str, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, str]:
    """A cumulative curve by name and its axis column."""
    if name.startswith("open_rate_"):
        window = int(name.rsplit("_", 1)[1])
        return T.open_rate_cdf(T.open_rate_hist(_activity(spark, base_dir, as_of), window)), "open_rate"
    if name == "open_gap":
        return LC.open_gap_cdf(LC.open_gap_hist(_lifetime(spark, base_dir, as_of))), "gap"
    if name == "frequency":
        return V.frequency_cdf(V.frequency_hist(_revenue(spark, base_dir, as_of))), "p12m_txns"
    if name == "revenue":
        return V.revenue_cdf(V.revenue_hist(_revenue(spark, base_dir, as_of))), "avg_rev"
    raise ValueError(f"curve must be one of {CURVES}, got {name!r}")


def run_curve_threshold_percentile(spark: SparkSession, base_dir: str, curve_name: str = "open_rate_90",
                                   t1: float | None = None, t2: float | None = None,
                                   as_of=DEFAULT_AS_OF) -> DataFrame:
    d1, d2 = CURVE_DEFAULT_THRESHOLDS.get(curve_name, (None, None))
    t1 = d1 if t1 is None else t1
    t2 = d2 if t2 is None else t2
    cdf, axis = curve(spark, base_dir, curve_name, as_of)
    return D.curve_threshold_percentile(cdf, axis, t1, t2)


# -- quality --------------------------------------------------------------------

def run_subscriber_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.subscriber_key_conflicts(_extracts(spark, base_dir))


def run_orphan_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.orphan_events(_extracts(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the default curve (90-day open rate, thresholds 50, 80).
# ---------------------------------------------------------------------------

CURVE_THRESHOLD_PERCENTILE_SQL = T.OPEN_RATE_CDF_SQL.replace(
    "\nSELECT open_rate, customers,", ",\ncdf AS (\nSELECT open_rate, customers,", 1) + """),
th(threshold_rank, threshold) AS (VALUES (1, 50.0), (2, 80.0))
SELECT threshold_rank::INTEGER AS threshold_rank, threshold::DOUBLE AS threshold, x, percentile FROM (
  SELECT th.threshold_rank, th.threshold, c.open_rate AS x, trunc(c.cum_pct)::INTEGER AS percentile,
         row_number() OVER (PARTITION BY th.threshold_rank
                            ORDER BY abs(c.open_rate - th.threshold), c.open_rate) AS rn
  FROM th CROSS JOIN cdf c)
WHERE rn = 1"""


# -- behaviour over time --------------------------------------------------------

def run_purchase_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.purchase_cohorts(X.read_purchases(spark, base_dir))


def run_link_clicks(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return B.link_clicks(X.read_table(spark, base_dir, X.CLICKS), as_of)


def run_contact_pressure(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return B.contact_pressure(_extracts(spark, base_dir), as_of, days)


def run_repurchase_propensity(spark: SparkSession, base_dir: str, cutoff="2022-08-04", days: int = 180) -> DataFrame:
    return forecast.repurchase_propensity(X.read_purchases(spark, base_dir), cutoff, days)


# -- persons ----------------------------------------------------------------------

def _people(spark, base_dir):
    return P.person_identity_map(P.account_keys(_extracts(spark, base_dir), X.read_purchases(spark, base_dir),
                                                X.read_table(spark, base_dir, X.LOYALTY_CARDS)))


def run_person_identity_map(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store which accounts belong to one person, the link between email and value reports."""
    return materialize(_people(spark, base_dir), "person_identity_map", root)


def run_do_not_mail_list(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store the accounts of all people who unsubscribed."""
    ex = _extracts(spark, base_dir)
    listed = P.do_not_mail_list(_people(spark, base_dir), ex.unsubscribes, ex.sends)
    return materialize(listed, "do_not_mail_list", root)


def run_erase_persons(spark: SparkSession, base_dir: str, reason: str = "Spam complaint", root: str | None = None) -> DataFrame:
    """Erase everybody who unsubscribed for the given reason from copies of all tables."""
    tables = {name: X.read_table(spark, base_dir, name) for name in erasure.ACCOUNT_COLUMNS}
    asked = tables[X.UNSUBSCRIBES].where(F.col("reason") == reason).select("subscriberid")
    return erasure.erase_persons(tables, asked, root)


def run_campaign_revenue_attribution(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Purchases, buyers and revenue per campaign clicked in the ``days`` before."""
    ex = _extracts(spark, base_dir)
    people = cut_lineage(_people(spark, base_dir))
    return P.campaign_revenue_attribution(people, ex.clicks, X.read_purchases(spark, base_dir), ex.send_jobs, days)


def run_paths_to_purchase(spark: SparkSession, base_dir: str, days: int = 90, min_people: int = 3) -> DataFrame:
    """Sequences of campaigns that people click before they buy."""
    people = cut_lineage(_people(spark, base_dir))
    steps = P.journeys(people, X.read_table(spark, base_dir, X.CLICKS), X.read_purchases(spark, base_dir), days)
    return P.paths_to_purchase(cut_lineage(steps), min_people)


# -- audiences and sales ----------------------------------------------------------

def run_reading_sessions(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, gap_minutes: int = 30) -> DataFrame:
    return A.reading_sessions(X.read_table(spark, base_dir, X.OPENS), X.read_table(spark, base_dir, X.CLICKS), as_of, gap_minutes)


def run_audience_overlap(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return A.audience_overlap(X.read_table(spark, base_dir, X.SENDS), n)


def run_campaign_collisions(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    return A.campaign_collisions(X.read_table(spark, base_dir, X.SENDS), as_of, hours)


def run_unsubscribe_survival(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.unsubscribe_survival(X.read_table(spark, base_dir, X.SENDS), X.read_table(spark, base_dir, X.UNSUBSCRIBES), as_of)


def run_subject_test(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ex = _extracts(spark, base_dir)
    return A.subject_test(ex.sends, ex.opens, ex.send_jobs, as_of)


def run_open_time_quantiles(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, days: int = 7,
                            start=DEFAULT_REPORT_START, end=DEFAULT_REPORT_END, root: str | None = None) -> DataFrame:
    """Store one summary of opening times per send date, and answer each month and the whole
    range from them. Other ranges can be asked of the stored table open_time_sketches."""
    ex = _extracts(spark, base_dir)
    hours = open_times.first_open_hours(ex.sends, ex.opens, as_of, days)
    stored = materialize(open_times.open_time_sketches(hours), "open_time_sketches", root)
    return open_times.open_time_quantiles(stored, open_times.months_and_whole(start, end))


def run_value_clusters(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    return clusters.value_clusters(_purchases(spark, base_dir), as_of, k)


def run_customer_value_forecast(spark: SparkSession, base_dir: str, cutoff="2022-08-04", days: int = 180) -> DataFrame:
    return forecast.customer_value_forecast(_purchases(spark, base_dir), cutoff, days)


def run_sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.sales_cube(X.read_purchases(spark, base_dir))
