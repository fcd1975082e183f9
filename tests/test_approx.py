"""Approximate summaries stay within their stated error of the exact values."""

from __future__ import annotations

import bisect

from stageflow.plans import summaries
from tests.compare import duck

EXACT_PARTICIPANTS = """
SELECT site_code, count(*) AS n_rows, count(DISTINCT NULLIF(upper(trim(participant_code)), '')) AS exact
FROM visit_records GROUP BY site_code
"""
UPDRS_VALUES = """
WITH cur AS (SELECT * FROM visit_records
             QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1)
SELECT CASE WHEN NULLIF(upper(trim(participant_code)), '') IS NOT NULL
            THEN regexp_extract(NULLIF(upper(trim(participant_code)), ''), '^([^0-9]*)', 1) END AS cohort,
       TRY_CAST(trim(updrs_iii_total) AS DOUBLE) AS u
FROM cur
WHERE regexp_full_match(updrs_iii_total, '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*')
  AND isfinite(TRY_CAST(trim(updrs_iii_total) AS DOUBLE))
"""
DELAYS = """
SELECT site_code, (epoch_us(exported_at) - epoch_us(min(visit_ts))) / 3.6e9 AS h
FROM visit_records GROUP BY site_code, record_id, exported_at
"""


def _rank_ok(values, estimate, q, tolerance):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, estimate), bisect.bisect_right(values, estimate)
    target = q * n
    return estimate in values and (lo - tolerance * n - 1 <= target <= hi + tolerance * n + 1)


def test_participants_per_site_within_error(spark, sf_mid):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf_mid).execute(EXACT_PARTICIPANTS).fetchall()}
    for r in summaries.approx_participants_per_site(spark, sf_mid).collect():
        n_rows, true = exact[r.site_code]
        assert r.n_rows == n_rows
        allowed = 0.05 * true if true >= 100 else 5
        assert abs(r.participants_est - true) <= allowed


def test_updrs_quantiles_within_rank_error(spark, sf_mid):
    by_cohort = {}
    for cohort, u in duck(sf_mid).execute(UPDRS_VALUES).fetchall():
        by_cohort.setdefault(cohort, []).append(u)
    for r in summaries.approx_updrs_quantiles_by_cohort(spark, sf_mid).collect():
        values = by_cohort[r.cohort]
        assert r.n == len(values)
        for q, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            assert _rank_ok(values, est, q, 0.01), (r.cohort, q, est)


def test_landing_delay_quantiles_within_rank_error(spark, sf_mid):
    by_site = {}
    for site, h in duck(sf_mid).execute(DELAYS).fetchall():
        by_site.setdefault(site, []).append(h)
    for r in summaries.export_landing_delay_by_site(spark, sf_mid).collect():
        values = by_site[r.site_code]
        assert r.n_deliveries == len(values)
        assert abs(r.max_delay_hours - max(values)) < 1e-6
        for q, est in ((0.5, r.p50_delay_hours), (0.9, r.p90_delay_hours), (0.99, r.p99_delay_hours)):
            assert any(abs(est - v) < 1e-6 for v in values)
            s = sorted(values)
            rank = sum(1 for v in s if v <= est + 1e-9)
            assert abs(rank - q * len(s)) <= 0.01 * len(s) + 1, (r.site_code, q)

INTERVALS = """
WITH cur AS (SELECT * FROM visit_records
             QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1),
p AS (SELECT NULLIF(upper(trim(participant_code)), '') AS pc, record_id, visit_ts FROM cur
      WHERE NULLIF(upper(trim(participant_code)), '') IS NOT NULL),
l AS (SELECT pc, (epoch_us(visit_ts) - epoch_us(lag(visit_ts) OVER (PARTITION BY pc ORDER BY visit_ts, record_id)))
             / 86400e6 AS days FROM p)
SELECT regexp_extract(pc, '^([^0-9]*)', 1) AS cohort, days FROM l WHERE days IS NOT NULL
"""


def test_visit_intervals_match_brute_force(spark, sf_mid):
    by_cohort = {}
    for cohort, days in duck(sf_mid).execute(INTERVALS).fetchall():
        by_cohort.setdefault(cohort, []).append(days)
    rows = summaries.visit_interval_by_cohort(spark, sf_mid).collect()
    assert {r.cohort for r in rows} == set(by_cohort)
    for r in rows:
        values = by_cohort[r.cohort]
        assert r.n_intervals == len(values)
        assert abs(r.mean_days - sum(values) / len(values)) < 1e-6
        assert abs(r.max_days - max(values)) < 1e-6
        s = sorted(values)
        for q, est in ((0.5, r.p50_days), (0.9, r.p90_days)):
            assert any(abs(est - v) < 1e-6 for v in s)
            rank = sum(1 for v in s if v <= est + 1e-9)
            assert abs(rank - q * len(s)) <= 0.01 * len(s) + 1, (r.cohort, q)
