"""The payment-conversion reports stated in SQL (DuckDB), used by the tests to check the Spark jobs.

Each constant is a complete query over views named after the input tables.
The lifecycle stage is stated here in its sequential form - running counts
over an ordered window per subscription - which is independent of the
aggregation-based classifier the Spark jobs use.
"""

#: Rows of one payment_id within one export file are told apart by their other
#: columns (nulls first), the same deterministic pick as the Spark jobs make.
_TIE = ", ".join(f"{c} NULLS FIRST" for c in (
    "amount", "status", "paid_at", "package_id", "package", "email", "device_id", "payment_type", "promo",
    "decline_reason", "refund", "refund_amount", "app"))

_ONE = f"""
one AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY export_file, {_TIE}) AS rn_ FROM payments
  ) WHERE rn_ = 1
)"""

_ELIGIBLE = {
    "after_promo": "NOT is_promo AND is_auto AND had_promo",
    "promo_or_primary": "NOT is_promo AND ((is_auto AND had_promo) OR (is_prim AND NOT had_promo))",
    "first_autopay": "NOT is_promo AND is_auto",
}


def _staged(rule: str) -> str:
    return _ONE + f""",
ok AS (
  SELECT *, coalesce(promo = 1, false) AS is_promo,
         coalesce(lower(trim(payment_type)) = 'автоплатеж', false) AS is_auto,
         coalesce(lower(trim(payment_type)) = 'первичный', false) AS is_prim
  FROM one WHERE lower(status) = 'успешно' AND email IS NOT NULL AND package_id IS NOT NULL
),
w1 AS (
  SELECT *, coalesce(bool_or(is_promo) OVER (
      PARTITION BY email, package_id ORDER BY paid_at NULLS LAST, payment_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS had_promo
  FROM ok
),
w2 AS (SELECT *, {_ELIGIBLE[rule]} AS eligible FROM w1),
w3 AS (
  SELECT *, coalesce(sum(CASE WHEN eligible THEN 1 ELSE 0 END) OVER (
      PARTITION BY email, package_id ORDER BY paid_at NULLS LAST, payment_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_before
  FROM w2
),
staged AS (
  SELECT payment_id, email, package_id, package, device_id, paid_at, amount,
         CASE WHEN is_promo THEN 'promo'
              WHEN eligible AND n_before = 0 THEN 'full'
              WHEN is_auto AND n_before > 0 THEN 'repeat'
              ELSE 'other' END AS stage
  FROM w3
)"""


_INSTALLS = """
inst AS (
  SELECT row_no, profile_id,
         CASE WHEN tracker_name IN ('null', 'None', 'N/A') THEN NULL ELSE tracker_name END AS tracker_name
  FROM installs WHERE profile_id IS NOT NULL
),
imap AS (
  SELECT profile_id, tracker_name FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY row_no) AS rn_ FROM inst
  ) WHERE rn_ = 1
)"""

_LABEL = ("email || ' — ' || coalesce(device_id, 'unknown') || ' — [' || tracker || '] — ' "
          "|| CAST(amount AS VARCHAR) || '₽'")
_USER = "email || ' — ' || coalesce(device_id, 'unknown')"
_YM = "CAST(year(paid_at) AS INTEGER) AS year, CAST(month(paid_at) AS INTEGER) AS month"
_ISO = "CAST(isoyear(paid_at) AS INTEGER) AS iso_year, CAST(weekofyear(paid_at) AS INTEGER) AS iso_week"
_WEEK = "CAST(date_trunc('week', paid_at) AS DATE) AS week_start"


def _attributed(stage: str, dedup: bool) -> str:
    source = "imap" if dedup else "inst"
    return f""",
attributed AS (
  SELECT s.*, coalesce(i.tracker_name, 'unknown') AS tracker
  FROM staged s LEFT JOIN {source} i ON s.device_id = i.profile_id
  WHERE s.stage = '{stage}'
)"""


def _with(rule: str, extra: str = "") -> str:
    return "WITH " + _staged(rule) + extra


PAYMENT_STAGES_SQL = _with("after_promo") + "\nSELECT * FROM staged"
PAYMENT_STAGES_PROMO_OR_PRIMARY_SQL = _with("promo_or_primary") + "\nSELECT * FROM staged"
PAYMENT_STAGES_FIRST_AUTOPAY_SQL = _with("first_autopay") + "\nSELECT * FROM staged"

WEEKLY_CONVERSIONS_SQL = _with("after_promo") + f"""
, rep AS (
  SELECT {_ISO}, package, {_WEEK},
         list_sort(list(DISTINCT {_USER})) AS users, count(DISTINCT {_USER}) AS n_users
  FROM staged WHERE stage = 'full' AND paid_at IS NOT NULL
  GROUP BY ALL
)
SELECT iso_year, iso_week, package, week_start, CAST(week_start + INTERVAL 6 DAY AS DATE) AS week_end,
       users, n_users, CAST(sum(n_users) OVER () AS BIGINT) AS grand_total
FROM rep"""

MONTHLY_CONVERSIONS_SQL = _with("after_promo") + f"""
, rep AS (
  SELECT {_YM}, package,
         list_sort(list(DISTINCT {_USER})) AS users, count(DISTINCT {_USER}) AS n_users
  FROM staged WHERE stage = 'full' AND paid_at IS NOT NULL
  GROUP BY ALL
)
SELECT *, CAST(sum(n_users) OVER () AS BIGINT) AS grand_total FROM rep"""

PAYMENT_TRACKERS_SQL = "WITH " + _ONE + "," + _INSTALLS + """
SELECT o.payment_id, o.amount, o.package, o.device_id, i.tracker_name
FROM one o JOIN imap i ON o.device_id = i.profile_id"""

TRACKER_REVENUE_SQL = "WITH " + _ONE + "," + _INSTALLS + """
SELECT i.tracker_name, CAST(sum(o.amount) AS DECIMAL(28,2)) AS revenue, count(*) AS payments
FROM one o JOIN imap i ON o.device_id = i.profile_id
WHERE i.tracker_name IS NOT NULL
GROUP BY i.tracker_name"""


def _monthly_labels(rule: str, dedup: bool) -> str:
    return _with(rule, "," + _INSTALLS + _attributed("full", dedup)) + f"""
, rep AS (
  SELECT {_YM}, package, list_sort(list(DISTINCT {_LABEL})) AS labels, count(DISTINCT {_LABEL}) AS n_labels
  FROM attributed WHERE paid_at IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(n_labels) OVER () AS BIGINT) AS grand_total FROM rep"""


def _monthly_tracker(rule: str, dedup: bool, stage: str) -> str:
    measure = ("count(DISTINCT email) AS payers" if stage == "full" else "count(*) AS payments")
    return _with(rule, "," + _INSTALLS + _attributed(stage, dedup)) + f"""
SELECT {_YM}, tracker, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, {measure}
FROM attributed WHERE paid_at IS NOT NULL GROUP BY ALL"""


MONTHLY_ATTRIBUTED_CONVERSIONS_SQL = _monthly_labels("after_promo", True)
MONTHLY_ATTRIBUTED_CONVERSIONS_FIRST_AUTOPAY_SQL = _monthly_labels("first_autopay", False)
MONTHLY_TRACKER_CONVERSIONS_SQL = _monthly_tracker("after_promo", True, "full")
MONTHLY_TRACKER_CONVERSIONS_FIRST_AUTOPAY_SQL = _monthly_tracker("first_autopay", False, "full")
MONTHLY_TRACKER_REPEATS_SQL = _monthly_tracker("after_promo", True, "repeat")
MONTHLY_TRACKER_REPEATS_FIRST_AUTOPAY_SQL = _monthly_tracker("first_autopay", False, "repeat")

WEEKLY_ATTRIBUTED_CONVERSIONS_SQL = _with("after_promo", "," + _INSTALLS + _attributed("full", False)) + f"""
, rep AS (
  SELECT {_ISO}, package, {_WEEK},
         list_sort(list(DISTINCT {_LABEL})) AS labels, count(DISTINCT {_LABEL}) AS n_labels
  FROM attributed WHERE paid_at IS NOT NULL GROUP BY ALL
)
SELECT iso_year, iso_week, package, week_start, CAST(week_start + INTERVAL 6 DAY AS DATE) AS week_end,
       labels, n_labels, CAST(sum(n_labels) OVER () AS BIGINT) AS grand_total
FROM rep"""

WEEKLY_TRACKER_CONVERSIONS_SQL = _with("after_promo", "," + _INSTALLS + _attributed("full", False)) + f"""
, kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY email, device_id, tracker, amount
        ORDER BY package_id, paid_at NULLS LAST, payment_id) AS rn_
    FROM attributed
  ) WHERE rn_ = 1 AND paid_at IS NOT NULL
)
SELECT {_ISO}, tracker, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) AS conversions
FROM kept GROUP BY ALL"""

WEEKLY_TRACKER_REPEATS_SQL = _with("promo_or_primary", "," + _INSTALLS + _attributed("repeat", False)) + f"""
, kept AS (
  SELECT DISTINCT {_ISO}, email, device_id, tracker, amount FROM attributed WHERE paid_at IS NOT NULL
)
SELECT iso_year, iso_week, tracker, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) AS renewals
FROM kept GROUP BY ALL"""

WEEKLY_REPEAT_DETAILS_SQL = _with("promo_or_primary", "," + _INSTALLS + _attributed("repeat", False)) + f"""
, rows_ AS (SELECT *, {_ISO} FROM attributed WHERE paid_at IS NOT NULL)
SELECT payment_id, email, device_id, tracker, amount, paid_at, iso_year, iso_week,
       count(*) OVER (PARTITION BY iso_year, iso_week) AS week_rows
FROM rows_"""

_PAIRS = r"""
pairs AS (
  SELECT DISTINCT email, device_id FROM (
    SELECT unnest(regexp_extract_all(line, '(\S+@team\.example)\s+—\s+([0-9a-f]+)', 1)) AS email,
           unnest(regexp_extract_all(line, '(\S+@team\.example)\s+—\s+([0-9a-f]+)', 2)) AS device_id
    FROM exclusion_notes
  )
)"""

EXCLUSION_PAIRS_SQL = "WITH " + _PAIRS + "\nSELECT email, device_id FROM pairs"

_RESIDUAL = "WITH " + _ONE + "," + _PAIRS + r""",
inst AS (
  SELECT profile_id,
         CASE WHEN tracker_name IN ('null', 'None', 'N/A') THEN NULL ELSE tracker_name END AS tracker_name
  FROM installs WHERE profile_id IS NOT NULL
),
kept AS (
  SELECT o.* FROM one o
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.email = o.email AND p.device_id = o.device_id)
),
residual AS (
  SELECT k.payment_id, k.email, k.device_id, k.paid_at, k.amount,
         coalesce(i.tracker_name,
                  CASE WHEN strpos(k.app, '|') > 0
                       THEN regexp_replace(substr(k.app, strpos(k.app, '|') + 1), '^\s+', '') END) AS tracker
  FROM kept k LEFT JOIN inst i ON k.device_id = i.profile_id
)"""

RESIDUAL_PAYMENTS_SQL = _RESIDUAL + """
SELECT payment_id, email, device_id, paid_at, amount, tracker,
       coalesce(email, 'unknown') || ' — ' || coalesce(device_id, 'unknown') || ' — ['
       || coalesce(tracker, 'unknown') || '] — ' || CAST(amount AS VARCHAR) || '₽' AS label
FROM residual"""

RESIDUAL_MONTHLY_STATS_SQL = _RESIDUAL + f"""
SELECT {_YM}, tracker, count(DISTINCT email) AS users, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM residual WHERE paid_at IS NOT NULL AND tracker IS NOT NULL GROUP BY ALL"""

TRACKER_STAGE_REVENUE_SQL = _with("after_promo", "," + _INSTALLS) + f"""
, a AS (
  SELECT s.*, coalesce(i.tracker_name, 'unknown') AS tracker
  FROM staged s LEFT JOIN imap i ON s.device_id = i.profile_id
)
SELECT {_YM}, tracker, stage, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT email) AS payers
FROM a WHERE paid_at IS NOT NULL GROUP BY ALL"""

WEEKLY_STAGE_SUMMARY_SQL = _with("after_promo") + f"""
SELECT {_ISO}, package_id, stage, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT email) AS payers
FROM staged WHERE paid_at IS NOT NULL GROUP BY ALL"""

_LIFECYCLE = """
, life AS (
  SELECT email, package_id, count(*) AS payments, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at,
         min(paid_at) FILTER (WHERE stage = 'promo') AS first_promo_at,
         max(paid_at) FILTER (WHERE stage = 'full') AS full_at,
         count(*) FILTER (WHERE stage = 'repeat') AS renewals,
         CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
         bool_or(stage = 'full') AS converted
  FROM staged GROUP BY email, package_id
)"""

SUBSCRIPTION_LIFECYCLE_SQL = _with("after_promo") + _LIFECYCLE + "\nSELECT * FROM life"

PROMO_COHORT_CONVERSION_SQL = _with("after_promo") + _LIFECYCLE + """
SELECT CAST(year(first_promo_at) AS INTEGER) AS year, CAST(month(first_promo_at) AS INTEGER) AS month,
       count(*) AS subscriptions, count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE converted) / count(*) AS rate
FROM life WHERE first_promo_at IS NOT NULL GROUP BY ALL"""

ATTRIBUTION_COVERAGE_SQL = "WITH " + _ONE + "," + _INSTALLS + f"""
, ok AS (
  SELECT o.*, EXISTS (SELECT 1 FROM imap i WHERE i.profile_id = o.device_id) AS matched
  FROM one o
  WHERE lower(status) = 'успешно' AND email IS NOT NULL AND paid_at IS NOT NULL
)
SELECT {_YM}, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       count(*) FILTER (WHERE matched) AS matched,
       CAST(coalesce(sum(amount) FILTER (WHERE matched), 0) AS DECIMAL(28,2)) AS matched_revenue
FROM ok GROUP BY ALL"""

EXCLUSION_IMPACT_SQL = "WITH " + _ONE + "," + _PAIRS + f"""
, flagged AS (
  SELECT o.*, EXISTS (SELECT 1 FROM pairs p WHERE p.email = o.email AND p.device_id = o.device_id) AS excluded
  FROM one o WHERE paid_at IS NOT NULL
)
SELECT {_YM}, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       count(*) FILTER (WHERE excluded) AS excluded,
       CAST(coalesce(sum(amount) FILTER (WHERE excluded), 0) AS DECIMAL(28,2)) AS excluded_revenue
FROM flagged GROUP BY ALL"""
