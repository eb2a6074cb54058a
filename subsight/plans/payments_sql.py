"""The payment-hygiene and ledger reports stated in SQL (DuckDB), used by the tests."""

from subsight.plans.conversions_sql import _ONE

_YM = "CAST(year(paid_at) AS INTEGER) AS year, CAST(month(paid_at) AS INTEGER) AS month"

PAYMENT_QUALITY_REPORT_SQL = """
WITH id_rows AS (SELECT payment_id, count(*) AS n FROM payments GROUP BY payment_id)
SELECT p.export_file, count(*) AS rows, count(DISTINCT p.payment_id) AS distinct_ids,
       count(DISTINCT CASE WHEN i.n > 1 THEN p.payment_id END) AS repeated_ids,
       count(*) FILTER (WHERE paid_at IS NULL) AS null_paid_at,
       count(*) FILTER (WHERE email IS NULL) AS null_email,
       count(*) FILTER (WHERE device_id IS NULL) AS null_device_id,
       count(*) FILTER (WHERE package_id IS NULL) AS null_package_id,
       count(*) FILTER (WHERE promo IS NULL) AS null_promo,
       count(*) FILTER (WHERE NOT coalesce(lower(status) = 'успешно', false)) AS not_success,
       count(*) FILTER (WHERE lower(trim(status)) = 'успешно' AND status <> 'Успешно') AS status_variants
FROM payments p LEFT JOIN id_rows i ON i.payment_id = p.payment_id
GROUP BY p.export_file"""

DUPLICATE_PAYMENTS_SQL = """
SELECT payment_id, count(*) AS rows, count(DISTINCT export_file) AS files,
       count(DISTINCT (amount, status, paid_at, package_id, package, user_id, email, device_id,
                       decline_reason, refund, refund_amount, subscription_id, platform, app,
                       payment_type, promo)) = 1 AS identical
FROM payments GROUP BY payment_id HAVING count(*) > 1"""

LATE_PAYMENTS_SQL = """
WITH r AS (
  SELECT payment_id, export_file, paid_at,
         CAST(date_diff('day', CAST(date_trunc('week', paid_at) AS DATE),
                        TRY_CAST(regexp_extract(export_file, 'ReportPayments\\.(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE))
              / 7 AS INTEGER) AS weeks_late
  FROM payments WHERE paid_at IS NOT NULL
)
SELECT payment_id, export_file, min(paid_at) AS paid_at, max(weeks_late) AS weeks_late
FROM r WHERE weeks_late >= 1 GROUP BY payment_id, export_file"""

DECLINE_SUMMARY_SQL = "WITH " + _ONE + f"""
SELECT {_YM}, decline_reason, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       count(DISTINCT email) AS payers
FROM one WHERE lower(trim(status)) = 'отказ' AND paid_at IS NOT NULL GROUP BY ALL"""

REFUND_SUMMARY_SQL = "WITH " + _ONE + f"""
SELECT {_YM}, package_id, count(*) AS refunds,
       CAST(sum(coalesce(refund_amount, 0)) AS DECIMAL(28,2)) AS refunded
FROM one WHERE refund IS NOT NULL AND paid_at IS NOT NULL AND package_id IS NOT NULL GROUP BY ALL"""

SHARED_DEVICES_SQL = "WITH " + _ONE + """
SELECT device_id, count(DISTINCT email) AS emails, count(*) AS payments,
       list_sort(list(DISTINCT email)) AS emails_list
FROM one WHERE device_id IS NOT NULL AND email IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT email) >= 2"""

PACKAGE_NAME_HISTORY_SQL = """
WITH names AS (
  SELECT package_id, package, count(*) AS rows, min(paid_at) AS first_seen, max(paid_at) AS last_seen
  FROM payments WHERE package_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM names WHERE package_id IN (
  SELECT package_id FROM names GROUP BY package_id HAVING count(*) >= 2)"""

_TIE_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "amount", "status", "paid_at", "package_id", "email", "device_id", "payment_type", "promo"))

PAYMENT_LEDGER_SQL = f"""
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY export_file DESC, {_TIE_DESC}) AS rn_
    FROM payments
  ) WHERE rn_ = 1
),
seen AS (
  SELECT payment_id, min(export_file) AS first_file, max(export_file) AS last_file, count(*) AS copies
  FROM payments GROUP BY payment_id
)
SELECT l.payment_id, l.amount, l.status, l.paid_at, l.package_id, l.email, l.device_id, l.payment_type, l.promo,
       s.first_file, s.last_file, s.copies
FROM last l JOIN seen s ON s.payment_id = l.payment_id"""

INSTALL_ATTRIBUTION_MAP_SQL = """
WITH inst AS (
  SELECT row_no, profile_id,
         CASE WHEN tracker_name IN ('null', 'None', 'N/A') THEN NULL ELSE tracker_name END AS tracker_name
  FROM installs WHERE profile_id IS NOT NULL
)
SELECT profile_id, max(tracker_name) FILTER (WHERE rn_ = 1) AS tracker_name, count(*) AS install_rows,
       count(DISTINCT tracker_name) AS trackers
FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY row_no) AS rn_ FROM inst)
GROUP BY profile_id"""
