"""The analytics-response, KPI, campaign and store queries stated in SQL (DuckDB), used by the tests.

Each constant is a complete query over views named after the input tables.
Defaults match the jobs: needle ``lumo``, push campaign ``Lumo Android push``,
weekly run on 2025-01-08, daily run on 2025-03-15 and a backfill of
2024-07-01..2025-06-29.
"""

_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY report, account_id, app_id, date_from, date_to
        ORDER BY fetched_at DESC, response_id DESC) AS rn_
    FROM api_responses WHERE http_status = 200 AND body IS NOT NULL
  ) WHERE rn_ = 1
),
rows_ AS (
  SELECT report, account_id, app_id, date_from, date_to, response_id,
         CAST(unnest(range(0, len(body.data))) AS INTEGER) AS row_index,
         unnest(body.data) AS e
  FROM latest WHERE body.data IS NOT NULL
)"""

ANALYTICS_REPORT_ROWS_SQL = "WITH " + _LATEST + """
SELECT report, account_id, app_id, date_from, date_to, response_id, row_index,
       list_transform(e.dimensions, lambda d: d.id) AS dim_ids,
       list_transform(e.dimensions, lambda d: d.name) AS dim_names,
       e.metrics AS metrics
FROM rows_"""

_TOTALS = """
totals AS (
  SELECT account_id, app_id, date_from AS date,
         coalesce(body.totals[1], 0) AS users, coalesce(body.totals[2], 0) AS new_users,
         coalesce(body.totals[3], 0) AS vod_conversion, coalesce(body.totals[4], 0) AS simple_conversion
  FROM latest WHERE report = 'traffic_totals'
)"""

ANALYTICS_REPORT_TOTALS_SQL = "WITH " + _LATEST + "," + _TOTALS + "\nSELECT * FROM totals"

FETCH_STATUS_REPORT_SQL = """
SELECT report, account_id, app_id, date_from, date_to,
       count(*) AS responses,
       count(*) FILTER (WHERE NOT (http_status = 200 AND body IS NOT NULL)) AS failures,
       count(*) FILTER (WHERE http_status = 200 AND body IS NOT NULL) AS successes,
       count(*) FILTER (WHERE http_status = 200 AND body IS NOT NULL) > 0 AS usable,
       count(DISTINCT body) FILTER (WHERE http_status = 200 AND body IS NOT NULL) > 1 AS revised,
       max(fetched_at) FILTER (WHERE http_status = 200 AND body IS NOT NULL) AS latest_fetch
FROM api_responses GROUP BY ALL"""

_SPLITS = r"""
acq AS (
  SELECT account_id, date_from AS date, CAST(e.metrics[1] AS DECIMAL(38,9)) AS v,
         e.dimensions[1].name IS NULL
         OR lower(regexp_replace(e.dimensions[1].name, '^\s+|\s+$', '', 'g'))
            IN ('органика', 'organic', '(organic)', '(not set)', 'none', '') AS org
  FROM rows_ WHERE report = 'acquisition'
),
acq_days AS (SELECT DISTINCT account_id, date_from AS date FROM latest WHERE report = 'acquisition'),
installs_ AS (
  SELECT d.account_id, d.date,
         CAST(round_even(coalesce(sum(v) FILTER (WHERE org), 0), 0) AS BIGINT) AS app_organic,
         CAST(round_even(coalesce(sum(v), 0) - coalesce(sum(v) FILTER (WHERE org), 0), 0) AS BIGINT) AS app_non_organic
  FROM acq_days d LEFT JOIN acq a ON a.account_id = d.account_id AND a.date = d.date
  GROUP BY d.account_id, d.date
),
trf AS (
  SELECT account_id, date_from AS date, CAST(e.metrics[1] AS DECIMAL(38,9)) AS v,
         coalesce(lower(e.dimensions[1].id) IN ('direct', 'organic', 'internal'), false) AS org
  FROM rows_ WHERE report = 'traffic'
),
trf_days AS (SELECT DISTINCT account_id, date_from AS date FROM latest WHERE report = 'traffic'),
visitors_ AS (
  SELECT d.account_id, d.date,
         CAST(round_even(coalesce(sum(v) FILTER (WHERE org), 0), 0) AS BIGINT) AS ym_organic,
         CAST(round_even(coalesce(sum(v), 0) - coalesce(sum(v) FILTER (WHERE org), 0), 0) AS BIGINT) AS ym_non_organic
  FROM trf_days d LEFT JOIN trf t ON t.account_id = d.account_id AND t.date = d.date
  GROUP BY d.account_id, d.date
),
site_ AS (
  SELECT account_id, date,
         CAST(round_even(sum(CAST(new_users AS DECIMAL(38,9))), 0) AS BIGINT) AS new_users,
         CAST(round_even(CAST(CASE WHEN count(*) = 1 THEN max(vod_conversion) WHEN sum(users) = 0 THEN 0
                ELSE sum(vod_conversion * users) / sum(users) END AS DECIMAL(38,9)), 2) AS DECIMAL(9,2)) AS vod_conversion,
         CAST(round_even(CAST(CASE WHEN count(*) = 1 THEN max(simple_conversion) WHEN sum(users) = 0 THEN 0
                ELSE sum(simple_conversion * users) / sum(users) END AS DECIMAL(38,9)), 2) AS DECIMAL(9,2)) AS simple_conversion
  FROM totals GROUP BY account_id, date
),
kpi AS (
  SELECT coalesce(i.account_id, v.account_id, s.account_id) AS account_id,
         coalesce(i.date, v.date, s.date) AS date,
         coalesce(i.app_organic, 0) AS app_organic, coalesce(i.app_non_organic, 0) AS app_non_organic,
         coalesce(v.ym_organic, 0) AS ym_organic, coalesce(v.ym_non_organic, 0) AS ym_non_organic,
         coalesce(s.new_users, 0) AS new_users,
         coalesce(s.vod_conversion, 0) AS vod_conversion,
         coalesce(s.simple_conversion, 0) AS simple_conversion
  FROM installs_ i
  FULL OUTER JOIN visitors_ v ON v.account_id = i.account_id AND v.date = i.date
  FULL OUTER JOIN site_ s ON s.account_id = coalesce(i.account_id, v.account_id)
                         AND s.date = coalesce(i.date, v.date)
)"""

_KPI = "WITH " + _LATEST + "," + _TOTALS + "," + _SPLITS

INSTALL_SPLIT_SQL = _KPI + "\nSELECT * FROM installs_"
VISITOR_SPLIT_SQL = _KPI + "\nSELECT * FROM visitors_"
SITE_TOTALS_SQL = _KPI + "\nSELECT * FROM site_"
DAILY_KPI_SQL = _KPI + "\nSELECT * FROM kpi"

_NUM = (r"CASE WHEN regexp_full_match(replace(replace(replace({v}, chr(160), ''), ' ', ''), ',', '.'), "
        r"'[+-]?(\d+\.?\d*|\.\d+)') "
        r"THEN CAST(replace(replace(replace({v}, chr(160), ''), ' ', ''), ',', '.') AS {t}) END")

KPI_RATIOS_SQL = _KPI + f"""
, cells AS (
  SELECT account_id, date,
         max(value) FILTER (WHERE metric = 'row_11') AS num_text,
         max(value) FILTER (WHERE metric = 'row_07') AS den_text
  FROM metric_cells GROUP BY account_id, date
),
parsed AS (
  SELECT k.account_id, k.date, k.app_non_organic,
         {_NUM.format(v='c.num_text', t='DOUBLE')} AS num,
         coalesce({_NUM.format(v='c.den_text', t='DOUBLE')}, 0) AS den
  FROM kpi k LEFT JOIN cells c ON c.account_id = k.account_id AND c.date = k.date
)
SELECT account_id, date,
       CASE WHEN app_non_organic <> 0 AND num IS NOT NULL THEN num / app_non_organic END AS ratio_per_install,
       CASE WHEN num IS NULL THEN NULL WHEN den = 0 THEN num ELSE num / den END AS ratio_per_row_07
FROM parsed"""

_CAMPAIGN = """
cd_rows AS (
  SELECT account_id, date_from, response_id, row_index,
         CAST(try_strptime(e.dimensions[1].name, '%Y-%m-%d') AS DATE) AS date,
         e.dimensions[2].name AS campaign,
         CAST(trunc(e.metrics[1]) AS BIGINT) AS impressions,
         CAST(trunc(e.metrics[2]) AS BIGINT) AS clicks,
         CAST(trunc(e.metrics[3]) AS BIGINT) AS installations
  FROM rows_ WHERE report = 'campaign' AND e.dimensions[2].name IS NOT NULL
),
cd AS (
  SELECT account_id, date, campaign, impressions, clicks, installations FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, date, campaign
                                 ORDER BY date_from DESC, response_id DESC, row_index DESC) AS rn_
    FROM cd_rows
  ) WHERE rn_ = 1
),
push AS (
  SELECT account_id, CAST(try_strptime(e.dimensions[1].name, '%Y-%m-%d') AS DATE) AS date,
         sum(CAST(trunc(e.metrics[1]) AS BIGINT)) AS received
  FROM rows_ WHERE report = 'push' AND coalesce(contains(lower(e.dimensions[2].name), 'lumo'), false)
  GROUP BY ALL
),
cs AS (
  SELECT c.* FROM cd c
  WHERE NOT (c.campaign = 'Lumo Android push'
             AND EXISTS (SELECT 1 FROM push p WHERE p.account_id = c.account_id AND p.date = c.date))
  UNION ALL
  SELECT p.account_id, p.date, 'Lumo Android push', p.received,
         coalesce(c.clicks, 0), coalesce(c.installations, 0)
  FROM push p LEFT JOIN cd c
    ON c.account_id = p.account_id AND c.date = p.date AND c.campaign = 'Lumo Android push'
),
stored AS (SELECT DISTINCT account_id, date, campaign, impressions, clicks, installations FROM campaign_days),
merged AS (
  SELECT coalesce(s.account_id, t.account_id) AS account_id, coalesce(s.date, t.date) AS date,
         coalesce(s.campaign, t.campaign) AS campaign,
         CASE WHEN s.account_id IS NOT NULL THEN s.impressions ELSE t.impressions END AS impressions,
         CASE WHEN s.account_id IS NOT NULL THEN s.clicks ELSE t.clicks END AS clicks,
         CASE WHEN s.account_id IS NOT NULL THEN s.installations ELSE t.installations END AS installations,
         CASE WHEN s.account_id IS NULL THEN 'kept'
              WHEN t.account_id IS NULL THEN 'inserted'
              WHEN s.impressions IS NOT DISTINCT FROM t.impressions AND s.clicks IS NOT DISTINCT FROM t.clicks
                   AND s.installations IS NOT DISTINCT FROM t.installations THEN 'unchanged'
              ELSE 'updated' END AS action
  FROM stored t FULL OUTER JOIN cs s
    ON s.account_id = t.account_id AND s.date = t.date AND s.campaign = t.campaign
)"""

_CAMP = "WITH " + _LATEST + "," + _CAMPAIGN

CAMPAIGN_DAILY_SQL = _CAMP + "\nSELECT * FROM cd"
PUSH_IMPRESSIONS_SQL = _CAMP + "\nSELECT * FROM push"
CAMPAIGN_STATS_SQL = _CAMP + "\nSELECT * FROM cs"
CAMPAIGN_STATS_MERGE_SQL = _CAMP + "\nSELECT * FROM merged"
CAMPAIGN_WEEKLY_TOTALS_SQL = _CAMP + """
SELECT account_id, CAST(date_trunc('week', date) AS DATE) AS week_start, campaign,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(installations) AS BIGINT) AS installations,
       CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS ctr
FROM merged GROUP BY ALL"""
CAMPAIGN_WEEK_JOB_SQL = _CAMP + """
SELECT * FROM merged m
WHERE date BETWEEN DATE '2024-12-30' AND DATE '2025-01-05' AND action <> 'kept'
  AND NOT (campaign = 'Lumo Android push' AND EXISTS (
    SELECT 1 FROM (
      SELECT account_id, date_from, date_to FROM api_responses WHERE report IN ('campaign', 'push')
      GROUP BY report, account_id, app_id, date_from, date_to
      HAVING count(*) FILTER (WHERE http_status = 200 AND body IS NOT NULL) = 0) f
    WHERE f.account_id = m.account_id AND m.date BETWEEN f.date_from AND f.date_to))"""

_KPI_MERGE = """
, stored AS (SELECT DISTINCT * EXCLUDE (updated_at) FROM kpi_days),
src AS (SELECT * FROM kpi WHERE date BETWEEN {start} AND {end}),
merged AS (
  SELECT coalesce(s.account_id, t.account_id) AS account_id, coalesce(s.date, t.date) AS date,
         CASE WHEN s.account_id IS NOT NULL THEN s.app_organic ELSE t.app_organic END AS app_organic,
         CASE WHEN s.account_id IS NOT NULL THEN s.app_non_organic ELSE t.app_non_organic END AS app_non_organic,
         CASE WHEN s.account_id IS NOT NULL THEN s.ym_organic ELSE t.ym_organic END AS ym_organic,
         CASE WHEN s.account_id IS NOT NULL THEN s.ym_non_organic ELSE t.ym_non_organic END AS ym_non_organic,
         CASE WHEN s.account_id IS NOT NULL THEN s.new_users ELSE t.new_users END AS new_users,
         CASE WHEN s.account_id IS NOT NULL THEN s.vod_conversion ELSE t.vod_conversion END AS vod_conversion,
         CASE WHEN s.account_id IS NOT NULL THEN s.simple_conversion ELSE t.simple_conversion END
           AS simple_conversion,
         CASE WHEN s.account_id IS NULL THEN 'kept' WHEN t.account_id IS NULL THEN 'inserted'
              ELSE 'overwritten' END AS action
  FROM stored t FULL OUTER JOIN src s ON s.account_id = t.account_id AND s.date = t.date
)"""

KPI_BACKFILL_SQL = _KPI + _KPI_MERGE.format(start="DATE '2024-07-01'", end="DATE '2025-06-29'") + \
    "\nSELECT * FROM merged"
DAILY_KPI_JOB_SQL = _KPI + _KPI_MERGE.format(start="DATE '2025-03-14'", end="DATE '2025-03-14'") + \
    "\nSELECT * FROM merged WHERE action <> 'kept'"

DAILY_KPI_UPSERT_SQL = _KPI + _KPI_MERGE.format(start="DATE '0001-01-01'", end="DATE '9999-12-31'") + """
SELECT m.*, CASE WHEN m.action = 'kept' THEN k.updated_at ELSE TIMESTAMP '2025-06-30 00:00:00' END AS updated_at
FROM merged m LEFT JOIN (SELECT DISTINCT account_id, date, updated_at FROM kpi_days) k
  ON k.account_id = m.account_id AND k.date = m.date"""

KPI_METRIC_CELLS_UPSERT_SQL = _KPI + """
, cells AS (
  UNPIVOT (
    SELECT account_id, date,
           CAST(app_organic AS VARCHAR) AS app_organic, CAST(app_non_organic AS VARCHAR) AS app_non_organic,
           CAST(ym_organic AS VARCHAR) AS ym_organic, CAST(ym_non_organic AS VARCHAR) AS ym_non_organic,
           CAST(new_users AS VARCHAR) AS new_users,
           replace(CAST(CAST(vod_conversion AS DOUBLE) AS VARCHAR), '.', ',') AS vod_conversion,
           replace(CAST(CAST(simple_conversion AS DOUBLE) AS VARCHAR), '.', ',') AS simple_conversion
    FROM kpi)
  ON app_organic, app_non_organic, ym_organic, ym_non_organic, new_users, vod_conversion, simple_conversion
  INTO NAME metric VALUE value
),
stored AS (SELECT DISTINCT account_id, date, metric, value FROM metric_cells),
known AS (SELECT DISTINCT account_id, date FROM stored)
SELECT t.account_id, t.date, t.metric, t.value, 'kept' AS action FROM stored t
WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.account_id = t.account_id AND c.date = t.date
                  AND c.metric = t.metric)
UNION ALL
SELECT c.account_id, c.date, c.metric, c.value,
       CASE WHEN EXISTS (SELECT 1 FROM known k WHERE k.account_id = c.account_id AND k.date = c.date)
            THEN 'written' ELSE 'appended' END
FROM cells c"""

_STORE = r"""
lines AS (
  SELECT DISTINCT account_id, file_name, date_text, visitors_text, installs_text, conversion_text,
         peer_median_text, peer_p25_text, peer_p75_text, notes
  FROM store_pages
),
parts AS (
  SELECT *, regexp_extract(date_text, '^\s*(\d{1,2})\s+(\S+)\s+(\d{4})[\s\x{202F}]+г\.\s*$',
                           ['d', 'm', 'y']) AS p
  FROM lines
),
months(token, mon) AS (VALUES
  ('янв.', 1), ('фев.', 2), ('февр.', 2), ('мар.', 3), ('апр.', 4), ('мая', 5), ('май.', 5),
  ('июн.', 6), ('июл.', 7), ('авг.', 8), ('сен.', 9), ('сент.', 9), ('окт.', 10),
  ('ноя.', 11), ('нояб.', 11), ('дек.', 12),
  ('января', 1), ('февраля', 2), ('марта', 3), ('апреля', 4), ('июня', 6), ('июля', 7),
  ('августа', 8), ('сентября', 9), ('октября', 10), ('ноября', 11), ('декабря', 12)
),
dated AS (
  SELECT l.*, TRY_CAST(printf('%s-%02d-%s', p.y, m.mon, lpad(p.d, 2, '0')) AS DATE) AS date
  FROM parts l LEFT JOIN months m ON m.token = l.p.m
),
typed AS (
  SELECT account_id, file_name, date_text, date, visitors_text, installs_text, conversion_text,
         peer_median_text, peer_p25_text, peer_p75_text,
         TRY_CAST(regexp_replace(visitors_text, '[ \x{00A0}\x{202F}]', '', 'g') AS BIGINT) AS visitors,
         TRY_CAST(regexp_replace(installs_text, '[ \x{00A0}\x{202F}]', '', 'g') AS BIGINT) AS installs,
         {pct_conversion} AS conversion, {pct_median} AS peer_median,
         {pct_p25} AS peer_p25, {pct_p75} AS peer_p75
  FROM dated WHERE date IS NOT NULL
),
daily AS (
  SELECT account_id, date, visitors, installs, conversion, peer_median, peer_p25, peer_p75 FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, date ORDER BY file_name, date_text, visitors_text,
              installs_text, conversion_text, peer_median_text, peer_p25_text, peer_p75_text) AS rn_ FROM typed
  ) WHERE rn_ = 1
)"""


def _pct(col: str) -> str:
    cleaned = (f"regexp_replace(replace(regexp_replace({col}, '[ \\x{{00A0}}\\x{{202F}}]', '', 'g'), ',', '.'), "
               f"'%$', '')")
    return (f"CASE WHEN regexp_full_match({cleaned}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') "
            f"THEN CAST({cleaned} AS DECIMAL(9,2)) END")


_STORE_SQL = _STORE.replace("{pct_conversion}", _pct("conversion_text")) \
    .replace("{pct_median}", _pct("peer_median_text")) \
    .replace("{pct_p25}", _pct("peer_p25_text")).replace("{pct_p75}", _pct("peer_p75_text"))

STORE_PERFORMANCE_DAILY_SQL = "WITH " + _STORE_SQL + "\nSELECT * FROM daily"

STORE_CONVERSION_WEEKLY_SQL = "WITH " + _STORE_SQL + """
, w AS (
  SELECT account_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
         CAST(sum(visitors) AS BIGINT) AS visitors, CAST(sum(installs) AS BIGINT) AS installs, count(*) AS days
  FROM daily GROUP BY ALL
)
SELECT *, CASE WHEN visitors <> 0
               THEN CAST(CAST(floor((installs * 20000 + visitors) / (visitors * 2)) AS DECIMAL(38,0)) / 100
                         AS DECIMAL(9,2)) END AS conversion
FROM w"""

STORE_CONVERSION_SYNC_SQL = "WITH " + _STORE_SQL + f"""
, known AS (SELECT DISTINCT account_id, date FROM metric_cells),
stored AS (
  SELECT account_id, date, max(value) AS stored_value FROM metric_cells
  WHERE metric = 'store_conversion' GROUP BY ALL
),
j AS (
  SELECT d.account_id, d.date, d.conversion, s.stored_value,
         k.account_id IS NOT NULL AS known_,
         {_NUM.format(v='s.stored_value', t='DECIMAL(38,10)')} AS stored_num
  FROM daily d
  LEFT JOIN known k ON k.account_id = d.account_id AND k.date = d.date
  LEFT JOIN stored s ON s.account_id = d.account_id AND s.date = d.date
  WHERE d.conversion IS NOT NULL
),
a AS (
  SELECT *, CASE WHEN NOT known_ THEN 'missing_date'
                 WHEN stored_num IS NULL OR abs(stored_num - conversion) > 0.01 THEN 'updated'
                 ELSE 'unchanged' END AS action
  FROM j
)
SELECT account_id, date, conversion, stored_value,
       CASE WHEN action = 'updated' THEN replace(CAST(conversion AS VARCHAR), '.', ',')
            WHEN action = 'unchanged' THEN stored_value END AS new_value,
       action
FROM a"""

ORGANIC_SHARE_DAILY_SQL = _KPI + "," + _STORE_SQL + """
SELECT k.account_id, k.date,
       CASE WHEN k.app_organic + k.app_non_organic <> 0
            THEN k.app_organic / (k.app_organic + k.app_non_organic) END AS install_share,
       CASE WHEN k.ym_organic + k.ym_non_organic <> 0
            THEN k.ym_organic / (k.ym_organic + k.ym_non_organic) END AS visitor_share,
       d.conversion AS store_conversion
FROM kpi k LEFT JOIN daily d ON d.account_id = k.account_id AND d.date = k.date"""
