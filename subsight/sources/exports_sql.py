"""The export-file reader and control totals stated in SQL (DuckDB), used by the tests."""

_BODY = r"""
lines AS (SELECT DISTINCT file_name, line_no, line FROM export_lines),
layouts AS (
  SELECT file_name,
         coalesce(bool_or(starts_with(line, '№')) FILTER (WHERE line_no = 1), false) AS plain,
         min(line_no) FILTER (WHERE starts_with(line, 'ID платежа')) AS header_
  FROM lines GROUP BY file_name
),
files AS (SELECT file_name, plain, CASE WHEN plain THEN 1 ELSE header_ END AS header_no FROM layouts),
body AS (
  SELECT l.file_name, l.line_no, l.line, f.plain,
         CASE WHEN f.plain THEN list_slice(string_split(l.line, ';'), 2, len(string_split(l.line, ';')))
              ELSE string_split(l.line, ';') END AS fields
  FROM lines l JOIN files f ON f.file_name = l.file_name
  WHERE l.line_no > f.header_no AND l.line <> ''
)"""


def _v(i: int) -> str:
    return f"nullif(fields[{i}], '')"


PAYMENT_EXPORT_INGEST_SQL = "WITH " + _BODY + f"""
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       {_v(1)} AS payment_id,
       TRY_CAST(replace({_v(2)}, ',', '.') AS DECIMAL(18,2)) AS amount,
       {_v(3)} AS status,
       CASE WHEN regexp_full_match({_v(4)}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            THEN TRY_CAST({_v(4)} AS TIMESTAMP) END AS paid_at,
       TRY_CAST({_v(5)} AS BIGINT) AS package_id,
       {_v(6)} AS package,
       TRY_CAST({_v(7)} AS BIGINT) AS user_id,
       {_v(8)} AS email, {_v(9)} AS device_id, {_v(10)} AS decline_reason, {_v(11)} AS refund,
       TRY_CAST(replace({_v(12)}, ',', '.') AS DECIMAL(18,2)) AS refund_amount,
       TRY_CAST({_v(13)} AS BIGINT) AS subscription_id,
       {_v(14)} AS platform, {_v(15)} AS app, {_v(16)} AS payment_type,
       TRY_CAST({_v(17)} AS INTEGER) AS promo
FROM body WHERE len(fields) = 17"""

EXPORT_CONTROL_TOTALS_SQL = "WITH " + _BODY + r"""
, per_file AS (
  SELECT l.file_name,
         max(regexp_extract(l.line, '^total;(.*)$', 1)) FILTER (WHERE starts_with(l.line, 'total;')) AS c_,
         max(regexp_extract(l.line, '^sum;(.*)$', 1)) FILTER (WHERE starts_with(l.line, 'sum;')) AS s_,
         count(*) FILTER (WHERE l.line_no > f.header_no AND l.line <> '') AS body_count,
         CAST(coalesce(sum(TRY_CAST(replace(string_split(l.line, ';')[2], ',', '.') AS DECIMAL(28,2)))
                       FILTER (WHERE l.line_no > f.header_no AND l.line <> ''), 0) AS DECIMAL(28,2)) AS body_sum
  FROM lines l JOIN files f ON f.file_name = l.file_name
  WHERE NOT f.plain
  GROUP BY l.file_name
),
typed AS (
  SELECT file_name,
         CAST(trunc(TRY_CAST(replace(trim(c_), ',', '.') AS DECIMAL(28,2))) AS BIGINT) AS stated_count,
         CAST(trunc(TRY_CAST(replace(trim(s_), ',', '.') AS DECIMAL(28,2))) AS BIGINT) AS stated_sum,
         body_count, body_sum
  FROM per_file
)
SELECT *, coalesce(stated_count = body_count AND stated_sum = CAST(trunc(body_sum) AS BIGINT), false) AS matches
FROM typed"""
