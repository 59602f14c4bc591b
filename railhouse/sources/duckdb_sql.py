"""DuckDB statements that state what the request and staging jobs return.

Independent restatements over the source tables (registered as views under
their table names), used to test the Spark jobs on small data.
"""

VALID_REQUESTS = """
valid_requests AS (
  SELECT request_id, TRY_CAST(start_date AS DATE) AS s, TRY_CAST(end_date AS DATE) AS e
  FROM fetch_requests
  WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
spine AS (
  SELECT request_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day
  FROM valid_requests WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
)"""

DATE_SPINE_SQL = f"WITH {VALID_REQUESTS} SELECT request_id, day FROM spine"

MISSING_FEED_DAYS_SQL = f"""WITH {VALID_REQUESTS}
SELECT day, count(*) AS requests FROM spine
WHERE day NOT IN (SELECT CAST(departureDate AS DATE) FROM train_runs)
GROUP BY day"""

STAGE_FEED_DAYS_SQL = f"""WITH {VALID_REQUESTS}
SELECT CAST(feed_date AS DATE) AS day, strftime(CAST(feed_date AS DATE), '%Y') AS year,
       strftime(CAST(feed_date AS DATE), '%m') AS month,
       strftime(CAST(feed_date AS DATE), '%Y/%m/%Y-%m-%d.json') AS path,
       CAST(count(*) AS INTEGER) AS pages, CAST(sum(length(body)) AS BIGINT) AS payload_chars
FROM feed_pages WHERE CAST(feed_date AS DATE) IN (SELECT day FROM spine)
GROUP BY 1, 2, 3, 4"""

# Feed field names, as declared.
_DECLARED = (
    "'trainNumber', 'departureDate', 'operatorUICCode', 'operatorShortCode', 'trainType', 'trainCategory', "
    "'commuterLineID', 'runningCurrently', 'cancelled', 'version', 'timetableType', 'timetableAcceptanceDate', "
    "'timeTableRows'"
)

SCHEMA_DRIFT_FIELDS_SQL = f"""
WITH arrays AS (
  SELECT page_id, CAST(body AS JSON) AS doc FROM feed_pages
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
),
elements AS (
  SELECT page_id, i, json_extract(doc, '$[' || i || ']') AS el
  FROM (SELECT page_id, doc, unnest(range(CAST(json_array_length(doc) AS BIGINT))) AS i FROM arrays)
),
fields AS (
  SELECT page_id, i, unnest(json_keys(el)) AS field FROM elements WHERE json_type(el) = 'OBJECT'
)
SELECT field, count(DISTINCT (page_id, i)) AS records, count(DISTINCT page_id) AS pages
FROM fields WHERE field NOT IN ({_DECLARED}) GROUP BY field"""

FETCH_FAILURE_REPORT_SQL = f"""WITH {VALID_REQUESTS},
tried AS (
  SELECT *, status IS NULL OR status >= 400 OR error IS NOT NULL AS failed,
         row_number() OVER (PARTITION BY feed_date ORDER BY attempted_at DESC, attempt_id DESC) AS nth
  FROM fetch_attempts
),
wanted AS (SELECT day, count(*) AS requests FROM spine GROUP BY day)
SELECT day, any_value(requests) AS requests, count(attempt_id) AS attempts,
       count(*) FILTER (WHERE failed) AS failed_attempts,
       max(attempted_at) FILTER (WHERE nth = 1) AS last_attempt,
       max(status) FILTER (WHERE nth = 1) AS last_status,
       max(error) FILTER (WHERE nth = 1) AS last_error,
       coalesce(max(CASE WHEN failed THEN 'failed' ELSE 'ok' END) FILTER (WHERE nth = 1), 'not tried') AS outcome
FROM wanted LEFT JOIN tried ON feed_date = strftime(day, '%Y-%m-%d')
GROUP BY day"""

RUNS_BY_TRAIN_SQL = """
WITH staged AS (
  SELECT * FROM train_runs QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY departureDate)
)
SELECT trainNumber, substr(departureDate, 1, 4) AS year, substr(departureDate, 6, 2) AS month, count(*) AS runs,
       min(departureDate) AS first_day, max(departureDate) AS last_day,
       CAST(sum(coalesce(len(timeTableRows), 0)) AS BIGINT) AS events
FROM staged GROUP BY 1, 2, 3"""
