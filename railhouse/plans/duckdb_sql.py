"""DuckDB statements that state what the layer and report jobs return.

They are independent, brute-force restatements of each job over the source
tables (registered as views under their table names), used to test the Spark
jobs on small data. They are not used by the jobs themselves.
"""

# Fetched runs with their run key.
KEYED_RUNS = """
keyed AS (
  SELECT md5(CAST(trainNumber AS VARCHAR) || departureDate || CAST(operatorUICCode AS VARCHAR)) AS route_sk, *
  FROM train_runs
)"""

# One row per event with its 1-based position.
EVENTS = """
events AS (
  SELECT route_sk, trainNumber, departureDate, fetched_at, version, trainCategory,
         operatorUICCode, operatorShortCode, timetableType,
         generate_subscripts(timeTableRows, 1) AS position, unnest(timeTableRows) AS e
  FROM keyed
)"""

BRONZE_RUNS_SQL = """
SELECT md5(CAST(trainNumber AS VARCHAR) || departureDate || CAST(operatorUICCode AS VARCHAR)) AS route_sk,
       trainNumber, departureDate, operatorUICCode, operatorShortCode, trainType, trainCategory,
       commuterLineID, runningCurrently, cancelled, version, timetableType, timetableAcceptanceDate
FROM train_runs
"""

STOP_FACTS_BODY = """
stops_ranked AS (
  SELECT md5(route_sk || e.stationShortCode) AS stop_sk, *,
         row_number() OVER (PARTITION BY md5(route_sk || e.stationShortCode)
                            ORDER BY position, trainNumber, departureDate, fetched_at, version) AS rn
  FROM events
),
stop_facts AS (
  SELECT stop_sk,
    max(trainNumber) FILTER (WHERE rn = 1) AS train_id,
    max(e.stationUICCode) FILTER (WHERE rn = 1) AS station_id,
    max(e.stationShortCode) FILTER (WHERE rn = 1) AS station_name,
    max(CASE WHEN e.type = 'ARRIVAL' THEN e.differenceInMinutes END) AS arrival_lateness,
    max(CASE WHEN e.type = 'DEPARTURE' THEN e.differenceInMinutes END) AS departure_lateness,
    max(CASE WHEN rn = 1 AND e.type = 'ARRIVAL' THEN CAST(replace(e.scheduledTime, 'Z', '') AS TIMESTAMP) END) AS arrival_schedule,
    max(CASE WHEN rn = 1 AND e.type = 'DEPARTURE' THEN CAST(replace(e.scheduledTime, 'Z', '') AS TIMESTAMP) END) AS departure_schedule,
    max(CASE WHEN e.type = 'ARRIVAL' THEN e.actualTime END) AS arrival_actual,
    max(CASE WHEN e.type = 'DEPARTURE' THEN e.actualTime END) AS departure_actual
  FROM stops_ranked
  GROUP BY stop_sk
)"""

STOP_FACTS_SQL = f"WITH {KEYED_RUNS}, {EVENTS}, {STOP_FACTS_BODY}\nSELECT * FROM stop_facts"

TRAIN_ROUTES_BODY = """
numbered AS (
  SELECT *, row_number() OVER (
      PARTITION BY trainNumber
      ORDER BY CAST(replace(e.scheduledTime, 'Z', '') AS TIMESTAMP) ASC NULLS LAST,
               departureDate, fetched_at, version, position) AS n
  FROM events
),
kept AS (SELECT * FROM numbered WHERE n % 2 = 1),
categories AS (
  SELECT trainNumber, trainCategory, max(n) AS last_n,
         first(operatorUICCode ORDER BY n) AS operator_id,
         first(operatorShortCode ORDER BY n) AS operator_code,
         first(timetableType ORDER BY n) AS timetable_type
  FROM kept GROUP BY trainNumber, trainCategory
),
train_routes AS (
  SELECT c.trainNumber AS train_id, c.trainCategory AS train_category,
         any_value(c.operator_id) AS operator_id, any_value(c.operator_code) AS operator_code,
         any_value(c.timetable_type) AS timetable_type,
         list(k.e.stationUICCode ORDER BY k.n) AS stop_ids,
         list(k.e.stationShortCode ORDER BY k.n) AS stop_names
  FROM categories c JOIN kept k ON k.trainNumber = c.trainNumber AND k.n <= c.last_n
  GROUP BY c.trainNumber, c.trainCategory
)"""

TRAIN_ROUTES_SQL = f"""WITH {KEYED_RUNS}, {EVENTS}, {TRAIN_ROUTES_BODY}
SELECT train_id, train_category, operator_id, operator_code, timetable_type, stop_ids, stop_names,
       array_to_string(list_filter(stop_names, lambda x: x IS NOT NULL), '-') AS stop_names_string
FROM train_routes"""


def corridor_body(origin: str = "KAJ", destination: str = "PSL", category: str = "Long-distance") -> str:
    """CTE ``gold`` for one corridor, after the stop-facts and train-routes CTEs."""
    return f"""
qualifying AS (
  SELECT DISTINCT train_id FROM (
    SELECT train_id, array_to_string(list_filter(stop_names, lambda x: x IS NOT NULL), ',') AS r
    FROM train_routes WHERE train_category = '{category}')
  WHERE r = '{origin}{destination}' OR (starts_with(r, '{origin},') AND ends_with(r, '{destination}'))
),
gold AS (
  SELECT train_id,
         CAST(coalesce(arrival_schedule, departure_schedule) AS DATE) AS day,
         max(CASE WHEN station_name = '{origin}' THEN coalesce(departure_lateness, 0) ELSE 0 END) AS KAJ_departure_timeliness,
         max(CASE WHEN station_name = '{destination}' THEN coalesce(arrival_lateness, 0) ELSE 0 END) AS HKI_arrival_timeliness
  FROM stop_facts WHERE train_id IN (SELECT train_id FROM qualifying)
  GROUP BY ALL
)"""


GOLD_PREFIX = f"WITH {KEYED_RUNS}, {EVENTS}, {STOP_FACTS_BODY}, {TRAIN_ROUTES_BODY}, {corridor_body()}"

CORRIDOR_TIMELINESS_SQL = GOLD_PREFIX + "\nSELECT * FROM gold"

# Current row per run: greatest version, latest fetch breaking ties.
CURRENT = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trainNumber, departureDate ORDER BY version DESC, fetched_at DESC) AS rn
    FROM train_runs) WHERE rn = 1
)"""

# Events of the current runs, with position and parsed scheduled time.
CURRENT_EVENTS = """
cur_events AS (
  SELECT trainNumber, departureDate, trainCategory, cancelled,
         generate_subscripts(timeTableRows, 1) AS position, unnest(timeTableRows) AS e
  FROM current
)"""

# Events of every fetched row, each row numbered.
ROW_EVENTS = """
numbered_rows AS (SELECT row_number() OVER () AS rid, * FROM train_runs),
row_events AS (
  SELECT rid, trainNumber, departureDate, fetched_at, version,
         generate_subscripts(timeTableRows, 1) AS position, unnest(timeTableRows) AS e
  FROM numbered_rows
)"""

FLAT = """trainNumber, departureDate, operatorUICCode, operatorShortCode, trainType, trainCategory,
       commuterLineID, runningCurrently, cancelled, version, timetableType, timetableAcceptanceDate"""


def ts(expr: str) -> str:
    """Zoneless timestamp of a feed time string."""
    return f"CAST(replace({expr}, 'Z', '') AS TIMESTAMP)"


LATEST_RUN_VERSIONS_SQL = f"WITH {CURRENT} SELECT {FLAT}, fetched_at FROM current"

LATEST_STAGED_RUNS_SQL = f"""
SELECT {FLAT}, fetched_at FROM train_runs t
WHERE fetched_at = (SELECT max(fetched_at) FROM train_runs u WHERE u.departureDate = t.departureDate)"""

RUN_VERSION_HISTORY_SQL = """
SELECT trainNumber, departureDate, count(*) AS rows, count(DISTINCT fetched_at) AS fetches,
       count(DISTINCT version) AS versions, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       min(version) AS first_version, max(version) AS last_version, count(DISTINCT version) > 1 AS changed
FROM train_runs GROUP BY trainNumber, departureDate"""

FETCH_LOG_BY_DAY_SQL = """
WITH d AS (SELECT departureDate, max(fetched_at) AS last FROM train_runs GROUP BY departureDate)
SELECT CAST(t.departureDate AS DATE) AS day, count(DISTINCT fetched_at) AS fetches,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, count(*) AS rows,
       count(*) FILTER (WHERE fetched_at = d.last) AS latest_rows, count(DISTINCT trainNumber) AS runs,
       CAST(floor((epoch(max(fetched_at)) - epoch(CAST(CAST(t.departureDate AS DATE) AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late
FROM train_runs t JOIN d USING (departureDate) GROUP BY t.departureDate"""

_TOP = ["trainNumber", "departureDate", "operatorUICCode", "operatorShortCode", "trainType", "trainCategory",
        "commuterLineID", "runningCurrently", "cancelled", "version", "timetableType", "timetableAcceptanceDate",
        "timeTableRows", "fetched_at"]

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) AS total, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM train_runs" for c in _TOP]
    + [
        f"SELECT 'timeTableRows.{f}', count(*), count(*) FILTER (WHERE e.{f} IS NULL) "
        f"FROM (SELECT unnest(timeTableRows) AS e FROM train_runs)"
        for f in ["stationShortCode", "scheduledTime", "actualTime", "differenceInMinutes"]
    ]
)

VALIDATE_RUNS_SQL = """
SELECT trainNumber, departureDate, version, fetched_at, reasons FROM (
  SELECT *, list_sort(list_filter([
      CASE WHEN operatorUICCode IS NULL OR operatorShortCode IS NULL THEN 'null_operator' END,
      CASE WHEN timetableType IS NOT NULL AND timetableType NOT IN ('ADHOC', 'REGULAR') THEN 'bad_timetable_type' END,
      CASE WHEN timeTableRows IS NULL OR len(timeTableRows) = 0 THEN 'no_events' END,
      CASE WHEN coalesce(list_bool_or(list_transform(timeTableRows, lambda e: e.stationShortCode IS NULL)), false) THEN 'null_station' END,
      CASE WHEN coalesce(list_bool_or(list_transform(timeTableRows, lambda e: e.scheduledTime IS NULL)), false) THEN 'null_schedule' END
  ], lambda r: r IS NOT NULL)) AS reasons FROM train_runs)
WHERE len(reasons) > 0"""

ACCEPTED_VALUE_VIOLATIONS_SQL = """
SELECT timetableType, count(*) AS rows FROM train_runs
WHERE timetableType IS NOT NULL AND timetableType NOT IN ('ADHOC', 'REGULAR') GROUP BY timetableType"""

DUPLICATE_ROUTE_KEYS_SQL = f"""
WITH {KEYED_RUNS},
distinct_rows AS (SELECT route_sk, count(*) AS n FROM (SELECT DISTINCT * FROM keyed) GROUP BY route_sk)
SELECT route_sk, any_value(trainNumber) AS trainNumber, any_value(departureDate) AS departureDate,
       count(*) AS rows, count(DISTINCT fetched_at) AS fetches, count(*) - any_value(d.n) AS exact_repeats
FROM keyed JOIN distinct_rows d USING (route_sk)
WHERE route_sk IS NOT NULL GROUP BY route_sk HAVING count(*) > 1"""

MULTI_CATEGORY_TRAINS_SQL = """
SELECT trainNumber, categories, runs FROM (
  SELECT trainNumber, list_sort(list(DISTINCT trainCategory) FILTER (WHERE trainCategory IS NOT NULL)) AS categories,
         count(DISTINCT departureDate) AS runs
  FROM train_runs GROUP BY trainNumber) WHERE len(categories) >= 2"""

EVENT_ORDER_VIOLATIONS_SQL = f"""
WITH {ROW_EVENTS},
t AS (SELECT *, {ts('e.scheduledTime')} AS st FROM row_events),
l AS (SELECT *, lag(st) OVER (PARTITION BY rid ORDER BY position) AS prev FROM t)
SELECT trainNumber, departureDate, fetched_at, CAST(position AS INTEGER) AS position, st AS scheduled_time, prev AS previous_time
FROM l WHERE st < prev"""

DELAY_MISMATCH_EVENTS_SQL = f"""
WITH {ROW_EVENTS},
g AS (SELECT *, CAST(epoch({ts('e.actualTime')}) - epoch({ts('e.scheduledTime')}) AS BIGINT) AS gap_seconds
      FROM row_events WHERE e.scheduledTime IS NOT NULL AND e.actualTime IS NOT NULL AND e.differenceInMinutes IS NOT NULL)
SELECT trainNumber, departureDate, fetched_at, CAST(position AS INTEGER) AS position, e.differenceInMinutes AS differenceInMinutes, gap_seconds
FROM g WHERE abs(gap_seconds - 60 * e.differenceInMinutes) >= 60"""

STATION_DAILY_DELAYS_SQL = f"""
WITH {CURRENT}, {CURRENT_EVENTS}
SELECT e.stationShortCode AS station, CAST({ts('e.scheduledTime')} AS DATE) AS day, count(*) AS arrivals,
       count(e.differenceInMinutes) AS measured, count(*) FILTER (WHERE e.differenceInMinutes > 0) AS late,
       avg(e.differenceInMinutes) AS mean_delay, max(e.differenceInMinutes) AS max_delay
FROM cur_events WHERE e.type = 'ARRIVAL' AND e.stationShortCode IS NOT NULL AND e.scheduledTime IS NOT NULL
GROUP BY 1, 2"""

CAUSE_CATEGORY_COUNTS_SQL = f"""
WITH {CURRENT}, {CURRENT_EVENTS},
x AS (SELECT trainNumber, departureDate, position, unnest(e.causes) AS c FROM cur_events)
SELECT c.categoryCode AS categoryCode, max(c.categoryName) AS category_name, count(*) AS causes,
       count(DISTINCT (trainNumber, departureDate, position)) AS events, count(DISTINCT (trainNumber, departureDate)) AS runs
FROM x GROUP BY 1"""

CANCELLATION_SHARE_BY_CATEGORY_DAY_SQL = f"""
WITH {CURRENT}
SELECT departureDate, trainCategory, count(*) AS runs, count(*) FILTER (WHERE cancelled) AS cancelled_runs,
       count(*) FILTER (WHERE cancelled) / count(*) AS cancelled_share
FROM current GROUP BY 1, 2"""

OPERATOR_DAILY_RUNS_SQL = f"""
WITH {CURRENT}
SELECT operatorUICCode, operatorShortCode, departureDate, count(*) AS runs, count(DISTINCT trainNumber) AS trains,
       count(*) FILTER (WHERE timetableType = 'ADHOC') AS adhoc_runs, CAST(sum(coalesce(len(timeTableRows), 0)) AS BIGINT) AS events
FROM current GROUP BY 1, 2, 3"""

OVERNIGHT_RUNS_SQL = f"""
WITH {CURRENT}, {CURRENT_EVENTS},
t AS (SELECT trainNumber, departureDate, trainCategory, {ts('e.scheduledTime')} AS st FROM cur_events WHERE e.scheduledTime IS NOT NULL)
SELECT trainNumber, departureDate, any_value(trainCategory) AS trainCategory, CAST(min(st) AS DATE) AS first_date,
       CAST(max(st) AS DATE) AS last_date, min(st) AS first_time, max(st) AS last_time
FROM t GROUP BY trainNumber, departureDate HAVING CAST(min(st) AS DATE) < CAST(max(st) AS DATE)"""

REPEATED_STATION_VISITS_SQL = f"""
WITH {CURRENT}, {CURRENT_EVENTS}
SELECT trainNumber, departureDate, e.stationShortCode AS station, count(*) AS visits,
       list(CAST(position AS INTEGER) ORDER BY position) AS positions
FROM cur_events
WHERE e.stationShortCode IS NOT NULL AND (e.type = 'ARRIVAL' OR (position = 1 AND e.type = 'DEPARTURE'))
GROUP BY 1, 2, 3 HAVING count(*) > 1"""

RUN_ROUTES_SQL = f"""
WITH {CURRENT}, {CURRENT_EVENTS},
r AS (
  SELECT trainNumber, departureDate,
         list(e.stationShortCode ORDER BY position) FILTER (WHERE position = 1 OR e.type = 'ARRIVAL') AS stations
  FROM cur_events GROUP BY 1, 2
)
SELECT c.trainNumber, c.departureDate, c.trainCategory, stations[1] AS origin, stations[len(stations)] AS terminus,
       stations, CAST(len(stations) AS INTEGER) AS stops,
       {ts('c.timeTableRows[1].scheduledTime')} AS departure_time,
       {ts('c.timeTableRows[len(c.timeTableRows)].scheduledTime')} AS arrival_time
FROM current c JOIN r USING (trainNumber, departureDate)"""

SEGMENT_RUN_TIMES_SQL = f"""
WITH {CURRENT}, {CURRENT_EVENTS}
SELECT from_station, to_station, count(*) AS segments, min(m) AS min_minutes, max(m) AS max_minutes, avg(m) AS mean_minutes
FROM (SELECT a.e.stationShortCode AS from_station, b.e.stationShortCode AS to_station,
             (epoch({ts('b.e.scheduledTime')}) - epoch({ts('a.e.scheduledTime')})) / 60.0 AS m
      FROM cur_events a JOIN cur_events b
        ON a.trainNumber = b.trainNumber AND a.departureDate = b.departureDate AND b.position = a.position + 1
      WHERE a.e.type = 'DEPARTURE' AND b.e.type = 'ARRIVAL' AND a.e.stationShortCode IS NOT NULL
        AND b.e.stationShortCode IS NOT NULL AND a.e.scheduledTime IS NOT NULL AND b.e.scheduledTime IS NOT NULL)
GROUP BY 1, 2"""

TERMINUS_DELAYS_SQL = f"""
WITH {CURRENT}
SELECT trainNumber, departureDate, trainCategory, l.stationShortCode AS terminus,
       {ts('l.scheduledTime')} AS scheduled_arrival, l.differenceInMinutes AS delay, cancelled
FROM (SELECT *, timeTableRows[len(timeTableRows)] AS l FROM current WHERE len(timeTableRows) > 0)
WHERE l.type = 'ARRIVAL'"""

DELAY_REGRESSION_FIT_SQL = f"""
WITH {CURRENT},
p AS (SELECT trainCategory, CAST(timeTableRows[1].differenceInMinutes AS DOUBLE) AS x,
             CAST(timeTableRows[len(timeTableRows)].differenceInMinutes AS DOUBLE) AS y
      FROM current
      WHERE NOT cancelled AND len(timeTableRows) > 0 AND timeTableRows[1].type = 'DEPARTURE'
        AND timeTableRows[len(timeTableRows)].type = 'ARRIVAL'
        AND timeTableRows[1].differenceInMinutes IS NOT NULL
        AND timeTableRows[len(timeTableRows)].differenceInMinutes IS NOT NULL)
SELECT trainCategory, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN corr(x, y) * corr(x, y) END AS r2
FROM p GROUP BY trainCategory HAVING count(*) >= 2 AND var_pop(x) > 0"""

TIMETABLE_EVENTS_SQL = f"""
WITH {ROW_EVENTS}
SELECT trainNumber, departureDate, fetched_at, version, CAST(position AS INTEGER) AS position,
       e.stationShortCode AS station, e.stationUICCode AS station_id, e.type AS event_type,
       {ts('e.scheduledTime')} AS scheduled_time, {ts('e.actualTime')} AS actual_time,
       {ts('e.liveEstimateTime')} AS live_estimate_time, e.differenceInMinutes AS delay, e.cancelled AS cancelled,
       CAST(coalesce(len(e.causes), 0) AS INTEGER) AS cause_count
FROM row_events"""

TIMELINESS_SUMMARY_SQL = GOLD_PREFIX + """
SELECT list_sort(list(DISTINCT train_id)) AS trains, avg(KAJ_departure_timeliness) AS departure_mean,
       avg(HKI_arrival_timeliness) AS arrival_mean, CAST(coalesce(sum(KAJ_departure_timeliness), 0) AS BIGINT) AS departure_total,
       CAST(coalesce(sum(HKI_arrival_timeliness), 0) AS BIGINT) AS arrival_total,
       CAST(round_even(avg(KAJ_departure_timeliness), 0) AS BIGINT) AS departure_mean_minutes,
       CAST(round_even(avg(HKI_arrival_timeliness), 0) AS BIGINT) AS arrival_mean_minutes
FROM gold"""

REPORT_DAILY_SERIES_SQL = GOLD_PREFIX + """
SELECT day, train_id, avg(KAJ_departure_timeliness) AS departure_timeliness, avg(HKI_arrival_timeliness) AS arrival_timeliness
FROM gold GROUP BY day, train_id ORDER BY day NULLS FIRST, train_id"""

WORST_CORRIDOR_TRAINS_TOPK_SQL = GOLD_PREFIX + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_arrival DESC, train_id) AS INTEGER) AS rank, train_id, total_arrival, total_departure, days
  FROM (SELECT train_id, CAST(sum(HKI_arrival_timeliness) AS BIGINT) AS total_arrival, CAST(sum(KAJ_departure_timeliness) AS BIGINT) AS total_departure, count(*) AS days
        FROM gold GROUP BY train_id))
WHERE rank <= 10"""

WEEKLY_CORRIDOR_SUMMARY_SQL = GOLD_PREFIX + """
SELECT train_id, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS days,
       CAST(sum(KAJ_departure_timeliness) AS BIGINT) AS departure_total, CAST(sum(HKI_arrival_timeliness) AS BIGINT) AS arrival_total,
       avg(KAJ_departure_timeliness) AS departure_mean, avg(HKI_arrival_timeliness) AS arrival_mean
FROM gold WHERE day IS NOT NULL GROUP BY 1, 2"""

CORRIDOR_TRAINS_SQL = f"""WITH {KEYED_RUNS}, {EVENTS}, {TRAIN_ROUTES_BODY}
SELECT train_id, train_category,
       array_to_string(list_filter(stop_names, lambda x: x IS NOT NULL), '-') AS stop_names_string,
       CAST(len(stop_names) AS INTEGER) AS stops
FROM (SELECT *, array_to_string(list_filter(stop_names, lambda x: x IS NOT NULL), ',') AS r FROM train_routes)
WHERE train_category = 'Long-distance' AND (r = 'KAJPSL' OR (starts_with(r, 'KAJ,') AND ends_with(r, 'PSL')))"""

STOP_CAUSE_DETAILS_SQL = f"""WITH {KEYED_RUNS}, {EVENTS}, {STOP_FACTS_BODY},
causes AS (
  SELECT stop_sk, flatten(list(e.causes ORDER BY position, trainNumber, departureDate, fetched_at, version)
                          FILTER (WHERE e.causes IS NOT NULL)) AS lateness_causes
  FROM stops_ranked GROUP BY stop_sk
),
x AS (SELECT f.stop_sk, f.train_id, f.station_name, unnest(c.lateness_causes) AS c
      FROM stop_facts f JOIN causes c ON f.stop_sk IS NOT DISTINCT FROM c.stop_sk)
SELECT stop_sk, train_id, station_name, c.id AS cause_id, c.categoryCode AS category_code,
       c.detailedCategoryCode AS detailed_category_code, c.thirdCategoryCode AS third_category_code,
       c.passengerTerm.en AS cause_text_en
FROM x"""

# Gold over the latest fetch of each day.
INCREMENTAL_REFRESH_SQL = CORRIDOR_TIMELINESS_SQL.replace(
    "FROM train_runs\n)",
    "FROM train_runs t WHERE fetched_at = (SELECT max(fetched_at) FROM train_runs u WHERE u.departureDate = t.departureDate)\n)",
    1,
)


def _checks(select_status: bool) -> list[tuple[str, str, str, str, str]]:
    """(layer, table, column, check, SQL giving the failure count) for the 23 declared checks."""
    acc = "('ADHOC', 'REGULAR')"
    out = []
    for c in ["route_sk", "trainNumber", "operatorUICCode", "operatorShortCode"]:
        out.append(("bronze", "bronze_runs", c, "not_null", f"SELECT count(*) FILTER (WHERE {c} IS NULL) FROM keyed"))
    out.append(("bronze", "bronze_runs", "route_sk", "unique",
                "SELECT count(*) FROM (SELECT route_sk FROM keyed WHERE route_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"))
    out.append(("bronze", "bronze_runs", "timetableType", "accepted_values",
                f"SELECT count(DISTINCT timetableType) FILTER (WHERE timetableType NOT IN {acc}) FROM keyed"))
    for c in ["stop_sk", "train_id", "station_id", "station_name"]:
        out.append(("silver", "stop_facts", c, "not_null", f"SELECT count(*) FILTER (WHERE {c} IS NULL) FROM stop_facts"))
    out.append(("silver", "stop_facts", "stop_sk", "unique",
                "SELECT count(*) FROM (SELECT stop_sk FROM stop_facts WHERE stop_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"))
    for c in ["train_id", "train_category", "operator_id", "operator_code", "stop_ids", "stop_names"]:
        out.append(("silver", "train_routes", c, "not_null", f"SELECT count(*) FILTER (WHERE {c} IS NULL) FROM train_routes"))
    out.append(("silver", "train_routes", "stop_names_string", "not_null",
                "SELECT count(*) FILTER (WHERE array_to_string(list_filter(stop_names, lambda x: x IS NOT NULL), '-') IS NULL) FROM train_routes"))
    out.append(("silver", "train_routes", "timetable_type", "accepted_values",
                f"SELECT count(DISTINCT timetable_type) FILTER (WHERE timetable_type NOT IN {acc}) FROM train_routes"))
    for c in ["train_id", "day", "KAJ_departure_timeliness", "HKI_arrival_timeliness"]:
        out.append(("gold", "corridor_timeliness", c, "not_null", f"SELECT count(*) FILTER (WHERE {c} IS NULL) FROM gold"))
    return out


QUALITY_REPORT_SQL = GOLD_PREFIX + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS check_name, ({q}) AS failures, ({q}) = 0 AS passed"
    for _, t, c, k, q in _checks(False)
)

# Full refresh: the layers over each day's latest fetch; a layer's checks are
# skipped when a check on a layer it reads failed.
_STAGED_PREFIX = GOLD_PREFIX.replace(
    "FROM train_runs\n)",
    "FROM train_runs t WHERE fetched_at = (SELECT max(fetched_at) FROM train_runs u WHERE u.departureDate = t.departureDate)\n)",
    1,
)
_RESULTS = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{t}' AS table_name, '{c}' AS column_name, '{k}' AS check_name, ({q}) AS failures"
    for layer, t, c, k, q in _checks(True)
)
FULL_REFRESH_SQL = _STAGED_PREFIX + f""",
results AS ({_RESULTS}),
layer_ok AS (
  SELECT bool_and(failures = 0) FILTER (WHERE layer = 'bronze') AS bronze_ok,
         bool_and(failures = 0) FILTER (WHERE layer IN ('bronze', 'silver')) AS silver_ok
  FROM results
)
SELECT layer, table_name, column_name, check_name,
       CASE WHEN (layer = 'silver' AND NOT bronze_ok) OR (layer = 'gold' AND NOT silver_ok) THEN 'skipped'
            WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status,
       CASE WHEN (layer = 'silver' AND NOT bronze_ok) OR (layer = 'gold' AND NOT silver_ok) THEN NULL
            ELSE failures END AS failures
FROM results, layer_ok"""

CORRIDOR_TIMELINESS_ALL_SQL = f"""WITH {KEYED_RUNS}, {EVENTS}, {STOP_FACTS_BODY}, {TRAIN_ROUTES_BODY},
routes AS (SELECT *, array_to_string(list_filter(stop_names, lambda x: x IS NOT NULL), ',') AS r FROM train_routes),
qual AS (
  SELECT DISTINCT c.corridor_id, t.train_id, c.origin, c.destination
  FROM routes t JOIN corridors c ON t.train_category = c.train_category
  WHERE t.r = c.origin || c.destination OR (starts_with(t.r, c.origin || ',') AND ends_with(t.r, c.destination))
)
SELECT corridor_id, f.train_id, CAST(coalesce(arrival_schedule, departure_schedule) AS DATE) AS day,
       max(CASE WHEN station_name = origin THEN coalesce(departure_lateness, 0) ELSE 0 END) AS departure_timeliness,
       max(CASE WHEN station_name = destination THEN coalesce(arrival_lateness, 0) ELSE 0 END) AS arrival_timeliness
FROM stop_facts f JOIN qual q ON f.train_id = q.train_id
GROUP BY 1, 2, 3"""

STATION_HOURLY_DELAYS_SQL = f"""
WITH {CURRENT}, {CURRENT_EVENTS}
SELECT e.stationShortCode AS station, date_trunc('hour', {ts('e.scheduledTime')}) AS hour, count(*) AS arrivals,
       count(e.differenceInMinutes) AS measured, avg(e.differenceInMinutes) AS mean_delay
FROM cur_events WHERE e.type = 'ARRIVAL' AND e.stationShortCode IS NOT NULL AND e.scheduledTime IS NOT NULL
GROUP BY 1, 2"""

ROUTE_VARIANTS_SQL = f"""
WITH {CURRENT}, {CURRENT_EVENTS},
r AS (
  SELECT trainNumber, departureDate,
         list(e.stationShortCode ORDER BY position) FILTER (WHERE position = 1 OR e.type = 'ARRIVAL') AS stations
  FROM cur_events GROUP BY 1, 2
)
SELECT trainNumber, array_to_string(list_filter(stations, lambda x: x IS NOT NULL), '-') AS route, stations,
       count(DISTINCT departureDate) AS days, min(departureDate) AS first_day, max(departureDate) AS last_day
FROM r GROUP BY trainNumber, stations"""

CORRIDOR_DELAY_CAUSES_SQL = f"""{GOLD_PREFIX},
late AS (SELECT train_id, day, HKI_arrival_timeliness AS minutes FROM gold WHERE HKI_arrival_timeliness > 0),
stop_causes AS (SELECT md5(route_sk || e.stationShortCode) AS stop_sk, unnest(e.causes) AS c FROM events),
reported AS (
  SELECT f.train_id, CAST(coalesce(f.arrival_schedule, f.departure_schedule) AS DATE) AS day,
         s.c.categoryCode AS code, max(s.c.categoryName) AS name
  FROM stop_facts f JOIN stop_causes s ON f.stop_sk IS NOT DISTINCT FROM s.stop_sk
  WHERE s.c.categoryCode IS NOT NULL GROUP BY 1, 2, 3
)
SELECT r.code AS category_code, max(r.name) AS category_name, count(*) AS train_days,
       CAST(sum(l.minutes) AS BIGINT) AS arrival_minutes
FROM late l LEFT JOIN reported r ON l.train_id = r.train_id AND l.day IS NOT DISTINCT FROM r.day
GROUP BY r.code"""

CORRIDOR_PUNCTUALITY_BY_CATEGORY_SQL = f"""WITH {CURRENT}, {CURRENT_EVENTS},
pairs AS (SELECT DISTINCT corridor_id, train_id FROM ({CORRIDOR_TIMELINESS_ALL_SQL})),
arrived AS (
  SELECT p.corridor_id, v.trainNumber, v.departureDate, v.trainCategory AS train_category,
         max(v.e.differenceInMinutes) AS delay
  FROM pairs p JOIN corridors c USING (corridor_id) JOIN cur_events v ON v.trainNumber = p.train_id
  WHERE v.e.type = 'ARRIVAL' AND v.e.stationShortCode = c.destination
  GROUP BY ALL
)
SELECT corridor_id, train_category, count(*) AS train_days, count(delay) AS measured,
       count(*) FILTER (WHERE delay <= 3) AS punctual,
       count(*) FILTER (WHERE delay <= 3) / nullif(count(delay), 0) AS punctual_share
FROM arrived GROUP BY corridor_id, train_category"""

DELAY_GAIN_BY_SECTION_SQL = f"""WITH {CURRENT}, {CURRENT_EVENTS},
pairs AS (
  SELECT CASE WHEN a.e.type = 'DEPARTURE' AND b.e.type = 'ARRIVAL' THEN 'section'
              WHEN a.e.type = 'ARRIVAL' AND b.e.type = 'DEPARTURE'
                   AND a.e.stationShortCode = b.e.stationShortCode THEN 'stop' END AS kind,
         a.e.stationShortCode AS from_station, b.e.stationShortCode AS to_station,
         b.e.differenceInMinutes - a.e.differenceInMinutes AS change
  FROM cur_events a JOIN cur_events b
    ON a.trainNumber = b.trainNumber AND a.departureDate = b.departureDate AND b.position = a.position + 1
)
SELECT kind, from_station, to_station, count(*) AS passages,
       CAST(coalesce(sum(change) FILTER (WHERE change > 0), 0) AS BIGINT) AS lost_minutes,
       CAST(coalesce(-sum(change) FILTER (WHERE change < 0), 0) AS BIGINT) AS regained_minutes,
       avg(change) AS mean_change
FROM pairs
WHERE kind IS NOT NULL AND from_station IS NOT NULL AND to_station IS NOT NULL AND change IS NOT NULL
GROUP BY 1, 2, 3"""


def _gold_of_fetch(pick: str) -> str:
    """Gold over the runs of each day's first (``min``) or latest (``max``) fetch."""
    runs = f"SELECT * FROM main.train_runs QUALIFY fetched_at = {pick}(fetched_at) OVER (PARTITION BY departureDate)"
    return f"(WITH train_runs AS ({runs}) SELECT * FROM ({CORRIDOR_TIMELINESS_SQL}))"


RESTATED_TIMELINESS_SQL = f"""
SELECT coalesce(f.train_id, l.train_id) AS train_id, coalesce(f.day, l.day) AS day,
       f.KAJ_departure_timeliness AS first_departure, l.KAJ_departure_timeliness AS latest_departure,
       f.HKI_arrival_timeliness AS first_arrival, l.HKI_arrival_timeliness AS latest_arrival
FROM {_gold_of_fetch('min')} f FULL JOIN {_gold_of_fetch('max')} l
  ON f.train_id = l.train_id AND coalesce(f.day, DATE '0001-01-01') = coalesce(l.day, DATE '0001-01-01')
WHERE f.KAJ_departure_timeliness IS DISTINCT FROM l.KAJ_departure_timeliness
   OR f.HKI_arrival_timeliness IS DISTINCT FROM l.HKI_arrival_timeliness"""

LATE_STATIONS_SQL = f"""{GOLD_PREFIX}
SELECT station_name, count(*) AS stops, count(DISTINCT train_id) AS trains, count(arrival_lateness) AS measured,
       count(*) FILTER (WHERE arrival_lateness > 0) AS late, avg(arrival_lateness) AS mean_arrival_lateness,
       max(arrival_lateness) AS max_arrival_lateness
FROM stop_facts WHERE train_id IN (SELECT train_id FROM gold) GROUP BY station_name"""

MISSED_CONNECTIONS_SQL = f"""
WITH {CURRENT}, {CURRENT_EVENTS},
calls AS (
  SELECT trainNumber, e.stationShortCode AS station, e.type AS type, {ts('e.scheduledTime')} AS planned,
         {ts('e.actualTime')} AS actual, coalesce(cancelled, false) OR coalesce(e.cancelled, false) AS off
  FROM cur_events WHERE e.commercialStop AND e.stationShortCode IS NOT NULL
)
SELECT a.station, a.trainNumber AS from_train, d.trainNumber AS to_train, count(*) AS connections,
       count(*) FILTER (WHERE a.off OR d.off) AS cancelled,
       count(*) FILTER (WHERE NOT a.off AND NOT d.off AND a.actual IS NOT NULL AND d.actual IS NOT NULL) AS measured,
       count(*) FILTER (WHERE NOT a.off AND NOT d.off AND d.actual < a.actual) AS missed
FROM calls a JOIN calls d ON a.station = d.station AND a.trainNumber <> d.trainNumber
 AND d.planned BETWEEN a.planned AND a.planned + INTERVAL 15 MINUTE
WHERE a.type = 'ARRIVAL' AND d.type = 'DEPARTURE'
GROUP BY 1, 2, 3"""

ESTIMATE_ACCURACY_SQL = f"""
WITH {CURRENT}, {CURRENT_EVENTS},
fetched AS (
  SELECT trainNumber, departureDate, fetched_at, generate_subscripts(timeTableRows, 1) AS position, unnest(timeTableRows) AS e
  FROM (SELECT DISTINCT * FROM train_runs)
),
errors AS (
  SELECT f.e.type AS event_type, f.fetched_at, {ts('f.e.scheduledTime')} AS planned,
         epoch({ts('c.e.actualTime')}) - epoch({ts('f.e.liveEstimateTime')}) AS error,
         epoch({ts('c.e.actualTime')}) - epoch({ts('f.e.scheduledTime')}) AS delay
  FROM fetched f JOIN cur_events c USING (trainNumber, departureDate, position)
  WHERE f.e.liveEstimateTime IS NOT NULL AND c.e.actualTime IS NOT NULL AND f.e.type = c.e.type
    AND f.e.stationShortCode = c.e.stationShortCode AND f.e.scheduledTime = c.e.scheduledTime
)
SELECT event_type, CAST(floor((epoch(planned) - epoch(fetched_at)) / 3600) AS INTEGER) AS lead_hours, count(*) AS estimates,
       avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error, avg(abs(delay)) AS mean_abs_delay
FROM errors GROUP BY 1, 2"""

TRAIN_HISTORY_SQL = f"""
WITH {CURRENT},
kept AS (
  SELECT *, row(operatorUICCode, operatorShortCode, trainType, trainCategory, commuterLineID, timetableType) AS attributes
  FROM current
),
starts AS (
  SELECT k.*, NOT EXISTS (
    SELECT 1 FROM kept p WHERE p.trainNumber = k.trainNumber AND p.attributes IS NOT DISTINCT FROM k.attributes
      AND p.departureDate = (SELECT max(departureDate) FROM kept q
                             WHERE q.trainNumber = k.trainNumber AND q.departureDate < k.departureDate)) AS is_start
  FROM kept k
),
numbered AS (
  SELECT *, (SELECT count(*) FROM starts s
             WHERE s.is_start AND s.trainNumber = t.trainNumber AND s.departureDate <= t.departureDate) AS period
  FROM starts t
),
periods AS (
  SELECT trainNumber, period, min(departureDate) AS valid_from, count(*) AS runs, any_value(attributes) AS a
  FROM numbered GROUP BY 1, 2
)
SELECT p.trainNumber, p.valid_from, n.valid_from AS valid_to, n.valid_from IS NULL AS is_current, p.runs,
       p.a[1] AS operatorUICCode, p.a[2] AS operatorShortCode, p.a[3] AS trainType, p.a[4] AS trainCategory,
       p.a[5] AS commuterLineID, p.a[6] AS timetableType
FROM periods p LEFT JOIN periods n ON n.trainNumber = p.trainNumber AND n.period = p.period + 1"""

EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE {CURRENT}, {CURRENT_EVENTS},
stops AS (
  SELECT trainNumber, departureDate, position, e.type AS type, e.stationShortCode AS station, {ts('e.scheduledTime')} AS at
  FROM cur_events
  WHERE e.commercialStop AND e.stationShortCode IS NOT NULL AND e.scheduledTime IS NOT NULL
    AND cancelled IS DISTINCT FROM true AND e.cancelled IS DISTINCT FROM true
),
rides AS (
  SELECT DISTINCT b.departureDate, b.station AS start, b.at AS leaves, e.station, e.at AS arrival
  FROM stops b JOIN stops e USING (trainNumber, departureDate)
  WHERE b.type = 'DEPARTURE' AND e.type = 'ARRIVAL' AND e.position > b.position AND e.at >= b.at
),
reached AS (
  SELECT DISTINCT start AS origin, departureDate, station, arrival, true AS direct
  FROM rides WHERE start IN (SELECT origin FROM corridors)
  UNION
  SELECT r.origin, r.departureDate, n.station, n.arrival, false
  FROM reached r JOIN rides n ON n.departureDate = r.departureDate AND n.start = r.station AND n.leaves >= r.arrival
)
SELECT origin, departureDate, station, min(arrival) AS earliest_arrival, min(arrival) FILTER (WHERE direct) AS direct_arrival
FROM reached WHERE station <> origin GROUP BY 1, 2, 3"""
