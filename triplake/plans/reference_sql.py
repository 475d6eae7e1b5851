"""Independent SQL statements of what the queries return, for checking them.

Each constant states one query's result in plain SQL over views named after
the input tables (``yellow_trips``, ``green_trips``, ``yellow_redelivered``,
``run_requests``, ``layer_docs``). They are written for DuckDB, so that the
Spark jobs are compared with a second engine. Means are rounded half up on the
decimal values the feeds wrote (exact mean, then half up to cents).
"""

from __future__ import annotations


def _mean2(col: str) -> str:
    """Exact mean of the decimal values, rounded half up (away from zero) to cents."""
    s = f"CAST(sum(CAST({col} AS DECIMAL(38, 10))) * 10000000000 AS HUGEINT)"
    d = f"(count({col}) * CAST(100000000 AS HUGEINT))"
    return (
        f"CAST(sign({s}) * (abs({s}) // {d} + CASE WHEN 2 * (abs({s}) % {d}) >= {d} THEN 1 ELSE 0 END) AS DOUBLE)"
        " / 100"
    )


def _sum(col: str) -> str:
    """Exact sum of cent amounts, as the nearest double."""
    return f"CAST(sum(CAST({col} AS DECIMAL(38, 2))) AS DOUBLE)"


def _nan_null(col: str) -> str:
    # NaN is recognised by its text form: isnan() does not catch every NaN bit pattern in DuckDB.
    return f"CASE WHEN lower(CAST({col} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE CAST({col} AS DOUBLE) END"


def _harmonized_select(table: str, prefix: str, service: str, extra: str = "") -> str:
    return f"""
    SELECT CAST(VendorID AS BIGINT) AS vendor_id,
           {_nan_null('passenger_count')} AS passenger_count,
           {_nan_null('total_amount')} AS total_amount,
           CAST({prefix}_pickup_datetime AS TIMESTAMP) AS pickup_ts,
           CAST({prefix}_dropoff_datetime AS TIMESTAMP) AS dropoff_ts,
           CAST(hour({prefix}_pickup_datetime) AS INTEGER) AS pickup_hour,
           CAST(minute({prefix}_pickup_datetime) AS INTEGER) AS pickup_minute,
           CAST(hour({prefix}_dropoff_datetime) AS INTEGER) AS dropoff_hour,
           CAST(minute({prefix}_dropoff_datetime) AS INTEGER) AS dropoff_minute,{extra}
           '{service}' AS service,
           CAST(source_month AS DATE) AS source_month
    FROM {table}"""


_PASSES = """passenger_count > 0 AND total_amount > 0 AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL"""

HARMONIZED_TRIPS_SQL = (
    _harmonized_select("yellow_trips", "tpep", "yellow")
    + "\n    UNION ALL"
    + _harmonized_select("green_trips", "lpep", "green")
)

REFINED_TRIPS_SQL = f"SELECT * FROM ({HARMONIZED_TRIPS_SQL}) h WHERE {_PASSES}"


def _with_refined(body: str, refined: str = REFINED_TRIPS_SQL) -> str:
    return f"WITH refined AS ({refined})\n{body}"


MONTHLY_AMOUNT_SQL = _with_refined(f"""
SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS trip_month, service,
       {_mean2('total_amount')} AS avg_amount
FROM refined GROUP BY 1, 2 ORDER BY 1, 2""")

HOURLY_PASSENGERS_SQL = _with_refined(f"""
SELECT pickup_hour, {_mean2('passenger_count')} AS avg_passengers
FROM refined GROUP BY 1 ORDER BY 1""")

SERVICE_MONTHLY_AMOUNT_SQL = _with_refined(f"""
SELECT strftime(pickup_ts, '%Y-%m') AS month_label, {_mean2('total_amount')} AS avg_amount
FROM refined
WHERE service = 'yellow' AND pickup_ts >= TIMESTAMP '2023-01-01' AND pickup_ts < TIMESTAMP '2023-06-01'
GROUP BY 1 ORDER BY 1""")

MONTH_HOURLY_PROFILE_SQL = _with_refined(f"""
SELECT pickup_hour, {_mean2('passenger_count')} AS avg_passengers, count(*) AS trip_count
FROM refined
WHERE pickup_ts >= TIMESTAMP '2023-05-01' AND pickup_ts < TIMESTAMP '2023-06-01'
GROUP BY 1 ORDER BY 1""")

MONTHLY_AMOUNT_BY_VENDOR_SQL = _with_refined(f"""
SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS trip_month, service, vendor_id,
       {_mean2('total_amount')} AS avg_amount, count(*) AS trip_count
FROM refined GROUP BY 1, 2, 3""")

HOURLY_PASSENGERS_BY_SERVICE_SQL = _with_refined(f"""
SELECT service, pickup_hour, {_mean2('passenger_count')} AS avg_passengers, count(*) AS trip_count
FROM refined GROUP BY 1, 2""")

MONTHLY_REVENUE_BY_SERVICE_SQL = _with_refined(f"""
SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS trip_month, service,
       count(*) AS trip_count, {_sum('total_amount')} AS amount_sum
FROM refined GROUP BY 1, 2""")

HOURLY_PROFILE_BY_MONTH_SQL = _with_refined(f"""
SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS trip_month, pickup_hour,
       {_mean2('passenger_count')} AS avg_passengers, count(*) AS trip_count
FROM refined GROUP BY 1, 2""")

WEEKDAY_HOURLY_PROFILE_SQL = _with_refined(f"""
SELECT CAST(isodow(pickup_ts) AS INTEGER) AS weekday, pickup_hour, count(*) AS trip_count,
       {_mean2('passenger_count')} AS avg_passengers
FROM refined GROUP BY 1, 2""")

DAILY_TRIP_COUNTS_SQL = _with_refined(f"""
SELECT CAST(pickup_ts AS DATE) AS pickup_date, service, count(*) AS trip_count, {_sum('total_amount')} AS amount_sum
FROM refined GROUP BY 1, 2""")

ZONE_MONTHLY_AMOUNT_SQL = _with_refined(
    f"""
SELECT service, pickup_zone, CAST(date_trunc('month', pickup_ts) AS DATE) AS trip_month,
       count(*) AS trip_count, {_mean2('total_amount')} AS avg_amount
FROM refined GROUP BY 1, 2, 3""",
    refined=(
        "SELECT * FROM ("
        + _harmonized_select("yellow_trips", "tpep", "yellow", "\n           PULocationID AS pickup_zone,")
        + "\n    UNION ALL"
        + _harmonized_select("green_trips", "lpep", "green", "\n           PULocationID AS pickup_zone,")
        + f") h WHERE {_PASSES}"
    ),
)

QUALITY_SUMMARY_SQL = f"""
SELECT service, source_month, count(*) AS rows_read,
       count(*) FILTER (WHERE {_PASSES}) AS rows_kept,
       count(*) - count(*) FILTER (WHERE {_PASSES}) AS rows_rejected
FROM ({HARMONIZED_TRIPS_SQL}) h GROUP BY 1, 2"""

REJECTED_TRIPS_SQL = f"""
SELECT service, source_month, vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
       CASE WHEN coalesce(passenger_count > 0, false) = false THEN 'passengers'
            WHEN coalesce(total_amount > 0, false) = false THEN 'amount'
            WHEN pickup_ts IS NULL THEN 'pickup'
            ELSE 'dropoff' END AS reason
FROM ({HARMONIZED_TRIPS_SQL}) h
WHERE NOT coalesce({_PASSES}, false)"""

MONTH_SOURCE_MISMATCH_SQL = _with_refined("""
SELECT service, source_month, CAST(date_trunc('month', pickup_ts) AS DATE) AS trip_month, count(*) AS trip_count
FROM refined
WHERE CAST(date_trunc('month', pickup_ts) AS DATE) <> source_month
GROUP BY 1, 2, 3""")

DUPLICATE_TRIPS_SQL = """
WITH y AS (SELECT source_month, count(*) AS n FROM yellow_trips GROUP BY ALL),
     yd AS (SELECT source_month, count(*) AS n FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY ALL),
     g AS (SELECT source_month, count(*) AS n FROM green_trips GROUP BY ALL),
     gd AS (SELECT source_month, count(*) AS n FROM (SELECT DISTINCT * FROM green_trips) GROUP BY ALL)
SELECT 'yellow' AS service, y.source_month, y.n AS rows, yd.n AS distinct_rows, y.n - yd.n AS extra_copies
FROM y JOIN yd USING (source_month)
UNION ALL
SELECT 'green', g.source_month, g.n, gd.n, g.n - gd.n FROM g JOIN gd USING (source_month)"""

DURATION_ANOMALIES_SQL = _with_refined("""
SELECT service, source_month, count(*) AS trip_count,
       count(*) FILTER (WHERE dropoff_ts < pickup_ts) AS negative,
       count(*) FILTER (WHERE dropoff_ts = pickup_ts) AS zero,
       count(*) FILTER (WHERE dropoff_ts > pickup_ts + INTERVAL 24 HOUR) AS over_day
FROM refined GROUP BY 1, 2""")

PARTITION_INVENTORY_SQL = _with_refined("""
SELECT service, source_month, count(*) AS trip_count, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM refined GROUP BY 1, 2""")

_REDELIVERED_SQL = f"""
    SELECT CAST(VendorID AS BIGINT) AS vendor_id,
           {_nan_null('passenger_count')} AS passenger_count,
           {_nan_null('total_amount')} AS total_amount,
           CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_ts,
           CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_ts,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           CAST(minute(tpep_pickup_datetime) AS INTEGER) AS pickup_minute,
           CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour,
           CAST(minute(tpep_dropoff_datetime) AS INTEGER) AS dropoff_minute,
           {_nan_null('cbd_congestion_fee')} AS cbd_congestion_fee,
           'yellow' AS service,
           CAST(source_month AS DATE) AS source_month
    FROM yellow_redelivered"""

_REFINED_COLUMNS = (
    "vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts, pickup_hour, pickup_minute, "
    "dropoff_hour, dropoff_minute"
)

REPROCESSED_TRIPS_SQL = f"""
SELECT {_REFINED_COLUMNS}, service, source_month FROM ({REFINED_TRIPS_SQL}) r
WHERE NOT (service = 'yellow' AND source_month = DATE '2023-01-01')
UNION ALL
SELECT {_REFINED_COLUMNS}, service, source_month FROM ({_REDELIVERED_SQL}) d WHERE {_PASSES}"""

EVOLVED_TRIPS_SQL = f"""
SELECT {_REFINED_COLUMNS}, CAST(NULL AS DOUBLE) AS cbd_congestion_fee, service, source_month
FROM ({REFINED_TRIPS_SQL}) r
WHERE NOT (service = 'yellow' AND source_month = DATE '2023-01-01')
UNION ALL
SELECT {_REFINED_COLUMNS}, cbd_congestion_fee, service, source_month FROM ({_REDELIVERED_SQL}) d WHERE {_PASSES}"""

REFRESHED_MONTHLY_AMOUNT_SQL = _with_refined(f"""
SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS trip_month, service,
       {_mean2('total_amount')} AS avg_amount
FROM refined GROUP BY 1, 2 ORDER BY 1, 2""", refined=REPROCESSED_TRIPS_SQL)

END_TO_END_MONTHLY_AMOUNT_SQL = _with_refined(f"""
SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS trip_month, service,
       {_mean2('total_amount')} AS avg_amount
FROM refined
WHERE source_month BETWEEN DATE '2023-01-01' AND DATE '2023-05-01'
GROUP BY 1, 2 ORDER BY 1, 2""")

RESUMED_PARTITIONS_SQL = _with_refined("""
SELECT service, source_month, count(*) AS trip_count
FROM refined
WHERE source_month BETWEEN DATE '2023-01-01' AND DATE '2023-05-01'
GROUP BY 1, 2""")

_FEED_COUNTS = """
    SELECT 'yellow' AS service, CAST(source_month AS DATE) AS source_month, count(*) AS rows
    FROM yellow_trips GROUP BY ALL
    UNION ALL
    SELECT 'green', CAST(source_month AS DATE), count(*) FROM green_trips GROUP BY ALL"""

LANDED_RANGE_SQL = f"""
WITH manifest AS (
    SELECT s.service, CAST(m.month AS DATE) AS source_month
    FROM (VALUES ('yellow'), ('green')) s(service),
         generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-05-01', INTERVAL 1 MONTH) m(month)),
counts AS ({_FEED_COUNTS})
SELECT m.service, m.source_month,
       CASE WHEN coalesce(c.rows, 0) > 0 THEN 'landed' ELSE 'missing' END AS status,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM manifest m LEFT JOIN counts c USING (service, source_month)"""

RELANDED_MONTHS_SQL = """
SELECT CAST(source_month AS DATE) AS source_month, count(*) AS rows
FROM (SELECT source_month FROM yellow_trips WHERE source_month <> DATE '2023-01-01'
      UNION ALL SELECT source_month FROM yellow_redelivered)
GROUP BY 1"""

ENFORCED_REDELIVERY_SQL = f"""
SELECT CAST(VendorID AS BIGINT) AS VendorID,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
       {_nan_null('passenger_count')} AS passenger_count,
       {_nan_null('trip_distance')} AS trip_distance,
       {_nan_null('RatecodeID')} AS RatecodeID,
       store_and_fwd_flag,
       CAST(PULocationID AS BIGINT) AS PULocationID,
       CAST(DOLocationID AS BIGINT) AS DOLocationID,
       CAST(payment_type AS BIGINT) AS payment_type,
       {_nan_null('fare_amount')} AS fare_amount,
       {_nan_null('extra')} AS extra,
       {_nan_null('mta_tax')} AS mta_tax,
       {_nan_null('tip_amount')} AS tip_amount,
       {_nan_null('tolls_amount')} AS tolls_amount,
       {_nan_null('improvement_surcharge')} AS improvement_surcharge,
       {_nan_null('total_amount')} AS total_amount,
       {_nan_null('congestion_surcharge')} AS congestion_surcharge,
       {_nan_null('airport_fee')} AS Airport_fee,
       CAST(source_month AS DATE) AS source_month
FROM yellow_redelivered"""


def _month_bound(col: str) -> str:
    """A DD/MM/YYYY (real date, day ignored) or YYYY-MM bound as the first day of its month, else NULL."""
    return f"""CASE WHEN regexp_full_match(trim({col}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                 THEN CAST(date_trunc('month', try_strptime(trim({col}), '%d/%m/%Y')) AS DATE)
               WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-(0[1-9]|1[0-2])')
                    AND CAST(substr(trim({col}), 1, 4) AS INTEGER) >= 1
                 THEN CAST(strptime(trim({col}) || '-01', '%Y-%m-%d') AS DATE) END"""


_VALIDATED_REQUESTS = f"""
    SELECT request_id, submitted_at, reason, start_month, end_month, chosen
    FROM (
      SELECT *,
        CASE WHEN start_month IS NULL OR end_month IS NULL THEN 'bad_date'
             WHEN start_month > end_month THEN 'reversed_range'
             WHEN len(list_filter(chosen, lambda x: x NOT IN ('yellow', 'green'))) > 0 THEN 'unknown_service'
        END AS reason
      FROM (
        SELECT request_id, submitted_at,
          CASE WHEN year(s) >= 1 THEN s END AS start_month,
          CASE WHEN year(e) >= 1 THEN e END AS end_month,
          chosen
        FROM (
          SELECT request_id, submitted_at,
            {_month_bound('date_start')} AS s,
            {_month_bound('date_end')} AS e,
            CASE WHEN len(list_filter(services, lambda x: x IS NOT NULL)) > 0
                 THEN list_distinct(list_transform(list_filter(services, lambda x: x IS NOT NULL),
                                                   lambda x: lower(trim(x))))
                 ELSE ['yellow', 'green'] END AS chosen
          FROM run_requests)))"""

SOURCE_MANIFEST_SQL = f"""
WITH v AS ({_VALIDATED_REQUESTS})
SELECT request_id, service, CAST(m AS DATE) AS source_month
FROM (SELECT request_id, unnest(chosen) AS service, start_month, end_month FROM v WHERE reason IS NULL) x,
     generate_series(CAST(start_month AS TIMESTAMP), CAST(end_month AS TIMESTAMP), INTERVAL 1 MONTH) g(m)"""

REJECTED_REQUESTS_SQL = f"""
WITH v AS ({_VALIDATED_REQUESTS})
SELECT request_id, reason FROM v WHERE reason IS NOT NULL"""

REQUEST_LANDING_STATUS_SQL = f"""
WITH manifest AS ({SOURCE_MANIFEST_SQL}), counts AS ({_FEED_COUNTS})
SELECT m.request_id, m.service, m.source_month,
       CASE WHEN coalesce(c.rows, 0) > 0 THEN 'landed' ELSE 'missing' END AS status,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM manifest m LEFT JOIN counts c USING (service, source_month)"""

LANDED_REQUESTS_SQL = f"""
WITH manifest AS ({SOURCE_MANIFEST_SQL}), counts AS ({_FEED_COUNTS})
SELECT c.service, c.source_month, CAST(c.rows AS BIGINT) AS rows
FROM counts c
WHERE (c.service, c.source_month) IN (SELECT (service, source_month) FROM manifest)"""

_PUBLISHED_COLUMNS = """
    SELECT * FROM (VALUES
      ('refined.trips', NULL), ('refined.trips', 'vendor_id'), ('refined.trips', 'passenger_count'),
      ('refined.trips', 'total_amount'), ('refined.trips', 'pickup_ts'), ('refined.trips', 'dropoff_ts'),
      ('refined.trips', 'pickup_hour'), ('refined.trips', 'pickup_minute'), ('refined.trips', 'dropoff_hour'),
      ('refined.trips', 'dropoff_minute'), ('refined.trips', 'service'), ('refined.trips', 'source_month'),
      ('trusted.monthly_amount', NULL), ('trusted.monthly_amount', 'trip_month'),
      ('trusted.monthly_amount', 'service'), ('trusted.monthly_amount', 'avg_amount'),
      ('trusted.hourly_passengers', NULL), ('trusted.hourly_passengers', 'pickup_hour'),
      ('trusted.hourly_passengers', 'avg_passengers')
    ) t(table_name, column_name)"""

TABLE_COMMENTS_SQL = f"""
WITH latest AS (
    SELECT table_name, column_name, note,
           row_number() OVER (PARTITION BY table_name, coalesce(column_name, '')
                              ORDER BY revised_at DESC NULLS LAST, doc_id DESC) AS rn
    FROM layer_docs),
targets AS ({_PUBLISHED_COLUMNS})
SELECT t.table_name, t.column_name,
       CASE WHEN t.column_name IS NULL THEN coalesce(l.note, '')
            ELSE trim(regexp_replace(l.note, '\\s+', ' ', 'g')) END AS comment
FROM targets t
LEFT JOIN latest l ON l.rn = 1 AND l.table_name = t.table_name
     AND coalesce(l.column_name, '') = coalesce(t.column_name, '')"""

FEED_MONTH_COUNTS_SQL = f"""
SELECT service, source_month, CAST(rows AS BIGINT) AS rows FROM ({_FEED_COUNTS}) c"""

ZONE_HOURLY_PROFILE_SQL = f"""
WITH refined AS (
    SELECT * FROM ({_harmonized_select("yellow_trips", "tpep", "yellow", "\n           PULocationID AS pickup_zone,")}
    UNION ALL{_harmonized_select("green_trips", "lpep", "green", "\n           PULocationID AS pickup_zone,")}) h
    WHERE {_PASSES})
SELECT pickup_zone, pickup_hour, count(*) AS trip_count, {_mean2('passenger_count')} AS avg_passengers
FROM refined GROUP BY 1, 2"""

VENDOR_QUALITY_SUMMARY_SQL = f"""
SELECT service, source_month, vendor_id, count(*) AS rows_read,
       count(*) FILTER (WHERE {_PASSES}) AS rows_kept,
       count(*) - count(*) FILTER (WHERE {_PASSES}) AS rows_rejected
FROM ({HARMONIZED_TRIPS_SQL}) h GROUP BY 1, 2, 3"""

#: Refined trips after yellow January and April 2023 were delivered anew.
CORRECTED_TRIPS_SQL = f"""
SELECT * FROM ({REPROCESSED_TRIPS_SQL}) r WHERE NOT (service = 'yellow' AND source_month = DATE '2023-04-01')
UNION ALL
SELECT {_REFINED_COLUMNS}, service, source_month FROM ({_harmonized_select("yellow_revised", "tpep", "yellow")}) d WHERE {_PASSES}"""

CORRECTED_MONTHLY_AMOUNT_SQL = _with_refined(f"""
SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS trip_month, service, {_mean2('total_amount')} AS avg_amount
FROM refined GROUP BY 1, 2""", refined=CORRECTED_TRIPS_SQL)

TRIP_SUMS_SQL = _with_refined(f"""
SELECT service, source_month, CAST(date_trunc('month', pickup_ts) AS DATE) AS trip_month, pickup_hour,
       count(*) AS trip_count, sum(passenger_count) AS passenger_sum, {_sum('total_amount')} AS amount_sum
FROM refined GROUP BY 1, 2, 3, 4""", refined=CORRECTED_TRIPS_SQL)

REFINED_VERSIONS_SQL = f"""
WITH v1 AS ({REFINED_TRIPS_SQL}), v2 AS ({REPROCESSED_TRIPS_SQL}), v3 AS ({CORRECTED_TRIPS_SQL}),
versions AS (SELECT 1 AS version, service, source_month, total_amount FROM v1
             UNION ALL SELECT unnest([2, 4]), service, source_month, total_amount FROM v2
             UNION ALL SELECT 3, service, source_month, total_amount FROM v3)
SELECT version, service, source_month, count(*) AS trip_count, {_sum('total_amount')} AS amount_sum
FROM versions GROUP BY 1, 2, 3"""

WITHDRAWN_MONTHLY_AMOUNT_SQL = _with_refined(f"""
SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS trip_month, service, {_mean2('total_amount')} AS avg_amount
FROM refined WHERE NOT (service = 'yellow' AND source_month = DATE '2023-03-01') GROUP BY 1, 2 ORDER BY 1, 2""")

TRIPS_IN_PROGRESS_SQL = _with_refined("""
, trips AS (SELECT service, pickup_ts, dropoff_ts FROM refined WHERE dropoff_ts > pickup_ts),
moments AS (SELECT service, pickup_ts AS moment FROM trips UNION SELECT service, date_trunc('day', pickup_ts) FROM trips),
counts AS (SELECT m.service, m.moment, count(t.service) AS n FROM moments m
           LEFT JOIN trips t ON t.service = m.service AND t.pickup_ts <= m.moment AND t.dropoff_ts > m.moment GROUP BY 1, 2)
SELECT service, CAST(moment AS DATE) AS pickup_date, max(n) AS peak, arg_max(moment, (n, -epoch_us(moment))) AS peak_at FROM counts GROUP BY 1, 2""")
