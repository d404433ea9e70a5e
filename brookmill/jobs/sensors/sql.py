"""DuckDB reference SQL for the expected results of the sensor queries."""

from brookmill.jobs.sql_parts import (
    integer,
    kind,
    strict_timestamp,
    text,
    utc,
    with_payload,
)

READINGS_CTE = f"""
WITH readings AS (
    SELECT msg_partition, msg_offset, {utc("msg_timestamp")} AS sent_at, j, {text("client_id")} AS client_id,
           {strict_timestamp(text("timestamp"), " ", fraction=False)} AS reading_time,
           {integer("humidity")} AS humidity, {integer("temperature")} AS temperature,
           {integer("pressure")} AS pressure, {text("pitch")} AS pitch, {text("roll")} AS roll,
           {text("yaw")} AS yaw, {integer("count", "BIGINT")} AS message_count
    FROM {with_payload("sensor_messages")}
), timed AS (
    FROM readings WHERE client_id IS NOT NULL AND reading_time IS NOT NULL
)"""

_DEVICE_WINDOW = (
    "PARTITION BY client_id ORDER BY reading_time, msg_partition, msg_offset"
)
_INTEGER_FIELDS = ("humidity", "temperature", "pressure", "count")
_REQUIRED_FIELDS = ("client_id", "pitch", "roll", "yaw", *_INTEGER_FIELDS)

READINGS_BY_DAY = f"""{READINGS_CTE}
SELECT client_id, reading_time, humidity, temperature, pressure, pitch, roll, yaw, message_count,
       reading_time::DATE AS reading_day
FROM readings"""

VALIDATION_RESULTS = f"""{READINGS_CTE}
SELECT msg_partition, msg_offset, client_id,
       CASE WHEN j IS NULL THEN 'unreadable'
            WHEN {" OR ".join(f"{text(name)} IS NULL" for name in _REQUIRED_FIELDS)} THEN 'missing_field'
            WHEN {" OR ".join(f"{kind(name)} NOT IN ('BIGINT', 'UBIGINT')" for name in _INTEGER_FIELDS)}
                THEN 'wrong_type'
            WHEN {text("timestamp")} IS NOT NULL AND reading_time IS NULL THEN 'bad_time'
            WHEN humidity BETWEEN 0 AND 120 AND temperature BETWEEN 0 AND 60 AND pressure BETWEEN 0 AND 1600
                THEN 'valid'
            ELSE 'out_of_range' END AS verdict
FROM readings"""

HOURLY_MEANS = f"""{READINGS_CTE}
SELECT client_id, date_trunc('hour', reading_time) AS hour_start, count(*) AS reading_count,
       avg(temperature) AS mean_temperature, max(temperature) AS max_temperature,
       avg(humidity) AS mean_humidity, avg(pressure) AS mean_pressure
FROM timed WHERE sent_at <= reading_time + INTERVAL 2 HOURS GROUP BY ALL"""

ONLINE_PERIODS = f"""{READINGS_CTE}, silences AS (
    SELECT *, reading_time - lag(reading_time) OVER ({_DEVICE_WINDOW}) AS silence FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 15 MINUTES) OVER ({_DEVICE_WINDOW}) AS period FROM silences
)
SELECT client_id, min(reading_time) AS online_from, max(reading_time) AS online_to, count(*) AS reading_count
FROM numbered GROUP BY client_id, period"""

IMPUTED_MEASUREMENTS = f"""{READINGS_CTE}, means AS (
    SELECT *, avg(humidity) OVER () AS h, avg(temperature) OVER () AS t, avg(pressure) OVER () AS p
    FROM readings
)
SELECT msg_partition, msg_offset, coalesce(humidity, h) AS humidity, coalesce(temperature, t) AS temperature,
       coalesce(pressure, p) AS pressure,
       (means.humidity IS NULL AND h IS NOT NULL)::INTEGER
           + (means.temperature IS NULL AND t IS NOT NULL)::INTEGER
           + (means.pressure IS NULL AND p IS NOT NULL)::INTEGER AS filled_count
FROM means"""

READING_CHANGES = f"""{READINGS_CTE}
SELECT msg_partition, msg_offset, client_id, reading_time, temperature,
       lag(temperature) OVER w AS previous_temperature, lead(temperature) OVER w AS next_temperature,
       temperature::BIGINT - previous_temperature AS temperature_change,
       date_diff('second', lag(reading_time) OVER w, reading_time) AS seconds_since_previous
FROM timed WINDOW w AS ({_DEVICE_WINDOW})"""

MOVING_AVERAGE = f"""{READINGS_CTE}
SELECT msg_partition, msg_offset, client_id, reading_time, temperature,
       (count(temperature) OVER w)::INTEGER AS values_used, avg(temperature) OVER w AS moving_average
FROM timed WINDOW w AS ({_DEVICE_WINDOW} ROWS 2 PRECEDING)"""

LOST_MESSAGES = f"""{READINGS_CTE}, counted AS (
    SELECT client_id, reading_time, message_count, count(*) AS copies
    FROM timed WHERE message_count IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, message_count - lag(message_count) OVER w AS rise
    FROM counted WINDOW w AS (PARTITION BY client_id ORDER BY reading_time, message_count)
)
SELECT client_id, count(*) AS reading_count, (sum(copies) - count(*))::BIGINT AS resent_messages,
       coalesce(sum(rise - 1) FILTER (rise > 1), 0)::BIGINT AS lost_messages,
       count(*) FILTER (rise < 0) AS restart_count
FROM steps GROUP BY ALL"""

_TIMESTAMP_WITHOUT_SPACES = f"replace({text('timestamp')}, ' ', '')"

REPLAYED_READINGS = f"""{READINGS_CTE}, accepted AS (
    SELECT *, {strict_timestamp(f"(left({_TIMESTAMP_WITHOUT_SPACES}, 10) || ' ' || substr({_TIMESTAMP_WITHOUT_SPACES}, 11))", " ", fraction=False)} AS mended
    FROM readings
)
SELECT msg_partition, msg_offset, if(reading_time IS NULL, 'repaired', 'loaded') AS status, mended AS reading_time,
       mended::DATE AS reading_day, client_id, humidity, temperature, pressure
FROM accepted WHERE mended IS NOT NULL
UNION ALL BY NAME SELECT msg_partition, msg_offset, 'quarantined' AS status FROM accepted WHERE mended IS NULL"""
