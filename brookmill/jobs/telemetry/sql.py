"""DuckDB reference SQL for the telemetry queries."""

from brookmill.jobs.sql_parts import integer, text, utc, with_payload

SAMPLES_CTE = rf"""
WITH deliveries AS (
    SELECT msg_partition, msg_offset, {utc("msg_timestamp")} AS sent_at, j -> 'signals' AS signals,
           {text("campaignName")} AS campaign_name, {text("vehicleName")} AS vehicle_name,
           {text("eventId")} AS event_id, {integer("collectionEventTime", "BIGINT")} AS collected_ms,
           {text("TestVehicle.virtualId", "(j -> 'dimensions')")} AS vid,
           {text("TestVehicle.tenantId", "(j -> 'dimensions')")} AS tenant_id
    FROM {with_payload("telemetry_messages")} WHERE j IS NOT NULL
), uploads AS (
    SELECT DISTINCT * FROM deliveries
), lists AS (
    SELECT *, json_extract(signals, '$."' || signal_name || '"')::JSON[] AS items
    FROM (SELECT *, unnest(json_keys(signals)) AS signal_name FROM uploads)
), samples AS (
    SELECT msg_partition, msg_offset, signal_name, sample_no::INTEGER AS sample_no, vehicle_name, tenant_id,
           epoch_ms({integer("time", "BIGINT", "item")}) AS sample_time,
           {text("dataType", "item")} AS data_type, {text("value", "item")} AS value_text,
           CASE WHEN regexp_full_match(value_text, '-?\d+(\.\d+)?') THEN value_text::DOUBLE END AS value_number
    FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS sample_no FROM lists)
)"""

INGESTED_UPLOADS = f"""{SAMPLES_CTE}, sizes AS (
    SELECT msg_partition, msg_offset, count(*) AS lists, sum(len(items)) AS items FROM lists GROUP BY ALL
)
SELECT vid, msg_partition, msg_offset, tenant_id, campaign_name, vehicle_name, event_id,
       epoch_ms(collected_ms) AS event_time, year(event_time)::INTEGER AS event_year,
       month(event_time)::INTEGER AS event_month, day(event_time)::INTEGER AS event_day,
       hour(event_time)::INTEGER AS event_hour, 'vehicle_telemetry' AS source_topic,
       coalesce(lists, 0)::INTEGER AS signal_count, coalesce(items, 0)::INTEGER AS sample_count
FROM uploads LEFT JOIN sizes USING (msg_partition, msg_offset) WHERE vid != ''"""

LONG_TABLE = f"{SAMPLES_CTE} SELECT * EXCLUDE (tenant_id) FROM samples"

WIDE_TABLE = f"""{SAMPLES_CTE}, latest AS (
    SELECT msg_partition, msg_offset, signal_name, value_text, value_number FROM samples
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, signal_name
                               ORDER BY sample_time DESC NULLS LAST, sample_no DESC) = 1
)
SELECT msg_partition, msg_offset, vehicle_name, tenant_id,
       max(value_number) FILTER (signal_name = 'Vehicle.Speed') AS vehicle_speed,
       max(value_number) FILTER (signal_name = 'Vehicle.Battery.Charge') AS vehicle_battery_charge,
       max(value_number) FILTER (signal_name = 'Vehicle.Motor.Rpm') AS vehicle_motor_rpm,
       max(value_text) FILTER (signal_name = 'Vehicle.Gear') AS vehicle_gear
FROM uploads LEFT JOIN latest USING (msg_partition, msg_offset) GROUP BY ALL"""

HOURLY_STATISTICS = f"""{SAMPLES_CTE}
SELECT tenant_id, signal_name, date_trunc('hour', sample_time) AS hour_start, count(*) AS sample_count,
       count(DISTINCT vehicle_name) AS vehicle_count, min(value_number) AS min_value,
       max(value_number) AS max_value, avg(value_number) AS mean_value
FROM samples WHERE value_number IS NOT NULL AND sample_time IS NOT NULL GROUP BY ALL"""

CATALOG_VALIDATION_RESULTS = f"""{SAMPLES_CTE}
SELECT signal_name,
       CASE WHEN c.data_type IS NULL THEN 'unlisted'
            WHEN s.data_type IS DISTINCT FROM c.data_type THEN 'wrong_type'
            WHEN sample_time IS NULL THEN 'no_time'
            WHEN value_text IS NULL THEN 'bad_value'
            WHEN c.data_type IN ('DOUBLE', 'INT32') AND value_number IS NULL THEN 'bad_value'
            WHEN c.data_type = 'BOOLEAN' AND value_text NOT IN ('true', 'false') THEN 'bad_value'
            WHEN value_number < min_allowed OR value_number > max_allowed THEN 'out_of_range'
            ELSE 'ok' END AS verdict,
       count(*) AS sample_count, count(DISTINCT vehicle_name) AS vehicle_count
FROM samples s LEFT JOIN signal_catalog c USING (signal_name) GROUP BY ALL"""

VEHICLE_STATE = f"""{SAMPLES_CTE}
SELECT vehicle_name, signal_name, sample_time, value_text FROM samples
WHERE vehicle_name IS NOT NULL AND sample_time IS NOT NULL AND value_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_name, signal_name
                           ORDER BY sample_time DESC, value_text DESC) = 1"""

SIGNAL_ALERTS = f"""{SAMPLES_CTE}
SELECT msg_partition, msg_offset, signal_name, sample_no, vehicle_name, sample_time, value_number,
       CASE WHEN value_number < min_allowed THEN 'low' ELSE 'high' END AS breach
FROM samples JOIN signal_catalog USING (signal_name)
WHERE value_number < min_allowed OR value_number > max_allowed"""

DISTINCT_EVENTS = f"""{SAMPLES_CTE}
SELECT vehicle_name, event_id, epoch_ms(collected_ms) AS event_time, msg_partition, msg_offset,
       count(*) OVER (PARTITION BY vehicle_name, event_id) AS copy_count
FROM deliveries WHERE vehicle_name IS NOT NULL AND event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_name, event_id
                           ORDER BY collected_ms DESC NULLS LAST, msg_partition, msg_offset) = 1"""

ARRIVAL_LAG = f"""{SAMPLES_CTE}, lags AS (
    SELECT *, epoch_ms(sent_at) - collected_ms AS lag FROM uploads WHERE collected_ms IS NOT NULL
)
SELECT date_trunc('hour', sent_at) AS sent_hour, count(*) AS message_count,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_ms,
       list(lag ORDER BY lag)[(19 * count(*) + 19) // 20] AS p95_lag_ms,
       max(lag) AS max_lag_ms, count(*) FILTER (lag > 3600000) AS late_count,
       count(DISTINCT date_trunc('hour', epoch_ms(collected_ms))) AS event_hours
FROM lags GROUP BY 1"""

TRIPS = f"""{SAMPLES_CTE}, points AS (
    SELECT vehicle_name, sample_time, max(value_number) AS speed FROM samples
    WHERE signal_name = 'Vehicle.Speed' AND vehicle_name IS NOT NULL AND sample_time IS NOT NULL
      AND value_number BETWEEN 0 AND 260
    GROUP BY ALL
), steps AS (
    SELECT *, epoch_ms(sample_time) - epoch_ms(lag(sample_time) OVER w) AS ms,
           (speed + lag(speed) OVER w) / 2 AS mean_speed
    FROM points WINDOW w AS (PARTITION BY vehicle_name ORDER BY sample_time)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (ms > 300000) OVER (PARTITION BY vehicle_name ORDER BY sample_time) AS trip_no
    FROM steps
)
SELECT vehicle_name, trip_no, min(sample_time) AS trip_start, max(sample_time) AS trip_end,
       count(*) AS point_count, max(speed) AS top_speed,
       coalesce(sum(mean_speed * ms / 3600000) FILTER (ms <= 300000), 0) AS distance_km
FROM numbered GROUP BY ALL"""

SPEED_WITH_CHARGE = f"""{SAMPLES_CTE}, points AS (
    SELECT vehicle_name, signal_name, sample_time, max(value_number) AS reading FROM samples
    WHERE vehicle_name IS NOT NULL AND sample_time IS NOT NULL AND value_number IS NOT NULL GROUP BY ALL
)
SELECT s.vehicle_name, s.sample_time, s.reading AS speed, c.reading AS charge, c.sample_time AS charge_time
FROM (FROM points WHERE signal_name = 'Vehicle.Speed') s
ASOF LEFT JOIN (FROM points WHERE signal_name = 'Vehicle.Battery.Charge') c
    ON s.vehicle_name = c.vehicle_name AND s.sample_time >= c.sample_time"""

IDENTITY_GROUPS = f"""{SAMPLES_CTE.replace("WITH", "WITH RECURSIVE", 1)}, links AS (
    SELECT DISTINCT vehicle_name, vid FROM uploads WHERE vehicle_name != '' AND vid != ''
), reachable(vehicle_name, other) AS (
    SELECT vehicle_name, vehicle_name FROM links
    UNION
    SELECT r.vehicle_name, b.vehicle_name
    FROM reachable r JOIN links a ON a.vehicle_name = r.other JOIN links b ON b.vid = a.vid
), members AS (
    SELECT vehicle_name, min(other) AS group_name FROM reachable GROUP BY ALL
), sizes AS (
    SELECT group_name, count(DISTINCT vehicle_name) AS vehicle_count, count(DISTINCT vid) AS unit_count
    FROM members JOIN links USING (vehicle_name) GROUP BY ALL
)
SELECT vehicle_name, group_name, vehicle_count, unit_count FROM members JOIN sizes USING (group_name)"""

UNIT_MOVES = f"""{SAMPLES_CTE}, sightings AS (
    SELECT vid, vehicle_name, if(year(epoch_ms(collected_ms)) < 2000, sent_at, epoch_ms(collected_ms)) AS seen_at
    FROM uploads WHERE vehicle_name != '' AND vid != '' AND collected_ms IS NOT NULL
)
SELECT vid, lag(vehicle_name) OVER w AS from_vehicle, lag(seen_at) OVER w AS last_seen_at,
       vehicle_name AS to_vehicle, seen_at AS moved_at
FROM sightings WINDOW w AS (PARTITION BY vid ORDER BY seen_at, vehicle_name) QUALIFY from_vehicle != to_vehicle"""

ARCHIVED_UPLOADS = f"""{SAMPLES_CTE}, sizes AS (
    SELECT msg_partition, msg_offset, count(*) AS lists, count(*) FILTER (items IS NULL) AS null_lists
    FROM lists GROUP BY ALL
), contents AS (
    SELECT msg_partition, msg_offset, count(*) AS items, sum(strlen(value_text)) AS bytes, max(sample_time) AS latest
    FROM samples GROUP BY ALL
)
SELECT msg_partition, msg_offset, vehicle_name, epoch_ms(collected_ms) AS event_time, tenant_id,
       coalesce(lists, zero)::INTEGER AS signal_count, coalesce(null_lists, zero)::INTEGER AS null_lists,
       coalesce(items, zero)::INTEGER AS sample_count, coalesce(bytes, zero)::BIGINT AS value_bytes,
       latest AS last_sample_time
FROM (SELECT *, CASE WHEN json_type(signals) = 'OBJECT' THEN 0 END AS zero FROM uploads)
LEFT JOIN sizes USING (msg_partition, msg_offset) LEFT JOIN contents USING (msg_partition, msg_offset)"""

DRIVING_FEATURES = f"""{SAMPLES_CTE}
SELECT vehicle_name, avg(value_number) AS mean_speed, avg((value_number = 0)::INTEGER) AS stop_share
FROM samples
WHERE signal_name = 'Vehicle.Speed' AND vehicle_name IS NOT NULL AND value_number BETWEEN 0 AND 260
GROUP BY ALL"""
