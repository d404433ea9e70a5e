"""DuckDB reference SQL for the expected results of the topic queries."""

from brookmill.jobs.sql_parts import utc, with_payload
from brookmill.sources.dataset import MESSAGE_TABLES

RELAYED_MESSAGES = """
SELECT 'viewing_copy' AS topic, lower(hex(msg_key)) AS key_hex, lower(hex(msg_value)) AS value_hex
FROM viewing_messages"""

REPLAYED_MESSAGES = """
SELECT msg_partition, msg_offset, topic, msg_timestamp, try(decode(msg_key)) AS key_text,
       try(decode(msg_value)) AS value_text, octet_length(msg_value)::INTEGER AS value_bytes
FROM viewing_messages"""

ARCHIVE_VOLUME = " UNION ALL ".join(f"""
SELECT '{table}' AS source_table, topic, {utc("msg_timestamp")}::DATE AS msg_day, count(*) AS row_count,
       count(*) - count(msg_value) AS null_payloads,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM {table} GROUP BY ALL""" for table in MESSAGE_TABLES)

OFFSET_AUDIT = """
WITH steps AS (
    SELECT msg_partition, msg_offset, count(*) AS copies, msg_offset - lag(msg_offset) OVER w AS step,
           msg_timestamp < lag(msg_timestamp) OVER w AS backward
    FROM telemetry_messages GROUP BY msg_partition, msg_offset, msg_timestamp
    WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS message_count, (sum(copies) - count(*))::BIGINT AS redelivered_rows,
       count(*) FILTER (step > 1) AS gap_count, last_offset - first_offset + 1 - count(*) AS missing_offsets,
       count(*) FILTER (backward) AS backward_steps
FROM steps GROUP BY msg_partition"""

KEY_SKEW = """
SELECT row_number() OVER (ORDER BY count(*) DESC, msg_key NULLS FIRST)::INTEGER AS key_rank,
       try(decode(msg_key)) AS key_text, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
       count(*) / avg(count(*)) OVER () AS times_mean
FROM telemetry_messages GROUP BY msg_key QUALIFY key_rank <= 20"""

_JSON_TOPICS = "(FROM telemetry_messages UNION ALL FROM viewing_messages UNION ALL FROM sensor_messages)"

PAYLOAD_HEALTH = f"""
SELECT topic, {utc("msg_timestamp")}::DATE AS msg_day,
       CASE WHEN msg_value IS NULL THEN 'missing' WHEN t IS NULL THEN 'not_utf8' WHEN t = '' THEN 'empty'
            WHEN j IS NOT NULL THEN 'readable' WHEN ltrim(t) LIKE '{{%' THEN 'broken_object'
            ELSE 'not_object' END AS payload_state,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY topic, msg_day) AS row_share,
       min(msg_partition) AS example_partition,
       first(msg_offset ORDER BY msg_partition, msg_offset) AS example_offset
FROM {with_payload(_JSON_TOPICS)} GROUP BY topic, msg_day, payload_state"""
