"""DuckDB reference SQL defining the expected results of the viewing queries."""

from brookmill.jobs.sql_parts import integer, strict_timestamp, text, with_payload

_FIELDS = (
    "userid, user_location, channelid, genre, lastactive, title, watchfrequency, etags"
)

EVENTS_CTE = f"""
WITH typed AS (
    SELECT msg_partition, msg_offset, j IS NOT NULL AS readable,
           {text("userid")} AS userid, {text("user_location")} AS user_location,
           {integer("channelid")} AS channelid, {text("genre")} AS genre,
           {text("lastactive")} AS lastactive, {text("title")} AS title,
           {integer("watchfrequency")} AS watchfrequency, {text("etags")} AS etags
    FROM {with_payload("viewing_messages")}
), views AS (
    SELECT *, {strict_timestamp("lastactive", "T", fraction=True)} AS event_time,
           CASE WHEN watchfrequency < 3 THEN 'neutral' WHEN watchfrequency <= 10 THEN 'like'
                ELSE 'favorite' END AS impression
    FROM typed
)"""

LABELLED_EVENTS = f"""{EVENTS_CTE}
SELECT userid, user_location, channelid, genre, lastactive, title, watchfrequency, impression FROM views"""

PUBLISHED_EVENTS = f"""{EVENTS_CTE}
SELECT userid AS msg_key, json_merge_patch('{{}}', to_json(struct_pack({_FIELDS})))::VARCHAR AS msg_value
FROM views WHERE readable"""

DISTINCT_EVENTS = f"""{EVENTS_CTE}
SELECT DISTINCT {_FIELDS} FROM views
WHERE coalesce(userid, user_location, genre, lastactive, title, etags) IS NOT NULL
   OR coalesce(channelid, watchfrequency) IS NOT NULL"""

CHANNEL_ACTIVITY = f"""{EVENTS_CTE}, windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM views WHERE channelid IS NOT NULL AND event_time IS NOT NULL
)
SELECT channelid, window_start, count(*) AS event_count,
       count(*) FILTER (watchfrequency > 10) AS favorite_count
FROM windowed GROUP BY ALL"""

IMPRESSION_REPORT = f"""{EVENTS_CTE}
SELECT genre, user_location, impression, count(*) AS event_count, count(DISTINCT userid) AS viewer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY genre, user_location) AS event_share
FROM views GROUP BY genre, user_location, impression"""

TOP_TITLES = f"""{EVENTS_CTE}, audiences AS (
    SELECT genre, user_location, title, count(DISTINCT userid) AS viewer_count FROM views
    WHERE genre IS NOT NULL AND user_location IS NOT NULL AND title IS NOT NULL AND userid IS NOT NULL
    GROUP BY ALL
)
SELECT genre, user_location,
       row_number() OVER (PARTITION BY genre, user_location ORDER BY viewer_count DESC, title)::INTEGER
           AS title_rank,
       title, viewer_count
FROM audiences QUALIFY title_rank <= 3"""

FIRST_AND_LAST = f"""{EVENTS_CTE}
SELECT DISTINCT userid, first_value(event_time) OVER w AS first_time, first_value(title) OVER w AS first_title,
       last_value(event_time) OVER w AS last_time, last_value(title) OVER w AS last_title,
       count(*) OVER w AS event_count
FROM views WHERE userid IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY userid ORDER BY event_time, msg_partition, msg_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

SESSIONS = f"""{EVENTS_CTE}, paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY userid ORDER BY event_time) AS pause
    FROM views WHERE userid IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY userid ORDER BY event_time)
              AS session_no
    FROM paused
)
SELECT userid, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(DISTINCT title) AS title_count
FROM numbered GROUP BY ALL"""

EXACT_VIEWERS = f"""{EVENTS_CTE}
SELECT channelid, event_time::DATE AS view_day, count(*) AS event_count, count(DISTINCT userid) AS viewers
FROM views WHERE userid IS NOT NULL AND channelid IS NOT NULL AND event_time IS NOT NULL
GROUP BY GROUPING SETS ((channelid, view_day), (channelid))"""
