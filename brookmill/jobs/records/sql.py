"""DuckDB reference SQL for the expected results of the keyed-table queries."""

_ACCEPTED_CTE = """
WITH accepted AS (
    SELECT * REPLACE (nullif(creation_date, '') AS creation_date) FROM record_updates WHERE record_id != ''
)"""

LOADED_TABLE = f"""{_ACCEPTED_CTE}
SELECT record_id, creation_date, max(last_update_time) AS last_update_time FROM accepted GROUP BY ALL"""

UPSERTED_TABLE = f"""{_ACCEPTED_CTE}
SELECT record_id, creation_date, last_update_time, note, batch_no FROM accepted
QUALIFY row_number() OVER (PARTITION BY record_id, creation_date
                           ORDER BY last_update_time DESC NULLS LAST, batch_no DESC, note DESC NULLS LAST) = 1"""

UPSERT_AUDIT = f"""{_ACCEPTED_CTE}, versions AS (
    SELECT record_id, creation_date, batch_no, max(last_update_time) AS time FROM accepted GROUP BY ALL
), outcomes AS (
    SELECT batch_no,
           CASE WHEN count(*) OVER w = 0 THEN 'inserted'
                WHEN max(time) OVER w IS NULL OR time >= max(time) OVER w THEN 'replaced'
                ELSE 'ignored' END AS outcome
    FROM versions
    WINDOW w AS (PARTITION BY record_id, creation_date ORDER BY batch_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT batch_no, count(*) AS row_count, count(*) FILTER (coalesce(record_id, '') = '') AS rejected_rows,
       (SELECT count(*) FROM outcomes o WHERE o.batch_no = u.batch_no AND outcome = 'inserted') AS inserted,
       (SELECT count(*) FROM outcomes o WHERE o.batch_no = u.batch_no AND outcome = 'replaced') AS replaced,
       (SELECT count(*) FROM outcomes o WHERE o.batch_no = u.batch_no AND outcome = 'ignored') AS ignored,
       (SELECT count(*) FROM outcomes o WHERE o.batch_no <= u.batch_no AND outcome = 'inserted') AS table_rows
FROM record_updates u GROUP BY batch_no"""

VERSION_HISTORY = f"""{_ACCEPTED_CTE}, versions AS (
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY record_id, creation_date, last_update_time
                               ORDER BY batch_no DESC, note DESC NULLS LAST) = 1
)
SELECT *, lead(last_update_time) OVER w AS superseded_at
FROM versions WINDOW w AS (PARTITION BY record_id, creation_date ORDER BY last_update_time NULLS FIRST)"""

TABLE_AFTER_DELETIONS = """
WITH history AS (
    SELECT * REPLACE (nullif(creation_date, '') AS creation_date, coalesce(is_deleted, false) AS is_deleted)
    FROM (FROM record_updates UNION ALL BY NAME FROM record_changes) WHERE record_id != ''
)
SELECT record_id, creation_date, last_update_time, note, batch_no FROM history
QUALIFY NOT is_deleted AND row_number() OVER (
    PARTITION BY record_id, creation_date
    ORDER BY last_update_time DESC NULLS LAST, batch_no DESC, is_deleted DESC, note DESC NULLS LAST) = 1"""

SNAPSHOT_CHANGES = f"""
SELECT coalesce(o.record_id, n.record_id) AS record_id, coalesce(o.creation_date, n.creation_date) AS creation_date,
       CASE WHEN o.record_id IS NULL THEN 'insert' WHEN n.record_id IS NULL THEN 'delete' ELSE 'update' END
           AS change_kind,
       o.last_update_time AS old_time, o.note AS old_note, n.last_update_time AS new_time, n.note AS new_note
FROM ({UPSERTED_TABLE}) o FULL JOIN ({TABLE_AFTER_DELETIONS}) n
    ON o.record_id = n.record_id AND o.creation_date IS NOT DISTINCT FROM n.creation_date
WHERE change_kind != 'update' OR old_time IS DISTINCT FROM new_time OR old_note IS DISTINCT FROM new_note"""
