"""DuckDB reference SQL for the expected results of the JSON user record queries."""

from brookmill.jobs.sql_parts import integer, kind, text, with_payload

_RECORDS_CTE = (
    f"WITH records AS (FROM {with_payload('user_messages')} WHERE topic = 'user_json')"
)

CONFORMED_RECORDS = f"""{_RECORDS_CTE}
SELECT msg_partition, msg_offset, {text("name")} AS name, {integer("age")} AS age, {text("email")} AS email,
       CASE WHEN {kind("country")} IS NULL THEN 'unknown' ELSE {text("country")} END AS country,
       (4 - len(list_intersect(json_keys(j), ['name', 'age', 'email', 'country'])))::INTEGER
           AS defaulted_fields
FROM records WHERE j IS NOT NULL"""

CONTRACT_OUTCOMES = f"""{_RECORDS_CTE}, checked AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN j IS NULL THEN 'not_object'
                WHEN {kind("id")} IS NULL THEN 'id_missing'
                WHEN {kind("id")} NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'id_type'
                WHEN try_cast({text("id")} AS DOUBLE) % 1 != 0 THEN 'id_type'
                WHEN {kind("name")} != 'VARCHAR' THEN 'name_type' END AS reason
    FROM records
)
SELECT msg_partition, msg_offset, reason IS NULL AS is_valid, reason FROM checked"""

SCHEMA_DRIFT = f"""{_RECORDS_CTE}, versioned AS (
    SELECT j, {integer("schemaVersion", "BIGINT")} AS schema_version FROM records WHERE schema_version IS NOT NULL
), versions AS (
    SELECT schema_version, count(*) AS size, lag(schema_version) OVER (ORDER BY schema_version) AS earlier
    FROM versioned GROUP BY schema_version
), kinds AS (
    SELECT schema_version, field_name, count(*) AS n,
           CASE json_type(j, '$."' || field_name || '"')
                WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM (SELECT *, unnest(json_keys(j)) AS field_name FROM versioned)
    WHERE field_name != 'schemaVersion' GROUP BY ALL
), fields AS (
    SELECT schema_version, field_name, sum(n)::BIGINT AS present,
           first(kind ORDER BY kind = 'null', n DESC, kind) AS kind
    FROM kinds GROUP BY ALL
), pairs AS (
    SELECT DISTINCT v.*, f.field_name
    FROM versions v JOIN fields f ON f.schema_version IN (v.schema_version, v.earlier)
)
SELECT p.schema_version, p.field_name, new.kind AS field_kind, coalesce(new.present, 0) AS present_count,
       CASE WHEN p.earlier IS NULL THEN 'initial' WHEN old.kind IS NULL THEN 'added'
            WHEN new.kind IS NULL THEN 'removed' WHEN old.kind != new.kind THEN 'retyped'
            ELSE 'same' END AS change_kind,
       change_kind IN ('removed', 'retyped') OR (change_kind = 'added' AND present_count = p.size)
           AS is_breaking
FROM pairs p
LEFT JOIN fields new ON new.schema_version = p.schema_version AND new.field_name = p.field_name
LEFT JOIN fields old ON old.schema_version = p.earlier AND old.field_name = p.field_name"""


def _latest_field_sql(name: str) -> str:
    return (
        f"arg_max_null(value, schema_version) FILTER (field_name = '{name}') AS {name}"
    )


EVOLVED_USERS = f"""
WITH winners AS (
    SELECT j, {integer("id", "BIGINT")} AS id, {integer("schemaVersion", "BIGINT")} AS schema_version
    FROM {with_payload("user_messages")} WHERE topic = 'user_json' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, schema_version
                               ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
), declared AS (
    SELECT schema_version, item ->> 'name' AS field_name, (item ->> 'type') = 'int' AS is_integer
    FROM (SELECT schema_version, unnest((avro_schema -> 'fields')::JSON[]) AS item FROM user_schemas)
), delivered AS (
    SELECT id, schema_version, field_name,
           CASE WHEN NOT is_integer THEN j ->> field_name
                WHEN json_type(j, '$.' || field_name) IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j ->> field_name AS INTEGER)::VARCHAR END AS value
    FROM winners JOIN declared USING (schema_version)
)
SELECT id, max(schema_version) AS schema_version,
       {", ".join(map(_latest_field_sql, ("name", "age", "email", "country", "full_name")))}
FROM delivered GROUP BY id"""
