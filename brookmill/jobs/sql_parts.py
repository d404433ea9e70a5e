"""Shared DuckDB SQL fragments for the ``sql`` modules, mirroring the jobs' strict JSON and timestamp parsing."""


def json_object(json_text: str) -> str:
    """Build an expression that returns ``json_text`` if it is a single valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({json_text}) THEN CASE WHEN json_type({json_text}) = 'OBJECT' THEN {json_text} END END"


def with_payload(table: str) -> str:
    """Build a subquery that adds the decoded JSON payload as column ``j`` (null if malformed)."""
    return f"(SELECT *, {json_object('t')} AS j FROM (SELECT *, try(decode(msg_value)) AS t FROM {table}))"


def text(name: str, source: str = "j") -> str:
    return f"""json_extract_string({source}, '$."{name}"')"""


def kind(name: str, source: str = "j") -> str:
    return f"""json_type({source}, '$."{name}"')"""


def integer(name: str, sql_type: str = "INTEGER", source: str = "j") -> str:
    cast_expr = f"try_cast({text(name, source)} AS {sql_type})"
    return (
        f"CASE WHEN {kind(name, source)} IN ('BIGINT', 'UBIGINT') THEN {cast_expr} END"
    )


def strict_timestamp(value: str, separator: str, fraction: bool) -> str:
    pattern = rf"\d{{4}}-\d\d-\d\d{separator}([01]\d|2[0-3]):[0-5]\d:[0-5]\d" + (
        r"(\.\d+)?" if fraction else ""
    )
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN try_cast({value} AS TIMESTAMP) END"


def utc(column: str) -> str:
    """Build an expression that converts ``column`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"
