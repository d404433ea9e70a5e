"""Archive telemetry as Avro files, preserving map, array, record and timestamp types."""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.formats.avro_files import write_avro_files
from brookmill.functions.json import is_json_object
from brookmill.functions.times import from_epoch_millis
from brookmill.jobs.telemetry.uploads import PAYLOAD_SCHEMA, TENANT_DIMENSION
from brookmill.operators.payloads import parse_json
from brookmill.sinks.files import write_files
from brookmill.sources.topics import MESSAGE_ID_COLUMNS
from brookmill.storage import read_definition

UPLOAD_SCHEMA = files(__package__) / "upload.avsc"


def archive_as_avro(
    messages: DataFrame,
    output: str,
    rejects: str,
    schema_file: str | Traversable = UPLOAD_SCHEMA,
) -> None:
    """Write one Avro record per parseable message to the new directory ``output``, and the rest to ``rejects``."""
    avro_schema = read_definition(
        messages.sparkSession, schema_file, "Avro schema"
    ).decode()

    def convert_sample_times(signal_name: Column, samples: Column) -> Column:
        return F.transform(
            samples,
            lambda sample: sample.withField("time", from_epoch_millis(sample["time"])),
        )

    deduplicated = messages.select(*MESSAGE_ID_COLUMNS, "msg_value").distinct()
    timestamp_conversions = {
        "collectionEventTime": from_epoch_millis(F.col("collectionEventTime")),
        "signals": F.transform_values("signals", convert_sample_times),
    }
    uploads = parse_json(
        deduplicated,
        "msg_value",
        PAYLOAD_SCHEMA,
        keep=MESSAGE_ID_COLUMNS,
        drop_unreadable=True,
    )
    write_avro_files(uploads.withColumns(timestamp_conversions), output, avro_schema)
    write_files(
        messages.filter(~is_json_object(F.col("msg_value"))).distinct(), rejects
    )


def describe_uploads(uploads: DataFrame) -> DataFrame:
    """Return the vehicle, event time, tenant and signal size metrics for each archived record."""
    with_sample_arrays = uploads.withColumn("lists", F.map_values("signals"))
    return with_sample_arrays.withColumn(
        "samples", F.flatten(F.array_compact("lists"))
    ).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "vehicleName AS vehicle_name",
        "collectionEventTime AS event_time",
        f"dimensions['{TENANT_DIMENSION}'] AS tenant_id",
        "array_size(lists) AS signal_count",
        "array_size(lists) - array_size(array_compact(lists)) AS null_lists",
        "array_size(samples) AS sample_count",
        "aggregate(samples.value, 0L, (total, value) -> total + coalesce(octet_length(value), 0)) AS value_bytes",
        "array_max(samples.time) AS last_sample_time",
    )
