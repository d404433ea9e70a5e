"""Test the Avro and Protobuf codecs against known bytes and a row-by-row reference implementation."""

import json
import random
from datetime import date, datetime

import pyarrow as pa
import pytest
from google.protobuf import descriptor_pb2, text_format
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brookmill.formats import avro_binary
from brookmill.formats.avro import (
    AvroSchema,
    decode_avro,
    decode_versioned_avro,
    encode_avro,
)
from brookmill.formats.protobuf import MessageType, decode_protobuf, encode_protobuf
from brookmill.jobs.people import queries as people
from brookmill.jobs.people.conversions import PERSON_DESCRIPTOR
from brookmill.jobs.people.merge import merge_people, get_people_table
from brookmill.jobs.users import queries as users
from brookmill.jobs.users.records import migrate_avro, read_avro_as
from brookmill.operators.payloads import unpack_payload
from brookmill.sources.dataset import SCHEMAS
from brookmill.sources.topics import ENVELOPE_SCHEMA, FolderTopic
from tests import wire
from tests.odd_tables import USER_SCHEMAS
from tests.support import (
    assert_rows,
    create_df,
    message,
    messages,
    collect_sorted_rows,
    run_sql,
)

VALUE_STRATEGIES = {
    "boolean": st.booleans(),
    "int": st.integers(-(2**31), 2**31 - 1),
    "long": st.integers(-(2**63), 2**63 - 1),
    "float": st.floats(width=32, allow_nan=False),
    "double": st.floats(allow_nan=False),
    "string": st.text(),
    "bytes": st.binary(max_size=200),
}
ALL_TYPE_FIELDS = [
    (name, [name, "null"] if i % 2 else ["null", name])
    for i, name in enumerate(VALUE_STRATEGIES)
]
NULL_PERSON = dict.fromkeys(wire.PERSON)


def make_avro_schema(fields):
    return AvroSchema.parse(wire.avro_schema(fields))


def decode_records(payloads, fields):
    columns, valid_mask = avro_binary.decode(payloads, make_avro_schema(fields).fields)
    return [
        record if is_valid else None
        for record, is_valid in zip(pa.table(columns).to_pylist(), valid_mask)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.fixed_dictionaries(
            {name: st.none() | strategy for name, strategy in VALUE_STRATEGIES.items()}
        )
    )
)
def test_avro_encoding_matches_reference_and_round_trips(records):
    columns = [
        pa.array([record[name] for record in records], avro_binary.ARROW_TYPES[name])
        for name in VALUE_STRATEGIES
    ]
    payloads = avro_binary.encode(columns, make_avro_schema(ALL_TYPE_FIELDS).fields)
    assert payloads.to_pylist() == [
        wire.encode_avro_record(ALL_TYPE_FIELDS, record) for record in records
    ]
    assert decode_records(payloads, ALL_TYPE_FIELDS) == records
    assert decode_records(payloads[1:-1], ALL_TYPE_FIELDS) == records[1:-1]


def test_corrupt_avro_payloads_do_not_affect_other_rows():
    # The payloads are synthetic and deliberately corrupted.
    fields = [
        ("a", ["long", "null"]),
        ("b", "string"),
        ("c", ["null", "int"]),
        ("d", "boolean"),
        ("e", "bytes"),
    ]
    original = wire.encode_avro_record(
        fields, {"a": -(2**63), "b": "Ωmega", "c": 2**31 - 1, "d": True, "e": b"xy"}
    )
    rng = random.Random(2)
    positions = [rng.randrange(len(original)) for _ in range(20_000)]
    payloads = [
        original[:pos]
        + rng.randbytes(rng.randint(0, 2))
        + original[pos + rng.choice([1, 99]) :]
        for pos in positions
    ]
    assert decode_records(pa.array(payloads), fields) == [
        wire.decode_avro_record(fields, payload) for payload in payloads
    ]


def test_encoders_produce_known_bytes(spark, tmp_path):
    person_df = create_df(spark, [("Al", 25)], "name string, age int")
    descriptor_path = tmp_path / "small.txtpb"
    descriptor_path.write_text(
        """
        file { name: "small.proto" syntax: "proto3" package: "test" message_type { name: "Small"
            field { number: 1 name: "name" type: TYPE_STRING } field { number: 2 name: "age" type: TYPE_INT32 } } }"""
    )
    avro_col = encode_avro(make_avro_schema([("name", "string"), ("age", "int")]))
    protobuf_col = encode_protobuf(
        MessageType.load(spark, str(descriptor_path), "test.Small")
    )
    assert_rows(
        person_df.select(avro_col, protobuf_col),
        [(bytes.fromhex("04416c32"), bytes.fromhex("0a02416c1019"))],
    )


def test_avro_rejects_null_in_non_nullable_field():
    with pytest.raises(ValueError, match="age"):
        avro_binary.encode(
            [pa.array([1, None])], make_avro_schema([("age", "int")]).fields
        )


@pytest.mark.parametrize("kind", [["int", "string"], {"type": "array", "items": "int"}])
def test_avro_schema_rejects_non_primitive_fields(kind):
    with pytest.raises(ValueError, match="primitive"):
        AvroSchema.parse(
            json.dumps({"type": "record", "fields": [{"name": "a", "type": kind}]})
        )


def test_reader_schema_promotes_numeric_types_and_applies_defaults(spark):
    fields = [
        {"name": "age", "type": "long"},
        {"name": "country", "type": "string", "default": "unknown"},
    ]
    reader_schema = AvroSchema.parse(json.dumps({"type": "record", "fields": fields}))
    age_types = {1: "int", 2: "double", 3: ["int", "null"]}
    writer_schemas = {
        version: make_avro_schema([("age", avro_type)])
        for version, avro_type in age_types.items()
    }
    payloads = [version.to_bytes(5) + b"\x32" for version in (1, 2, 3, 4)] + [
        b"\0\0\0\0\1",
        b"\1\0\0\0\1\x32",
    ]
    assert_rows(
        decode_versioned_avro(messages(spark, payloads), writer_schemas, reader_schema),
        [
            (1, "ok", 25, "unknown"),
            (2, "incompatible", None, None),
            (3, "incompatible", None, None),
            (4, "unknown_schema", None, None),
            (1, "corrupt", None, None),
            (None, "corrupt", None, None),
        ],
    )


def test_protobuf_fields_may_be_reordered_repeated_or_unknown(spark, tmp_path):
    descriptor_path = tmp_path / "person.desc"
    descriptor_path.write_bytes(
        MessageType.load(spark, PERSON_DESCRIPTOR, "Person").descriptors
    )
    payloads = [
        bytes.fromhex("120141 0801 7805 0802"),
        b"",
        None,
        bytes.fromhex("1205 41"),
    ]
    person_col = decode_protobuf(
        F.col("msg_value"), MessageType.load(spark, str(descriptor_path), "Person")
    )
    decoded_df = unpack_payload(messages(spark, payloads), person_col)
    expected = [
        (2, "A", False),
        (0, "", False),
        (None, None, False),
        (None, None, True),
    ]
    assert_rows(decoded_df.select("id", "firstname", "is_corrupt"), expected)


def test_batch_without_valid_payloads_decodes_to_nulls(spark):
    payload_col = F.col("msg_value")
    avro_col = decode_avro(payload_col, make_avro_schema(ALL_TYPE_FIELDS))
    protobuf_col = decode_protobuf(
        payload_col, MessageType.load(spark, PERSON_DESCRIPTOR, "Person")
    )
    assert_rows(
        messages(spark, [None, b"\xff"]).select(avro_col, protobuf_col),
        [(None, None)] * 2,
    )


def test_errors_identify_missing_schema_file_or_message_type(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="Avro schema file not found.*gone.avsc"
    ):
        AvroSchema.load(spark, str(tmp_path / "gone.avsc"))
    with pytest.raises(
        FileNotFoundError, match="Protobuf descriptor file not found.*gone.desc"
    ):
        MessageType.load(spark, str(tmp_path / "gone.desc"), "Person")
    with pytest.raises(ValueError, match="no message Nobody"):
        encode_protobuf(MessageType.load(spark, PERSON_DESCRIPTOR, "Nobody"))


def person_from_json(payload, field_types):
    def coerce_value(value, field_type):
        if field_type == "string":
            return (
                value if value is None or isinstance(value, str) else json.dumps(value)
            )
        if field_type == "double":
            return float(value) if type(value) in (int, float) else None
        return value if type(value) is int and -(2**31) <= value < 2**31 else None

    try:
        record = json.loads(payload.decode())
        return {
            name: coerce_value(record.get(name), field_type)
            for name, field_type in field_types.items()
        }
    except (AttributeError, ValueError):
        return None


DECODERS = {
    "person_json": lambda payload: person_from_json(payload, wire.PERSON_PROTOBUF),
    "person_avro": lambda payload: wire.decode_avro_record(wire.PERSON_AVRO, payload),
    "person_protobuf": wire.read_protobuf_person,
}


def load_payloads(data_dir, table, topic):
    sql = f"SELECT msg_partition, msg_offset, msg_value FROM {table} WHERE topic = '{topic}'"
    return collect_sorted_rows(run_sql(sql, data_dir))


@pytest.mark.parametrize(
    ("query", "kinds", "encode"),
    [
        (
            people.person_json_to_avro,
            wire.PERSON,
            lambda person: wire.encode_avro_record(wire.PERSON_AVRO, person),
        ),
        (people.person_json_to_protobuf, wire.PERSON_PROTOBUF, wire.protobuf_person),
    ],
    ids=["avro", "protobuf"],
)
def test_topic_encoding_matches_reference(spark, data_dir, query, kinds, encode):
    source_rows = load_payloads(data_dir, "person_messages", "person_json")
    expected = [
        (encode(person_from_json(payload, kinds) or NULL_PERSON).hex(),)
        for *_, payload in source_rows
    ]
    assert_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "topic"),
    [
        (people.person_avro_to_rows, "person_avro"),
        (people.person_protobuf_to_rows, "person_protobuf"),
    ],
)
def test_topic_decoding_matches_reference(spark, data_dir, query, topic):
    expected = []
    for partition, offset, payload in load_payloads(data_dir, "person_messages", topic):
        person = NULL_PERSON if payload is None else DECODERS[topic](payload)
        expected.append(
            (partition, offset, *(person or NULL_PERSON).values(), person is None)
        )
    assert_rows(query(spark, data_dir), expected)


def test_merge_keeps_latest_record_per_person_across_formats(spark, data_dir):
    latest_by_id = {}
    sql = "FROM person_messages WHERE msg_value NOT NULL ORDER BY msg_timestamp, topic, msg_partition, msg_offset"
    for row in run_sql(sql, data_dir).to_pylist():
        person = row["topic"] in DECODERS and DECODERS[row["topic"]](row["msg_value"])
        if person and person["id"]:
            person["salary"] = (
                None if person["salary"] is None else float(person["salary"])
            )
            latest_by_id[person["id"]] = (
                *person.values(),
                row["topic"],
                row["msg_timestamp"],
            )
    assert_rows(people.person_topics_merge(spark, data_dir), latest_by_id.values())


def test_rejected_person_records_are_quarantined_with_payload(spark, tmp_path):
    rejected = [
        ("other", b'{"id": 1}', "unknown_topic"),
        ("person_avro", None, "no_payload"),
        ("person_json", b"[]", "corrupt"),
        ("person_protobuf", b"", "no_id"),
    ]
    invalid_messages = [
        message(offset, payload, topic=topic)
        for offset, (topic, payload, _) in enumerate(rejected)
    ]
    messages_df = create_df(
        spark,
        [*invalid_messages, message(9, {"id": 1}, topic="person_json")],
        ENVELOPE_SCHEMA,
    )
    for _ in range(2):
        merge_people(messages_df, str(tmp_path / "table"), str(tmp_path / "quarantine"))
    assert get_people_table(str(tmp_path / "table")).read(spark).count() == 1
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select(
            "topic", "msg_value", "reason"
        ),
        rejected,
    )


@pytest.mark.parametrize(
    ("query", "wanted"),
    [
        (users.user_avro_old_reads_new, ["name", "age"]),
        (users.user_avro_new_reads_old, ["name", "age", "email"]),
    ],
)
def test_reads_mixed_schema_versions(spark, data_dir, query, wanted):
    registry = {
        version: [
            (field["name"], field["type"])
            for field in json.loads(schema_json)["fields"]
        ]
        for version, schema_json in collect_sorted_rows(
            run_sql("FROM user_schemas", data_dir)
        )
    }

    def decode_payload(payload):
        if payload is None or len(payload) < 5 or payload[0]:
            return None, "corrupt", {}
        version = int.from_bytes(payload[:5])
        if version not in registry:
            return version, "unknown_schema", {}
        if ("name", "string") not in registry[version] or (
            "age",
            "int",
        ) not in registry[version]:
            return version, "incompatible", {}
        record = wire.decode_avro_record(registry[version], payload[5:])
        return version, "ok" if record else "corrupt", record or {}

    expected = []
    for partition, offset, payload in load_payloads(
        data_dir, "user_messages", "user_avro"
    ):
        version, status, record = decode_payload(payload)
        expected.append((partition, offset, version, status, *map(record.get, wanted)))
    assert_rows(query(spark, data_dir), expected)


def test_migration_rewrites_exactly_the_readable_records(spark, data_dir):
    readable_users = (
        users.user_avro_new_reads_old(spark, data_dir)
        .filter("status = 'ok'")
        .toArrow()
        .to_pylist()
    )
    expected = [
        ("0000000002" + wire.encode_avro_record(USER_SCHEMAS[2], user).hex(),)
        for user in readable_users
    ]
    assert_rows(users.user_avro_migrate(spark, data_dir), expected)


def test_migration_reports_dropped_fields_and_is_idempotent(spark, tmp_path):
    registry_df = create_df(
        spark,
        [(v, wire.avro_schema(USER_SCHEMAS[v])) for v in (1, 2, 3)],
        SCHEMAS["user_schemas"],
    )
    user = {"name": "n", "age": 3, "email": None, "country": "far"}
    payloads = [
        v.to_bytes(5) + wire.encode_avro_record(USER_SCHEMAS[v], user) for v in (1, 3)
    ] + [b"junk"]
    target_topic = FolderTopic(str(tmp_path / "out"), "migrated")
    ledger_path = str(tmp_path / "ledger")
    for _ in range(2):
        report_df = migrate_avro(
            messages(spark, payloads), registry_df, 2, target_topic, ledger_path
        )
        assert_rows(
            report_df,
            [(1, "ok", [], 1), (3, "ok", ["country"], 1), (None, "corrupt", None, 1)],
        )
    assert target_topic.read(spark).count() == 2
    assert_rows(
        spark.read.parquet(ledger_path).select("msg_value"),
        [(None,), (payloads[1],), (payloads[2],)],
    )


def test_handles_large_registry_with_enum_fixed_union_and_nested_fields(spark):
    base_fields = [("name", "string"), ("age", "int")]
    enum = {"type": "enum", "name": "Colour", "symbols": ["R", "G"]}
    fixed = {"type": "fixed", "name": "P", "size": 2}
    extra_fields = [
        ("a", enum),
        ("b", fixed),
        ("c", ["null", "Colour", "string"]),
        ("d", "null"),
    ]
    schemas = {
        2: extra_fields + base_fields,
        3: [("list", {"type": "array", "items": "int"}), *base_fields],
    }
    registry_rows = (
        (
            v,
            json.dumps(
                {
                    "type": "record",
                    "fields": [
                        {"name": n, "type": t} for n, t in schemas.get(v, base_fields)
                    ],
                }
            ),
        )
        for v in range(10_002)
    )
    bodies = [
        (2, b"\2xy\0"),
        (2, b"\0xy\2\2"),
        (2, b"\0xy\4\2z"),
        (2, b"\0xy\6"),
        (3, b"\0"),
        (10_001, b""),
    ]
    df = messages(spark, [v.to_bytes(5) + body + b"\2n\6" for v, body in bodies])
    decoded_df = read_avro_as(
        df, create_df(spark, registry_rows, SCHEMAS["user_schemas"]), 1
    ).select("status", "name", "age")
    assert_rows(
        decoded_df,
        [("ok", "n", 3)] * 4 + [("corrupt", None, None), ("incompatible", None, None)],
    )


def test_uses_native_spark_functions_when_modules_are_loaded(spark, monkeypatch):
    def fake_codec(data, *args, **kwargs):
        return F.lit(str([*args, kwargs.get("options", {}).get("mode")]))

    for module, functions in {
        "avro": ["to_avro"],
        "protobuf": ["to_protobuf", "from_protobuf"],
    }.items():
        monkeypatch.setattr(
            f"brookmill.formats.{module}.has_jvm_class", lambda name: True
        )
        for function in functions:
            monkeypatch.setattr(
                f"pyspark.sql.{module}.functions.{function}", fake_codec
            )
    person_type = MessageType.load(spark, PERSON_DESCRIPTOR, "Person")
    schema = make_avro_schema(wire.PERSON_AVRO)
    calls_df = spark.range(1).select(
        encode_avro(schema),
        encode_protobuf(person_type),
        decode_protobuf(F.col("id"), person_type),
    )
    assert_rows(
        calls_df,
        [(str([schema.text, None]), "['Person', None]", "['Person', 'PERMISSIVE']")],
    )


def make_logical_type(base_type, name, **attributes):
    return {"type": base_type, "logicalType": name, **attributes}


def make_record_schema(name="Visit", **field_types):
    return {
        "type": "record",
        "name": name,
        "fields": [{"name": n, "type": t} for n, t in field_types.items()],
    }


def test_avro_dates_and_timestamps_map_to_spark_types(spark):
    millis = ["null", make_logical_type("long", "timestamp-millis")]
    micros = make_logical_type("long", "timestamp-micros")
    schema = AvroSchema.parse(
        json.dumps(
            make_record_schema(
                day=make_logical_type("int", "date"), began=millis, ended=micros
            )
        )
    )
    raw_fields = [("day", "int"), ("began", ["null", "long"]), ("ended", "long")]
    raw_rows = [(19782, 1709208000123, -1), (-1, None, 0), (0, 2**62, 0)]
    payloads = [
        wire.encode_avro_record(raw_fields, dict(zip(("day", "began", "ended"), row)))
        for row in raw_rows
    ]
    df = create_df(
        spark, [(payload,) for payload in [*payloads, b""]], "msg_value binary"
    )
    decoded_df = unpack_payload(df, decode_avro(F.col("msg_value"), schema))
    epoch = datetime(1970, 1, 1)
    expected = [
        (
            date(2024, 2, 29),
            datetime(2024, 2, 29, 12, 0, 0, 123000),
            datetime(1969, 12, 31, 23, 59, 59, 999999),
            False,
        ),
        (date(1969, 12, 31), None, epoch, False),
        (epoch.date(), None, epoch, False),
        (None, None, None, True),
    ]
    assert_rows(decoded_df, expected)
    assert_rows(
        decoded_df.filter("day != DATE '1970-01-01'").select(encode_avro(schema)),
        [(payloads[0],), (payloads[1],)],
    )


def test_avro_reader_rejects_mismatched_time_units_and_decimal_fields():
    def make_schema(avro_type, **options):
        return AvroSchema.parse(
            json.dumps(make_record_schema(value=avro_type)), **options
        )

    millis = make_schema(make_logical_type("long", "timestamp-millis"))
    decimal = make_logical_type("bytes", "decimal", precision=9, scale=2)
    assert (
        millis.can_read(millis)
        and millis.can_read(make_schema("long"))
        and make_schema("long").can_read(millis)
    )
    assert not millis.can_read(
        make_schema(make_logical_type("long", "timestamp-micros"))
    )
    assert make_schema("bytes").can_read(make_schema(decimal, as_writer=True))
    assert (
        make_schema(make_logical_type("string", "uuid")).spark_schema.simpleString()
        == "struct<value:string>"
    )
    with pytest.raises(ValueError, match="value is a decimal"):
        make_schema(decimal)


def test_nested_avro_uses_spark_avro_with_wire_compatible_wrapper_schema(
    spark, tmp_path, monkeypatch
):
    def fake_from_avro(data, schema, options):
        return F.struct(F.lit([schema, options["mode"]]).alias("record"))

    schema_path = tmp_path / "visit.avsc"
    schema_path.write_text(
        json.dumps(
            make_record_schema(
                tags={"type": "array", "items": "int"},
                at=make_record_schema("Place", city="string"),
            )
        )
    )
    with pytest.raises(ValueError, match="primitive"):
        AvroSchema.load(spark, str(schema_path))
    monkeypatch.setattr("brookmill.formats.avro.has_jvm_class", lambda name: True)
    monkeypatch.setattr("pyspark.sql.avro.functions.from_avro", fake_from_avro)
    schema = AvroSchema.load(spark, str(schema_path))
    assert (
        schema.spark_schema.simpleString()
        == "struct<tags:array<int>,at:struct<city:string>>"
    )
    wrapper_schema, mode = (
        spark.range(1).select(decode_avro(F.col("id"), schema)).first()[0]
    )
    avro = spark._jvm.org.apache.avro
    decoder = avro.io.DecoderFactory.get().binaryDecoder(b"\x02\x0e\x00\x06Ulm", None)
    record = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(wrapper_schema)
    ).read(None, decoder)
    assert (json.loads(record.toString()), mode) == (
        {"record": {"tags": [7], "at": {"city": "Ulm"}}},
        "PERMISSIVE",
    )


def test_nested_protobuf_requires_spark_protobuf(spark, monkeypatch):
    text_proto = """file { name: "visit.proto" syntax: "proto3" message_type {
        name: "Visit" field { name: "tags" number: 1 type: TYPE_INT32 label: LABEL_REPEATED } } }"""
    visit_type = MessageType(
        text_format.Parse(
            text_proto, descriptor_pb2.FileDescriptorSet()
        ).SerializeToString(),
        "Visit",
    )
    with pytest.raises(ValueError, match="load spark-protobuf"):
        encode_protobuf(visit_type)
    monkeypatch.setattr("brookmill.formats.protobuf.has_jvm_class", lambda name: True)
    decoded_col = F.expr("struct(array(1) AS tags)")
    monkeypatch.setattr(
        "pyspark.sql.protobuf.functions.from_protobuf", lambda *_, **__: decoded_col
    )
    monkeypatch.setattr(
        "pyspark.sql.protobuf.functions.to_protobuf",
        lambda record, *_, **__: F.to_json(record),
    )
    assert_rows(
        create_df(spark, [([7, 8],)], "tags array<bigint>").select(
            encode_protobuf(visit_type)
        ),
        [('{"tags":[7,8]}',)],
    )
