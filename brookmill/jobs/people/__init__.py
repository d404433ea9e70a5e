"""Jobs for person updates serialized as JSON, Avro and Protobuf."""
