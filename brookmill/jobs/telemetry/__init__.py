"""Jobs for vehicle telemetry uploads, which contain an array of samples per signal."""
