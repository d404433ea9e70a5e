"""Jobs for user records written with multiple schema versions."""
