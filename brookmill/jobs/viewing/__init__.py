"""Jobs for video viewing events."""
