"""Ingestion of text files from landing directories."""
