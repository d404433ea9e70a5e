"""Jobs that apply batches of record changes to a keyed table."""
