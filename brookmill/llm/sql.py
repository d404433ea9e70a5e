"""DuckDB equivalents for the parts of the corpus queries that can be expressed in SQL."""

DOCUMENT_SIZES = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT *, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents)"""

# Detect licences declared in a single-line notice.
ONE_LINE_LICENCES = """
WITH stated AS (
    SELECT doc_id, licence FROM documents JOIN (VALUES
        ('GPL-3.0-only', 'gnu general public license, version 3'), ('CC-BY-NC-4.0', 'cc by-nc 4.0'),
        ('MIT', 'mit license'), ('Apache-2.0', 'apache license, version 2.0'),
        ('All-Rights-Reserved', 'all rights reserved')
    ) AS notices(licence, wording) ON contains(lower(text), wording)
)
SELECT doc_id, licence FROM stated
QUALIFY licence != 'All-Rights-Reserved' OR count(*) OVER (PARTITION BY doc_id) = 1"""
