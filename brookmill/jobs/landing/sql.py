"""DuckDB reference SQL for the text queries."""

TOP_WORDS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS word_rank, word, count(*) AS word_count
FROM (SELECT unnest(string_split(replace(text, chr(10), ' '), ' ')) AS word FROM documents)
GROUP BY word QUALIFY word_rank <= 20"""
