"""DuckDB SQL equivalents of the jobs in ``plans.text``."""

WORD_COUNTS = r"""
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[^ \r\n]+')) AS word FROM documents) GROUP BY ALL
"""

TOP_WORDS = f"""
    SELECT reading, row_number() OVER (PARTITION BY reading ORDER BY n DESC, word)::INT AS rank,
           word, n
    FROM (
        SELECT 'line' AS reading, word, n FROM ({WORD_COUNTS})
        UNION ALL
        SELECT 'file', word, count(*)
        FROM (SELECT unnest(regexp_extract_all(text, '[^ ]+')) AS word FROM documents) GROUP BY ALL
    )
    QUALIFY rank <= 2
"""
