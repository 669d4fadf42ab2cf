"""DuckDB SQL equivalents of the text reports, run against the same table."""

from tallyworks.functions.duckdb_sql import WHITESPACE_PATTERN

_LINES = "FROM text_lines WHERE line IS NOT NULL"

MATCHING_LINES = (
    f"SELECT * {_LINES} AND contains(line, 'twinkle') AND NOT contains(line, 'diamond')"
)

FIRST_LINES = (
    f"SELECT * {_LINES} QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)"
)

WITHOUT_FIRST_LINES = (
    f"SELECT * {_LINES} QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)"
)

CONCATENATED = (
    f"SELECT row_number() OVER (ORDER BY file_name, line_no) AS place, * {_LINES}"
)

WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT file_name) AS files
FROM (SELECT file_name, unnest(regexp_split_to_array(line, '{WHITESPACE_PATTERN}+')) AS word {_LINES})
WHERE word <> '' GROUP BY word
"""

EVEN_SQUARES = """
SELECT range_name, n, n // 2 AS evens,
    (2::HUGEINT * evens * (evens + 1) * (2 * evens + 1) // 3)::DECIMAL(38, 0) AS sum_squares
FROM (VALUES ('ten', 10), ('hundred', 100), ('all_rows', (SELECT count(*) FROM text_lines))) r(range_name, n)
"""
