"""DuckDB SQL equivalents of the page view reports, over the same input table."""

from tallyworks.functions.duckdb_sql import WHITESPACE_PATTERN
from tallyworks.functions.numbers import NUMBER_PATTERN


def _parse_integer_sql(token: str, sql_type: str) -> str:
    rounded = f"round(try_cast({token} AS DECIMAL(38, 19)))"
    return f"CASE WHEN regexp_full_match({token}, '{NUMBER_PATTERN}') THEN try_cast({rounded} AS {sql_type}) END"


LINE_TOKENS = f"""
SELECT dump_hour, regexp_split_to_array(line, '{WHITESPACE_PATTERN}+') AS tokens, len(tokens)::INTEGER AS n_tokens
FROM pageview_lines
"""

ENTRIES = f"""
SELECT dump_hour, tokens[1] AS domain, tokens[2] AS page_name,
    {_parse_integer_sql("tokens[3]", "INTEGER")} AS view_count, {_parse_integer_sql("tokens[4]", "BIGINT")} AS size
FROM ({LINE_TOKENS})
"""

POPULAR_LINES = f"SELECT * FROM ({ENTRIES}) WHERE view_count > 500"

TOP_ARTICLES = f"""
SELECT (row_number() OVER (ORDER BY view_count DESC NULLS LAST, page_name, size NULLS LAST))::INTEGER AS place,
    domain, page_name, view_count, size
FROM ({ENTRIES}) WHERE domain = 'en' AND NOT contains(page_name, ':') QUALIFY place <= 5
"""

TOP_PAGES_PER_DOMAIN = f"""
SELECT domain, (row_number() OVER (PARTITION BY domain ORDER BY views DESC, page_name))::INTEGER AS place,
    page_name, views
FROM (
    SELECT domain, page_name, sum(view_count)::BIGINT AS views FROM ({ENTRIES})
    WHERE domain <> '' AND view_count IS NOT NULL AND NOT contains(page_name, ':') GROUP BY ALL
) QUALIFY place <= 5
"""

DOMAIN_TOTALS = f"""
SELECT domain, count(*) AS line_count, count(DISTINCT page_name) AS pages,
    coalesce(sum(view_count), 0)::BIGINT AS views, count(*) - count(view_count) AS unread
FROM ({ENTRIES}) GROUP BY domain
"""

MOBILE_OVERLAP = rf"""
SELECT language, count(*) FILTER (sites = 2) AS both_sites,
    count(*) FILTER (sites = 1 AND site = language) AS desktop_only,
    count(*) FILTER (sites = 1 AND site <> language) AS mobile_only
FROM (
    SELECT split_part(domain, '.', 1) AS language, page_name, count(DISTINCT domain) AS sites,
        min(domain) AS site
    FROM ({ENTRIES}) WHERE regexp_full_match(domain, '[^.]+(\.m)?') AND page_name <> '' GROUP BY ALL
) GROUP BY language
"""
