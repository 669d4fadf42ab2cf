"""DuckDB reference queries for the catalogue reports, over the same table."""

from tallyworks.functions.duckdb_sql import json_lines, number_field, text_field

WITH_ITEMS = f"""
WITH item AS (
    SELECT {text_field("doc", "title")} AS title, {text_field("doc", "artist")} AS artist,
        {text_field("doc", "category")} AS category, {number_field("doc", "price", "DOUBLE")} AS price
    FROM {json_lines("music_lines")}
)
"""

POP_ITEMS = f"{WITH_ITEMS} SELECT * FROM item WHERE category = 'Pop'"

MIN_PRICE_BY_CATEGORY = (
    f"{WITH_ITEMS} SELECT category, min(price) AS min_price FROM item GROUP BY category"
)

SCALED_PRICES = f"""{WITH_ITEMS}
SELECT *, price * try_cast(factor AS DOUBLE) AS scaled_price
FROM (SELECT title, price, unnest(['0.9', 'A']) AS factor FROM item)
"""

CHEAPEST_ITEMS = f"""{WITH_ITEMS}
SELECT DISTINCT category, title, artist, price FROM item QUALIFY price = min(price) OVER (PARTITION BY category)
"""
