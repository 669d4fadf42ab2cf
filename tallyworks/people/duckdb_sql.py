"""DuckDB SQL equivalents of the people reports, over the same input table."""

from tallyworks.functions.duckdb_sql import json_lines, number_field, text_field

WITH_PEOPLE = f"""
WITH person AS (
    SELECT doc, {text_field("doc", "name")} AS name, {text_field("doc", "gender")} AS gender,
        {number_field("doc", "age", "INTEGER")} AS age,
        {text_field("doc", "address.state")} AS state, {text_field("doc", "address.city")} AS city
    FROM {json_lines("people_lines")}
)
"""

IN_AGE_RANGE = (
    f"{WITH_PEOPLE} SELECT name, gender, age FROM person WHERE age > 25 AND age < 50"
)

GENDER_COUNTS = (
    f"{WITH_PEOPLE} SELECT gender, count(*) AS people FROM person GROUP BY gender"
)

OLDEST_WOMEN = f"{WITH_PEOPLE} SELECT name, age FROM person WHERE gender = 'F' QUALIFY age = max(age) OVER ()"

STATE_PROFILE = f"""{WITH_PEOPLE}
SELECT state, count(*) AS people, count(*) FILTER (gender = 'F') AS women, count(DISTINCT city) AS cities,
    max(age) FILTER (gender = 'F') AS oldest_woman_age
FROM person GROUP BY state
"""

SCHEMA_CHECK = f"""{WITH_PEOPLE},
inspected AS (
    SELECT '' AS parent, ['name', 'gender', 'age', 'address'] AS declared, doc FROM person WHERE doc IS NOT NULL
    UNION ALL
    SELECT 'address', ['city', 'state', 'street', 'zip'], doc -> 'address' FROM person
    WHERE json_type(doc, '$.address') = 'OBJECT'
),
found AS (
    SELECT parent, field_name,
        CASE WHEN json_type(doc, field_name) IS NULL THEN 'missing' WHEN json_type(doc, field_name) = 'NULL' THEN 'null'
            WHEN field_name = 'age' THEN if({number_field("doc", "age", "INTEGER")} IS NULL, 'mistyped', 'ok')
            WHEN field_name = 'address' THEN if(json_type(doc, field_name) = 'OBJECT', 'ok', 'mistyped')
            WHEN json_type(doc, field_name) = 'VARCHAR' THEN 'ok' ELSE 'converted' END AS finding
    FROM (SELECT *, unnest(declared) AS field_name FROM inspected)
    UNION ALL
    SELECT parent, field_name, 'undeclared'
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM inspected)
    WHERE NOT list_contains(declared, field_name)
    UNION ALL
    SELECT '', NULL, 'malformed' FROM person WHERE doc IS NULL
)
SELECT *, count(*) AS records FROM found GROUP BY ALL
"""
