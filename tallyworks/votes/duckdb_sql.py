"""DuckDB SQL equivalents of the vote reports, using the same input tables."""

from tallyworks.functions.duckdb_sql import (
    first_json_value,
    is_blank,
    json_object,
    number_field,
    text_field,
)

_FIELDS = f"""
    {text_field("doc", "cpf")} AS cpf, {text_field("doc", "genero")} AS genero,
    {number_field("doc", "idade", "INTEGER")} AS idade, {text_field("doc", "sigla")} AS sigla,
    {text_field("doc", "idade")} IS NOT NULL AND idade IS NULL AS mistyped
"""

PARTY_NAMES = """
SELECT sigla, max(partido) AS partido, count(DISTINCT partido) AS names
FROM parties WHERE partido IS NOT NULL GROUP BY sigla
"""

WITH_CHECKED_VOTES = f"""
WITH party AS ({PARTY_NAMES}),
message AS (
    SELECT *, {_FIELDS}
    FROM (SELECT *, {json_object("msg_value")} AS doc FROM (SELECT DISTINCT * FROM vote_messages))
),
checked_message AS (
    SELECT message.*, partido,
        CASE WHEN {is_blank("msg_value")} THEN 'empty' WHEN doc IS NULL THEN 'malformed'
            WHEN mistyped THEN 'mistyped' WHEN message.sigla IS NULL THEN 'no_code'
            WHEN partido IS NULL THEN 'unknown_code' ELSE 'ok' END AS verdict
    FROM message LEFT JOIN party ON message.sigla = party.sigla
),
message_vote AS (SELECT * REPLACE (coalesce(idade, 0) AS idade) FROM checked_message WHERE verdict = 'ok'),
last_message_vote AS (
    SELECT * FROM message_vote WHERE cpf IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cpf ORDER BY sent_at DESC, topic DESC, part_no DESC, msg_offset DESC
    ) = 1
),
file AS (
    SELECT *, CASE json_type(value) WHEN 'OBJECT' THEN [value]
        WHEN 'ARRAY' THEN json_extract(value, '$[*]') END AS docs
    FROM (SELECT *, {first_json_value("body")} AS value FROM vote_files)
),
element AS (
    SELECT * FROM (
        SELECT *, {_FIELDS}
        FROM (SELECT file_name, arrived_at, unnest(docs) AS doc, generate_subscripts(docs, 1) AS nth FROM file)
    ) LEFT JOIN party USING (sigla)
),
checked_file AS (
    SELECT file_name, len(docs) AS elements,
        CASE WHEN {is_blank("body")} THEN 'empty' WHEN docs IS NULL OR any_stray THEN 'malformed'
            WHEN any_mistyped THEN 'mistyped' WHEN any_unknown THEN 'unknown_code' ELSE 'ok' END AS verdict
    FROM file LEFT JOIN (
        SELECT file_name, bool_or(json_type(doc) IS DISTINCT FROM 'OBJECT') AS any_stray,
            bool_or(mistyped) AS any_mistyped, bool_or(partido IS NULL) AS any_unknown
        FROM element GROUP BY file_name
    ) USING (file_name)
),
file_vote AS (
    SELECT * REPLACE (coalesce(idade, 0) AS idade)
    FROM element JOIN checked_file USING (file_name) WHERE verdict = 'ok'
),
last_file_vote AS (
    SELECT * FROM file_vote WHERE cpf IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY arrived_at DESC, file_name DESC, nth DESC) = 1
),
choice AS (
    SELECT cpf, coalesce(m.partido, f.partido) AS partido
    FROM last_message_vote m FULL JOIN last_file_vote f USING (cpf)
)
"""

FILE_VALIDATION = f"""{WITH_CHECKED_VOTES}
SELECT file_name, verdict, CASE WHEN verdict <> 'malformed' THEN coalesce(elements, 0) END AS votes
FROM checked_file
"""

MESSAGE_VALIDATION = f"""{WITH_CHECKED_VOTES}
SELECT topic, part_no, msg_offset, verdict, cpf, genero, idade, sigla
FROM checked_message WHERE NOT mistyped
UNION ALL BY NAME
SELECT topic, part_no, msg_offset, verdict FROM checked_message WHERE mistyped
"""

UNKNOWN_CODES = f"""{WITH_CHECKED_VOTES}
SELECT sigla, count(*) AS messages, min(sent_at) AS first_sent_at
FROM checked_message WHERE doc IS NOT NULL AND partido IS NULL GROUP BY sigla
"""

PARTITION_HEALTH = """
SELECT topic, part_no, count(*) AS messages, sum(copies - 1)::BIGINT AS redelivered,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (msg_offset - previous > 1) AS gaps,
    count(*) FILTER (sent_at < newest - INTERVAL 60 SECOND) AS late
FROM (
    SELECT *, max(msg_offset) OVER earlier AS previous, max(sent_at) OVER earlier AS newest
    FROM (SELECT topic, part_no, msg_offset, sent_at, count(*) AS copies FROM vote_messages GROUP BY ALL)
    WINDOW earlier AS (
        PARTITION BY topic, part_no ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY topic, part_no
"""

REPEAT_VOTERS = f"""{WITH_CHECKED_VOTES}
SELECT cpf, count(*) AS messages, count(DISTINCT sigla) AS codes,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM message WHERE cpf IS NOT NULL GROUP BY cpf HAVING count(*) > 1
"""

STATION_REJECTIONS = f"""{WITH_CHECKED_VOTES}
SELECT msg_key, count(*) AS messages, count(*) FILTER (verdict = 'empty') AS empty,
    count(*) FILTER (verdict = 'malformed') AS malformed, count(*) FILTER (verdict = 'mistyped') AS mistyped,
    count(*) FILTER (verdict = 'no_code') AS no_code,
    count(*) FILTER (verdict = 'unknown_code') AS unknown_code,
    count(*) FILTER (verdict <> 'ok') / count(*) AS rejected_share
FROM checked_message GROUP BY msg_key
"""

SOURCE_RECONCILIATION = f"""{WITH_CHECKED_VOTES}
SELECT f.cpf IS NOT NULL AS in_files, m.cpf IS NOT NULL AS in_messages, v.cpf IS NOT NULL AS in_voters,
    count(*) AS cpfs
FROM (SELECT DISTINCT cpf FROM element WHERE cpf IS NOT NULL) f
FULL JOIN (SELECT DISTINCT cpf FROM message WHERE cpf IS NOT NULL) m ON m.cpf = f.cpf
FULL JOIN voters v ON v.cpf = coalesce(f.cpf, m.cpf)
GROUP BY ALL
"""

POLL_RESULT = f"""{WITH_CHECKED_VOTES}
SELECT partido, count(cpf) AS votes, count(cpf) / nullif(sum(count(cpf)) OVER (), 0) AS share
FROM (SELECT DISTINCT partido FROM party) LEFT JOIN choice USING (partido) GROUP BY partido
"""

PARTY_SWITCHES = f"""{WITH_CHECKED_VOTES}
SELECT v.partido AS earlier_partido, choice.partido, count(*) AS voters
FROM choice JOIN voters v USING (cpf) GROUP BY ALL
"""

STATION_WINNERS = f"""{WITH_CHECKED_VOTES}
SELECT *, (sum(votes) OVER (PARTITION BY msg_key))::BIGINT AS station_votes
FROM (SELECT msg_key, partido, count(*) AS votes FROM message_vote GROUP BY ALL)
QUALIFY rank() OVER (PARTITION BY msg_key ORDER BY votes DESC) = 1
"""

PARTY_PROFILE = """
SELECT partido, genero, count(*) AS people, count(*) FILTER (coalesce(idade, 0) = 0) AS unknown_age,
    count(*) FILTER (idade > 25 AND idade < 50) AS over_25_under_50,
    min(idade) FILTER (idade <> 0) AS youngest, max(idade) FILTER (idade <> 0) AS oldest
FROM voters GROUP BY partido, genero
"""

VOTER_HISTORY = f"""{WITH_CHECKED_VOTES},
changed AS (
    SELECT * FROM (SELECT * FROM voters UNION ALL BY NAME SELECT * FROM message_vote) WHERE cpf IS NOT NULL
    WINDOW in_order AS (PARTITION BY cpf ORDER BY sent_at NULLS FIRST, topic, part_no, msg_offset)
    QUALIFY lag((genero, idade, partido, true)) OVER in_order IS DISTINCT FROM (genero, idade, partido, true)
)
SELECT cpf, row_number() OVER in_order AS version, genero, idade, partido,
    sent_at AS valid_from, lead(sent_at) OVER in_order AS valid_to
FROM changed WINDOW in_order AS (PARTITION BY cpf ORDER BY sent_at NULLS FIRST, topic, part_no, msg_offset)
"""
