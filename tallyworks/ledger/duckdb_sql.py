"""DuckDB SQL equivalents of the ledger reports, over the same tables."""

_RANGES_CTE = """
WITH saved AS (
    SELECT DISTINCT nom_grpo, nom_tpic, entry.tpic_part, entry.tpic_foff, entry.tpic_uoff
    FROM (SELECT *, unnest(tpic_offs) AS entry FROM offset_ledger) WHERE entry IS NOT NULL
),
usable AS (SELECT * FROM saved WHERE tpic_part IS NOT NULL AND tpic_foff IS NOT NULL),
resume AS (
    SELECT nom_grpo, nom_tpic, tpic_part, min(tpic_foff) AS resume_offset, max(tpic_uoff) AS until_offset
    FROM usable GROUP BY ALL
),
message AS (SELECT DISTINCT topic, part_no, msg_offset FROM vote_messages),
span AS (
    SELECT topic, part_no, min(msg_offset) AS log_start, max(msg_offset) + 1 AS log_end
    FROM message GROUP BY ALL
)
"""

RESUME_OFFSETS = f"{_RANGES_CTE} SELECT * EXCLUDE (until_offset) FROM resume"

GROUP_RANGES = (
    f"{_RANGES_CTE} SELECT * EXCLUDE (nom_grpo) FROM saved WHERE nom_grpo = 'loader_v1'"
)

OFFSET_LINES = f"""{_RANGES_CTE}
SELECT nom_grpo, nom_tpic,
    coalesce(string_agg(tpic_part || ':' || tpic_foff, ',' ORDER BY tpic_part, tpic_foff), '') AS offsets
FROM offset_ledger LEFT JOIN usable USING (nom_grpo, nom_tpic) GROUP BY nom_grpo, nom_tpic
"""

AFTER_NEXT_BATCH = f"""{_RANGES_CTE},
begun AS (
    SELECT topic, part_no, log_end, coalesce(max(tpic_uoff), log_start) AS start
    FROM span LEFT JOIN saved ON nom_grpo = 'loader_v1' AND nom_tpic = topic AND tpic_part = part_no
    GROUP BY topic, part_no, log_start, log_end
)
SELECT 'loader_v1' AS nom_grpo, topic AS nom_tpic,
    list(
        struct_pack(
            tpic_part := part_no, tpic_foff := start, tpic_uoff := greatest(start, least(start + 50, log_end))
        ) ORDER BY part_no
    ) AS tpic_offs
FROM begun GROUP BY topic
UNION ALL
SELECT * FROM offset_ledger WHERE nom_grpo <> 'loader_v1' OR nom_tpic NOT IN (SELECT topic FROM span)
"""

BACKLOG_BATCHES = f"""{_RANGES_CTE}
SELECT topic, part_no, batch_no, log_start + 50 * batch_no AS from_offset,
    least(log_start + 50 * batch_no + 50, log_end) AS until_offset, count(*) AS messages
FROM (SELECT *, (msg_offset - log_start) // 50 AS batch_no FROM message JOIN span USING (topic, part_no))
GROUP BY ALL
"""

CONSUMER_LAG = f"""{_RANGES_CTE}
SELECT nom_grpo, nom_tpic, tpic_part, resume_offset, count(msg_offset) AS pending,
    count(*) FILTER (msg_offset < until_offset) AS replayed
FROM resume LEFT JOIN message ON topic = nom_tpic AND part_no = tpic_part AND msg_offset >= resume_offset
GROUP BY nom_grpo, nom_tpic, tpic_part, resume_offset
"""

OFFSET_AUDIT = f"""{_RANGES_CTE}
SELECT * FROM (
    SELECT nom_grpo, nom_tpic, tpic_part,
        CASE WHEN log_start IS NULL THEN 'unknown_partition' WHEN resume_offset IS NULL THEN 'no_offset'
            WHEN resume_offset < log_start THEN 'before_start'
            WHEN resume_offset > log_end THEN 'past_end' END AS finding,
        resume_offset, log_start, log_end
    FROM resume FULL JOIN (
        SELECT nom_grpo, nom_tpic, part_no AS tpic_part, log_start, log_end
        FROM offset_ledger JOIN span ON topic = nom_tpic
    ) USING (nom_grpo, nom_tpic, tpic_part)
) WHERE finding IS NOT NULL
"""

AFTER_RESET = f"""{_RANGES_CTE},
moved AS (
    SELECT topic, part_no, coalesce(any_value(resume_offset), min(msg_offset)) AS old_offset,
        coalesce(min(msg_offset) FILTER (sent_at >= '2024-05-19 10:00:00'), max(msg_offset) + 1) AS new_offset
    FROM vote_messages LEFT JOIN resume ON nom_grpo = 'loader_v1' AND nom_tpic = topic AND tpic_part = part_no
    GROUP BY topic, part_no
)
SELECT moved.*, count(*) FILTER (msg_offset >= new_offset AND msg_offset < old_offset) AS redone,
    count(*) FILTER (msg_offset >= old_offset AND msg_offset < new_offset) AS skipped
FROM moved JOIN message USING (topic, part_no) GROUP BY ALL
"""
