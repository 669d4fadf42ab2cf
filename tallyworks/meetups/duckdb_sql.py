"""Brute-force DuckDB reference queries for the meetup reports, over the same tables."""

_WITH_LISTS = """
WITH RECURSIVE
list1 AS (SELECT trio_id, meetup FROM meetup_trios JOIN meetup_visits ON member_id = u1),
list2 AS (SELECT trio_id, meetup FROM meetup_trios JOIN meetup_visits ON member_id = u2),
list3 AS (SELECT trio_id, meetup FROM meetup_trios JOIN meetup_visits ON member_id = u3),
attends AS (
    SELECT *, count(*) OVER (PARTITION BY meetup) AS audience, count(*) OVER (PARTITION BY member_id) AS meetups
    FROM (SELECT DISTINCT member_id, meetup FROM meetup_visits)
    WHERE member_id IS NOT NULL AND meetup IS NOT NULL
)
"""


def _anti_join_sql(left: str, right: str) -> str:
    condition = "theirs.trio_id = ours.trio_id AND theirs.meetup IS NOT DISTINCT FROM ours.meetup"
    return f"SELECT * FROM {left} ours WHERE NOT EXISTS (SELECT 1 FROM {right} theirs WHERE {condition})"


def _recommendation_sql(target: int, peer_a: int, peer_b: int) -> str:
    return f"""
    SELECT trio_id, 'u{target}' AS seat, u{target} AS member_id, meetup
    FROM ((FROM list{peer_a} INTERSECT FROM list{peer_b}) EXCEPT FROM list{target})
    JOIN meetup_trios USING (trio_id) WHERE meetup IS NOT NULL
    """


COMMON = f"{_WITH_LISTS} SELECT * FROM list1 INTERSECT SELECT * FROM list2"

COMBINED = f"{_WITH_LISTS} SELECT * FROM list1 UNION ALL SELECT * FROM list2"

EITHER = f"{_WITH_LISTS} SELECT * FROM list1 UNION SELECT * FROM list2"

SUBTRACT = f"{_WITH_LISTS} {_anti_join_sql('list1', 'list2')}"

EXCLUSIVE = f"""{_WITH_LISTS}
SELECT trio_id, meetup, 'u1' AS seat, count(*) AS visits FROM ({_anti_join_sql("list1", "list2")}) GROUP BY ALL
UNION ALL
SELECT trio_id, meetup, 'u2', count(*) FROM ({_anti_join_sql("list2", "list1")}) GROUP BY ALL
"""

TRIO_RECOMMENDATIONS = f"""{_WITH_LISTS}
{_recommendation_sql(1, 2, 3)} UNION ALL {_recommendation_sql(2, 1, 3)} UNION ALL {_recommendation_sql(3, 1, 2)}
"""

WATCHLIST_REACH = f"""{_WITH_LISTS},
watchlist(list_name, watched) AS (
    VALUES ('a', ['m1', 'm2', 'm3']), ('b', ['m2', 'm3', 'm4', 'm5']), ('c', ['m1', 'm3', 'm5'])
),
member AS (SELECT list(meetup) AS attended FROM attends GROUP BY member_id)
SELECT list_name, (SELECT count(*) FROM member WHERE list_has_any(attended, watched)) AS members_any,
    (SELECT count(*) FROM member WHERE list_has_all(attended, watched)) AS members_all
FROM watchlist
"""

RELATED_MEETUPS = f"""{_WITH_LISTS}
SELECT meetup, (row_number() OVER (PARTITION BY meetup ORDER BY overlap DESC, related))::INTEGER AS place,
    related, common_members, overlap
FROM (
    SELECT a.meetup, b.meetup AS related, count(*) AS common_members,
        count(*) / (a.audience + b.audience - count(*)) AS overlap
    FROM attends a JOIN attends b ON a.member_id = b.member_id AND a.meetup <> b.meetup
    GROUP BY a.meetup, b.meetup, a.audience, b.audience HAVING count(*) >= 2
) QUALIFY place <= 5
"""

SIMILAR_MEMBERS = f"""{_WITH_LISTS}
SELECT a.member_id AS member_a, b.member_id AS member_b, count(*) / (a.meetups + b.meetups - count(*)) AS overlap
FROM attends a JOIN attends b ON a.meetup = b.meetup AND a.member_id < b.member_id
WHERE a.meetups >= 6 AND b.meetups >= 6
GROUP BY a.member_id, b.member_id, a.meetups, b.meetups HAVING overlap >= 0.75
"""
