import random
from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql.functions import spark_partition_id

from tallyworks.meetups import audiences, queries, recommender, trios
from tallyworks.operators import skew
from tallyworks.sources.tables import create_dataframe
from tests.support import assert_rows_equal


def make_visits_df(spark, meetups_by_member):
    rows = [
        (member, meetup)
        for member, meetups in meetups_by_member.items()
        for meetup in meetups
    ]
    return create_dataframe(spark, rows, "member_id long, meetup string")


def make_trios_df(spark, member_trios):
    return create_dataframe(
        spark,
        [(n, *trio) for n, trio in enumerate(member_trios)],
        "trio_id long, u1 long, u2 long, u3 long",
    )


def test_set_operations_on_single_trio(spark):
    meetups_by_member = {
        1: ["m1", "m2", "m3"],
        2: ["m2", "m3", "m4", "m5"],
        3: ["m1", "m3", "m5"],
    }
    input_dfs = make_trios_df(spark, [(1, 2, 3)]), make_visits_df(
        spark, meetups_by_member
    )
    assert_rows_equal(trios.common(*input_dfs), [(0, "m2"), (0, "m3")])
    assert_rows_equal(
        trios.exclusive(*input_dfs),
        [(0, "m1", "u1", 1), (0, "m4", "u2", 1), (0, "m5", "u2", 1)],
    )
    assert_rows_equal(
        trios.recommend(*input_dfs),
        [(0, "u1", 1, "m5"), (0, "u2", 2, "m1"), (0, "u3", 3, "m2")],
    )


def test_set_operations_handle_skew_nulls_and_duplicate_members(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 15)
    rng = random.Random(2)
    names = [None, "M1", " m1", *(f"m{n}" for n in range(40))]
    meetups_by_member = {
        member: rng.choices(names[:9], k=rng.randrange(7)) for member in range(2, 12)
    }
    meetups_by_member |= {
        0: rng.choices(names, k=150),
        1: ["m1", None, None],
        12: [],
        None: ["m1"],
    }
    member_trios = [
        tuple(rng.choice([0, 1, 1, 1, *range(13)]) for _ in range(3)) for _ in range(70)
    ]
    input_dfs = make_trios_df(spark, member_trios), make_visits_df(
        spark, meetups_by_member
    )

    expected = defaultdict(list)
    for trio_id, members in enumerate(member_trios):
        first, second, third = (meetups_by_member[member] for member in members)
        expected[trios.common] += [(trio_id, m) for m in set(first) & set(second)]
        expected[trios.either] += [(trio_id, m) for m in set(first) | set(second)]
        expected[trios.combined] += [(trio_id, m) for m in first + second]
        expected[trios.subtract] += [(trio_id, m) for m in first if m not in second]
        for member_col, visited, other in [
            ("u1", first, second),
            ("u2", second, first),
        ]:
            expected[trios.exclusive] += [
                (trio_id, m, member_col, visited.count(m))
                for m in set(visited) - set(other)
            ]
        for index, (visited, a, b) in enumerate(
            [(first, second, third), (second, first, third), (third, first, second)]
        ):
            recommended = set(a) & set(b) - set(visited) - {None}
            expected[trios.recommend] += [
                (trio_id, f"u{index + 1}", members[index], m) for m in recommended
            ]
    for operation, rows in expected.items():
        assert_rows_equal(operation(*input_dfs), rows)


def test_watchlist_reach_includes_empty_and_unvisited_watchlists(spark):
    visits_df = make_visits_df(
        spark, {1: ["a", "a", "b"], 2: ["a", "a", None], None: ["a", "b"]}
    )
    watchlists = {
        "both": ["a", "b", "a"],
        "one": ["a"],
        "unvisited": ["z"],
        "empty": [],
    }
    expected = [("both", 2, 1), ("one", 2, 2), ("unvisited", 0, 0), ("empty", 0, 0)]
    assert_rows_equal(
        audiences.compute_watchlist_reach(visits_df, watchlists), expected
    )


def test_null_meetups_and_members_do_not_connect_communities(spark):
    meetups_by_member = {
        5: ["a", "b"],
        3: ["b", "c"],
        9: ["c", None],
        7: [None],
        8: [None],
        1: ["A"],
        None: ["a", "A"],
    }
    expected = [(5, 3, 3), (3, 3, 3), (9, 3, 3), (7, 7, 1), (8, 8, 1), (1, 1, 1)]
    assert_rows_equal(
        audiences.find_communities(make_visits_df(spark, meetups_by_member)), expected
    )


def test_communities_match_breadth_first_search(spark, data_dir, duck):
    adjacency = defaultdict(set)
    for member, meetup, _ in duck.sql(
        "FROM meetup_visits WHERE member_id IS NOT NULL"
    ).fetchall():
        adjacency[member].update([] if meetup is None else [meetup])
        adjacency[meetup].add(member)
    expected, seen = [], set()
    for start in sorted(node for node in adjacency if isinstance(node, int)):
        members, frontier = [], {start} - seen
        while frontier:
            seen |= frontier
            members += [node for node in frontier if isinstance(node, int)]
            frontier = set().union(*(adjacency[node] for node in frontier)) - seen
        expected += [(member, start, len(members)) for member in members]
    assert_rows_equal(queries.communities(spark, data_dir), expected)


def test_recommends_up_to_five_unvisited_meetups_ranked_by_score(spark):
    names = [f"m{n}" for n in range(9)]
    meetups_by_member = {
        1: [*names, "far"],
        2: names[:8],
        3: ["far", "far"],
        4: names[:2],
        5: [None],
        None: ["ghost"],
    }
    recommendations = defaultdict(list)
    for row in sorted(
        recommender.recommend(make_visits_df(spark, meetups_by_member)).collect()
    ):
        recommendations[row.member_id].append(row)
    assert {member: len(rows) for member, rows in recommendations.items()} == {
        2: 2,
        3: 5,
        4: 5,
    }
    for member, rows in recommendations.items():
        assert [row.place for row in rows] == list(range(1, len(rows) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert len(
            {row.meetup for row in rows}
            & set(meetups_by_member[1]) - set(meetups_by_member[member])
        ) == len(rows)


def test_candidate_scoring_respects_rows_per_task_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2_000)
    partition_sizes = []
    original_top_per_key = recommender.top_per_key

    def spy_top_per_key(scored_df, *args):
        partition_sizes.extend(
            row_count
            for _, row_count in scored_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return original_top_per_key(scored_df, *args)

    monkeypatch.setattr(recommender, "top_per_key", spy_top_per_key)
    recommender.recommend(
        make_visits_df(spark, {member: [f"m{member % 40}"] for member in range(1_000)})
    )
    assert sum(partition_sizes) >= 5_000 and max(partition_sizes) <= 2_000


def test_learned_recommendations_beat_popularity_baseline_on_holdout(
    spark, data_dir, duck
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for member, meetup, visit_time in duck.sql(
        "FROM meetup_visits WHERE COLUMNS(*) IS NOT NULL"
    ).fetchall():
        (train if visit_time < datetime(2024, 11, 1) else holdout)[member].add(meetup)
    member_counts = Counter(meetup for meetups in train.values() for meetup in meetups)
    by_popularity = sorted(
        member_counts, key=lambda meetup: (-member_counts[meetup], meetup)
    )

    recommended = defaultdict(set)
    for row in queries.learned_recommendations(spark, data_dir).collect():
        recommended[row.member_id].add(row.meetup)
    assert recommended.keys() == train.keys()
    assert all(
        len(recommended[member] - visited) == 5 for member, visited in train.items()
    )

    baseline = {
        member: [m for m in by_popularity if m not in visited][:5]
        for member, visited in train.items()
    }
    hits, baseline_hits = (
        sum(bool(holdout[m] & set(predictions[m])) for m in train)
        for predictions in (recommended, baseline)
    )
    assert hits > baseline_hits
