"""Check each deterministic report against its DuckDB reference query on the sample tables."""

import pytest

from tallyworks.activity import duckdb_sql as activity_sql
from tallyworks.activity import queries as activity
from tallyworks.ledger import duckdb_sql as ledger_sql
from tallyworks.ledger import queries as ledger
from tallyworks.meetups import duckdb_sql as meetups_sql
from tallyworks.meetups import queries as meetups
from tallyworks.music import duckdb_sql as music_sql
from tallyworks.music import queries as music
from tallyworks.pageviews import duckdb_sql as pageviews_sql
from tallyworks.pageviews import queries as pageviews
from tallyworks.people import duckdb_sql as people_sql
from tallyworks.people import queries as people
from tallyworks.texts import duckdb_sql as texts_sql
from tallyworks.texts import queries as texts
from tallyworks.votes import duckdb_sql as votes_sql
from tallyworks.votes import queries as votes
from tests.support import assert_matches_sql, create_duckdb_views, make_empty_data_dir

REFERENCE_SQL_BY_REPORT = {
    votes.file_validation: votes_sql.FILE_VALIDATION,
    votes.message_validation: votes_sql.MESSAGE_VALIDATION,
    votes.unknown_codes: votes_sql.UNKNOWN_CODES,
    votes.partition_health: votes_sql.PARTITION_HEALTH,
    votes.repeat_voters: votes_sql.REPEAT_VOTERS,
    votes.station_rejections: votes_sql.STATION_REJECTIONS,
    votes.source_reconciliation: votes_sql.SOURCE_RECONCILIATION,
    votes.poll_result: votes_sql.POLL_RESULT,
    votes.party_switches: votes_sql.PARTY_SWITCHES,
    votes.station_winners: votes_sql.STATION_WINNERS,
    votes.party_names: votes_sql.PARTY_NAMES,
    votes.party_profile: votes_sql.PARTY_PROFILE,
    votes.voter_history: votes_sql.VOTER_HISTORY,
    ledger.after_reset: ledger_sql.AFTER_RESET,
    ledger.after_next_batch: ledger_sql.AFTER_NEXT_BATCH,
    ledger.resume_offsets: ledger_sql.RESUME_OFFSETS,
    ledger.group_ranges: ledger_sql.GROUP_RANGES,
    ledger.offset_lines: ledger_sql.OFFSET_LINES,
    ledger.consumer_lag: ledger_sql.CONSUMER_LAG,
    ledger.offset_audit: ledger_sql.OFFSET_AUDIT,
    ledger.backlog_batches: ledger_sql.BACKLOG_BATCHES,
    texts.grep_export: texts_sql.MATCHING_LINES,
    texts.first_lines: texts_sql.FIRST_LINES,
    texts.without_first_lines: texts_sql.WITHOUT_FIRST_LINES,
    texts.concatenated: texts_sql.CONCATENATED,
    texts.word_counts: texts_sql.WORD_COUNTS,
    texts.even_squares: texts_sql.EVEN_SQUARES,
    pageviews.top_articles: pageviews_sql.TOP_ARTICLES,
    pageviews.line_tokens: pageviews_sql.LINE_TOKENS,
    pageviews.popular_lines: pageviews_sql.POPULAR_LINES,
    pageviews.mobile_overlap: pageviews_sql.MOBILE_OVERLAP,
    pageviews.domain_totals: pageviews_sql.DOMAIN_TOTALS,
    pageviews.top_pages_per_domain: pageviews_sql.TOP_PAGES_PER_DOMAIN,
    activity.overview: activity_sql.OVERVIEW,
    activity.actors: activity_sql.ACTORS,
    activity.login_counts: activity_sql.LOGIN_COUNTS,
    activity.example_per_type: activity_sql.EXAMPLE_PER_TYPE,
    activity.daily_table: activity_sql.DAILY_TABLE,
    activity.commit_rows: activity_sql.COMMIT_ROWS,
    activity.repo_summary: activity_sql.REPO_SUMMARY,
    people.in_age_range: people_sql.IN_AGE_RANGE,
    people.gender_counts: people_sql.GENDER_COUNTS,
    people.oldest_women: people_sql.OLDEST_WOMEN,
    people.state_profile: people_sql.STATE_PROFILE,
    people.schema_check: people_sql.SCHEMA_CHECK,
    music.in_category: music_sql.POP_ITEMS,
    music.min_price_by_category: music_sql.MIN_PRICE_BY_CATEGORY,
    music.scaled_prices: music_sql.SCALED_PRICES,
    music.cheapest_items: music_sql.CHEAPEST_ITEMS,
    meetups.trio_recommendations: meetups_sql.TRIO_RECOMMENDATIONS,
    meetups.common: meetups_sql.COMMON,
    meetups.combined: meetups_sql.COMBINED,
    meetups.either: meetups_sql.EITHER,
    meetups.subtract: meetups_sql.SUBTRACT,
    meetups.exclusive: meetups_sql.EXCLUSIVE,
    meetups.watchlist_reach: meetups_sql.WATCHLIST_REACH,
    meetups.related_meetups: meetups_sql.RELATED_MEETUPS,
    meetups.similar_members: meetups_sql.SIMILAR_MEMBERS,
}


@pytest.fixture(
    params=REFERENCE_SQL_BY_REPORT,
    ids=lambda report: f"{report.__module__}.{report.__name__}",
)
def report(request):
    return request.param


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    return make_empty_data_dir(data_dir, tmp_path_factory.mktemp("empty"))


def test_report_matches_sql(spark, data_dir, duck, report):
    assert_matches_sql(report(spark, data_dir), duck, REFERENCE_SQL_BY_REPORT[report])


def test_report_matches_sql_on_empty_tables(spark, empty_dir, report):
    with create_duckdb_views(empty_dir) as duck:
        assert_matches_sql(
            report(spark, empty_dir), duck, REFERENCE_SQL_BY_REPORT[report]
        )


def test_contribution_rank_matches_sql(spark, data_dir, duck):
    scores_df = activity.contribution_rank(spark, data_dir)
    assert_matches_sql(
        scores_df, duck, activity_sql.CONTRIBUTION_RANK, approximate="score"
    )
