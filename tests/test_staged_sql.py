"""Compare multi-stage jobs with reference SQL, running each stage's query on the previous stage's output."""

import pytest

from tests.support import assert_same_rows, open_database
from tuneloom.plans import ingest, lookups, sql


def replace_view(conn, view_name, query):
    conn.from_arrow(
        conn.sql(sql.expand_subqueries(query)).to_arrow_table()
    ).create_view(view_name)


def extend(conn, view_name, query):
    columns = ", ".join(conn.table(view_name).columns)
    replace_view(
        conn,
        view_name,
        f"SELECT {columns} FROM (FROM {view_name} UNION ALL BY NAME {query})",
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_refresh_warehouse_matches_staged_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with open_database(data_dir) as conn:
        replace_view(conn, "inserted", "FROM {{merge_new_plays}}")
        extend(conn, "listening_records", "FROM inserted")
        extend(
            conn,
            "artists",
            "SELECT *, -1000 - row_number() OVER () AS artist_id FROM {{new_artists}}",
        )
        replace_view(conn, "merged", "FROM {{upsert_song_metadata}}")
        replace_view(conn, "songs", "SELECT * EXCLUDE (outcome) FROM merged")
        extend(conn, "songs", "FROM {{backfill_weekly_releases}}")
        is_listened_expr = (
            "is_listened_before OR song_id IN (SELECT song_id FROM listening_records)"
        )
        replace_view(
            conn,
            "songs",
            f"SELECT * REPLACE ({is_listened_expr} AS is_listened_before) FROM songs",
        )
        final_query = """
            SELECT f.* EXCLUDE (artist_id), artist_name,
                   CASE WHEN outcome IS NULL THEN 'release' WHEN outcome = 'inserted' THEN 'catalog' ELSE 'stored' END
                   AS origin,
                   (SELECT count(*) FROM inserted WHERE song_id = f.song_id) AS new_plays
            FROM {{build_features}} f LEFT JOIN artists USING (artist_id) LEFT JOIN merged USING (song_id)
        """
        expected = conn.sql(sql.expand_subqueries(final_query)).to_arrow_table()
    assert_same_rows(
        ingest.refresh_warehouse(spark, data_dir).drop("artist_id"), expected
    )


SELECTED_ALBUMS_SQL = """
    SELECT DISTINCT item ->> 'id' AS lookup_key
    FROM (
        SELECT unnest(list_filter(
            json_extract(TRY_CAST(last(body ORDER BY response_id) AS JSON), '$.items[*]'),
            lambda item: (item ->> 'album_group') IN ('album', 'single')
                         AND list_contains(item ->> '$.markets[*]', 'US')
        )[:50]) AS item
        FROM album_responses
        WHERE status = 200 AND lookup_key IN (SELECT catalog_artist_id FROM followed_artists WHERE artist_id NOTNULL)
        GROUP BY lookup_key
    )
    EXCEPT SELECT lookup_key FROM album_track_responses WHERE status = 200 GROUP BY lookup_key
           HAVING json_type(TRY_CAST(last(body ORDER BY response_id) AS JSON)) = 'OBJECT'
"""
ATTEMPTS_SQL = """
    SELECT '{service}' AS service, k.lookup_key, TIMESTAMPTZ '{day}' AS fetched_at, status,
           if(status IS NULL, NULL, body) AS body,
           (status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT') IS TRUE AS resolved
    FROM ({keys}) k LEFT JOIN service_replies r
    ON r.service = '{service}' AND r.lookup_key = k.lookup_key AND valid_from <= TIMESTAMPTZ '{day}'
    WHERE k.lookup_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k.lookup_key ORDER BY reply_id DESC) = 1
"""


def test_each_fetch_requests_lookups_still_pending_after_previous_fetch(
    spark, sample_dir
):
    with open_database(sample_dir) as conn:
        attempt_views = []
        for replay_time in lookups.REPLAY_TIMES:
            replace_view(conn, "pending", "FROM {{pending_lookups}}")
            for service, table in lookups.RESPONSE_TABLES.items():
                keys_query = (
                    SELECTED_ALBUMS_SQL
                    if service == "album_tracks"
                    else f"FROM pending WHERE service = '{service}'"
                )
                attempt_views.append(f"attempts{len(attempt_views)}")
                replace_view(
                    conn,
                    attempt_views[-1],
                    ATTEMPTS_SQL.format(
                        service=service, day=replay_time, keys=keys_query
                    ),
                )
                next_id_expr = f"(SELECT max(response_id) FROM {table}) + row_number() OVER () AS response_id"
                extend(
                    conn, table, f"SELECT *, {next_id_expr} FROM {attempt_views[-1]}"
                )
        expected = conn.sql(
            " UNION ALL ".join(f"FROM {name}" for name in attempt_views)
        ).to_arrow_table()
    assert_same_rows(
        lookups.fetch_pending_answers(spark, sample_dir, callers=2).drop("response_id"),
        expected,
    )
