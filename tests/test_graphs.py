"""Compare the graph jobs with single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support import (
    export_files,
    create_df,
    make_play,
    record,
    response,
    rows,
    song,
    sql_rows,
    make_track_body,
)
from tuneloom.operators.graphs import (
    MAX_PAIRWISE_LINEUP,
    random_walk_with_restart,
    connected_components,
)
from tuneloom.plans import graphs, sql


def test_connected_components_handles_long_shuffled_chains_and_stars(spark):
    nodes = random.Random(2).sample(range(10_000), 500)
    chain, star = nodes[:300], nodes[300:]
    pairs = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star if node != max(star)),
    ]
    edges_df = create_df(
        spark, "node INT, parent INT", [(max(pair), min(pair)) for pair in pairs]
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert rows(connected_components(edges_df)) == sorted(expected)


def reference_label_propagation(genres, lineups):
    neighbours = defaultdict(set)
    for lineup in lineups:
        for artist in lineup:
            neighbours[artist] |= set(lineup) - {artist}
    labels = {
        artist: (genre, 0) for artist, genre in genres.items() if genre is not None
    }
    for distance in range(1, len(genres) + 1):
        votes = {
            a: Counter(labels[n][0] for n in neighbours[a] if n in labels)
            for a in genres
            if a not in labels
        }
        labels |= {
            a: (min(counts, key=lambda g: (-counts[g], g)), distance)
            for a, counts in votes.items()
            if counts
        }
    return sorted((artist, *labels.get(artist, (None, None))) for artist in genres)


def test_genres_propagate_through_small_and_large_overlapping_lineups(workspace):
    rng = random.Random(5)
    genres = {
        artist: rng.choice([1, 2, 3, None, None, None]) for artist in range(120)
    } | dict.fromkeys(range(120, 125))
    large_lineups = [rng.sample(range(50), MAX_PAIRWISE_LINEUP + 8) for _ in range(3)]
    small_lineups = [rng.sample(range(100), rng.choice([2, 2, 3])) for _ in range(110)]
    lineups = [
        *large_lineups,
        *small_lineups,
        *small_lineups[:30],
        [large_lineups[0][0], 120],
        [120, 121],
        [121, 122],
        [123, 124],
    ]
    credits = [
        [*(f" band {artist}" for artist in lineup), "Stranger", None]
        for lineup in lineups
    ]
    workspace.given(
        genres=[(genre, f"genre {genre}", []) for genre in [1, 2, 3]],
        artists=[
            (artist, f"Band {artist}", genre or rng.choice([None, 99]))
            for artist, genre in genres.items()
        ],
        track_responses=[
            response(n, f"t{n}", make_track_body(artists=names))
            for n, names in enumerate(credits)
        ],
    )
    assert rows(
        workspace.run(graphs.propagate_artist_genres)
    ) == reference_label_propagation(genres, lineups)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_genre_propagation_matches_reference_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    genres = sql_rows(
        data_dir,
        "SELECT artist_id, g.genre_id FROM artists LEFT JOIN genres g USING (genre_id)",
    )
    lineups = [
        lineup for _, lineup in sql_rows(data_dir, sql.load_statement("track_lineups"))
    ]
    assert rows(
        graphs.propagate_artist_genres(spark, data_dir)
    ) == reference_label_propagation(dict(genres), lineups)


def reference_random_walk(edges, seeds, steps=10, restart_prob=0.15):
    listener_totals = Counter()
    artist_totals = Counter()
    for listener, artist, plays in edges:
        listener_totals[listener] += plays
        artist_totals[artist] += plays
    seeds = [seed for seed in seeds if seed in listener_totals]
    listener_scores = Counter({seed: 1 / len(seeds) for seed in seeds})
    for _ in range(steps):
        artist_scores = Counter()
        for listener, artist, plays in edges:
            artist_scores[artist] += (
                listener_scores[listener] * plays / listener_totals[listener]
            )
        listener_scores = Counter({seed: restart_prob / len(seeds) for seed in seeds})
        for listener, artist, plays in edges:
            listener_scores[listener] += (
                (1 - restart_prob)
                * artist_scores[artist]
                * plays
                / artist_totals[artist]
            )
    return artist_scores


@pytest.mark.parametrize(
    ("tables", "seeds"),
    [("sample_dir", ["u1", "u2", "u3"]), ("awkward_dir", ["U1", "nobody"])],
)
def test_random_walk_matches_reference_on_full_tables(spark, request, tables, seeds):
    data_dir = request.getfixturevalue(tables)
    edges = [
        row[:3] for row in sql_rows(data_dir, sql.load_statement("listener_profiles"))
    ]
    scored = rows(graphs.group_artist_walk(spark, data_dir, listeners=seeds))
    assert {artist: score for artist, score, _ in scored} == pytest.approx(
        dict(reference_random_walk(edges, seeds)), abs=1e-12
    )
    assert {artist for artist, _, known in scored if known} == {
        artist for name, artist, _ in edges if name in seeds
    }


def test_random_walk_matches_reference_when_adjacency_lists_span_multiple_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("tuneloom.operators.graphs.EDGES_PER_ROW", 2)
    edges = [
        (f"u{user}", artist, 1 + user * artist % 5)
        for user in range(1, 9)
        for artist in range(0, 12, user)
    ]
    profiles_df = create_df(
        spark, "user_name STRING, artist_id BIGINT, listen_count BIGINT", edges
    )
    scored = rows(
        random_walk_with_restart(profiles_df, ["u3", "u5"], steps=3, restart=0.15),
        "artist_id",
        "walk_score",
    )
    assert dict(scored) == pytest.approx(
        dict(reference_random_walk(edges, ["u3", "u5"], steps=3)), abs=1e-12
    )


def test_random_walk_scores_unreachable_artists_zero_and_is_empty_without_seeds(
    workspace,
):
    workspace.given(
        songs=[song("a", 1), song("b", 2)],
        listening_records=[make_play("u1", "a"), make_play("hermit", "b")],
    )
    assert rows(workspace.run(graphs.group_artist_walk, steps=2)) == [
        (1, 1.0, True),
        (2, 0.0, False),
    ]
    assert workspace.run(
        graphs.group_artist_walk, listeners=["nobody"], steps=2
    ).isEmpty()


def test_aliases_are_linked_by_song_and_spelling_and_resolve_to_most_played_name(
    workspace,
):
    plays = [
        ("a", "Old"),
        ("a", "New"),
        ("b", " NEW"),
        ("b", "Newer"),
        ("c", "Newer"),
        ("d", "Tie"),
        ("d", "Alike"),
    ]
    plays += [("a", " "), ("e", " "), ("e", None), ("e", "Alone")]
    workspace.given(
        export_files=export_files(
            {"Ann/audio.json": [record(key, artist=name) for key, name in plays]}
        )
    )
    assert rows(workspace.run(graphs.artist_alias_groups)) == [
        (" NEW", 1, "Newer", 4),
        ("Alike", 1, "Alike", 2),
        ("Alone", 1, "Alone", 1),
        ("New", 1, "Newer", 4),
        ("Newer", 2, "Newer", 4),
        ("Old", 1, "Newer", 4),
        ("Tie", 1, "Alike", 2),
    ]
