"""A small, hostile set of all input tables. Everything in it, broken text included, is made up for the tests.

One song, one listener and one artist each hold a third or more of their table. The hot artist has more
unheard songs than discovery considers, pools overflow, and scores tie in masses.
"""

import json
import random
from datetime import timedelta

from tests.support import (
    make_album_item,
    parse_utc,
    export_files,
    make_playlist_file,
    record,
    response,
    make_tags_body,
    make_track_body,
)

LISTENERS = [
    "u1",
    "u2",
    "u3",
    "U1",
    "B+o",
    "a%20b",
    "O'Neil.",
    "Åsa",
    "",
    *(f"fan{n}" for n in range(9)),
]
ARTIST_NAMES = [
    "Hot",
    "hot",
    " HOT ",
    "Émile",
    "émile",
    "Emile",
    "NA",
    "",
    " ",
    None,
    "夜",
]
ARTIST_NAMES += [f"Band {index}" for index in range(50)]
SONG_IDS = [
    "s0",
    "S0",
    "s0 ",
    'q"uote',
    "back\\slash",
    "😀",
    "～",
    *(f"s{n}" for n in range(1, 2400)),
]
PLAYED_SONG_COUNT = 700
TEXTS = [
    "Plain",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "NA",
    "null",
    "",
    None,
    "\\",
    "#1 🎵",
]
TAGS = [
    "Rock",
    "[1] pop punk",
    " , Jazz",
    "\u00a0alt\t",
    "R&B",
    "c++",
    "rockabilly",
    "x-pop rock",
    "[12]",
    "",
    None,
]
DATES = [
    "2025-05-25",
    "2025-05-31",
    "2025-06",
    "2025-06-01",
    "2025-05",
    "2025",
    "2025-03",
    "2025-03-02",
    "",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"items": [{"id": "cut',
    "[]",
    '{"error": 6}',
    '{"name": "x"} and more',
    "null",
]
MALFORMED_LISTS = [
    None,
    "",
    '["s1", "s',
    '["s1", 2]',
    '{"0": "s1"}',
    '[["s1"]]',
    '["s1"] ["s2"]',
    "['s1']",
]

GENRES = [
    (1, "pop", ["pop", ""]),
    (2, "rock", ["rock", "c++"]),
    (3, "alternative", ["alt", "pop punk", None]),
    (4, "r&b", ["r&b", "pop"]),
    (5, "rock", ["jazz"]),
    (6, "unplayed", []),
]


def _skewed_choice(rng, choices):
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _generate_songs(rng):
    for index, song_id in enumerate(SONG_IDS):
        is_played = index < PLAYED_SONG_COUNT
        is_hot_artist = rng.random() < (0.3 if is_played else 0.75)
        yield {
            "song_id": song_id,
            "song_name": rng.choice(TEXTS),
            "artist_id": (
                0
                if is_hot_artist
                else rng.choice([*range(len(ARTIST_NAMES)), None, None, None, 999])
            ),
            "album": rng.choice(TEXTS),
            "explicit": rng.choice([True, False, None]),
            "popularity": rng.choice([None, 0, 20, 50, 50, 100]),
            "release_date": rng.choice(DATES),
            "is_listened_before": rng.random() < (0.9 if is_played else 0.02),
        }


def _plays(rng):
    for _ in range(4000):
        played_at = parse_utc("2025-03-01") + timedelta(
            hours=rng.randrange(24 * 60), microseconds=-rng.randrange(2)
        )
        play_key = (
            rng.choice([*[played_at] * 15, None]),
            _skewed_choice(rng, SONG_IDS[:PLAYED_SONG_COUNT] + ["local:1", ""]),
        )
        listener = _skewed_choice(rng, LISTENERS)
        for _ in range(rng.choice([1, 1, 1, 1, 2])):
            loaded_at = parse_utc("2025-04-28") + timedelta(days=rng.randrange(28))
            yield (
                *play_key,
                listener,
                rng.choice([True, False, False, False, None]),
                loaded_at,
            )


def _generate_exports(rng):
    timestamps = [
        "2025-05-04T08:44:04Z",
        "2025-05-04T23:30:00-07:00",
        "2025-05-04T17:59:59.999Z",
        "2025-03-09T02:30:00",
    ]
    timestamps += ["2025-03-01T05:00:00Z", "2025-02-30T00:00:00Z", "unknown", "", None]

    def generate_history_json():
        records = []
        for _ in range(60):
            index = _skewed_choice(rng, range(150))
            artist = (
                ARTIST_NAMES[index % 40]
                if rng.random() < 0.9
                else rng.choice([*ARTIST_NAMES, "New", "NEW "])
            )
            song_id = rng.choice([*[SONG_IDS[index]] * 12, None, f"fresh{index % 5}"])
            skipped = rng.choice(
                [True, False, False, False, None, "true", 1, {"why": "bored"}]
            )
            records.append(
                record(
                    song_id,
                    rng.choice(timestamps),
                    rng.choice(TEXTS),
                    artist,
                    skipped=skipped,
                )
            )
        return json.dumps(
            records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    files = {
        f"My  Data {listener}/Audio_{n}.json": generate_history_json()
        for listener in LISTENERS[:8]
        for n in range(2)
    }
    for path in [
        " /audio.json",
        "tab\tu1 /audio.json",
        "audio.json",
        "a/b/audio.json",
        "audio/video.json",
    ]:
        files[path] = generate_history_json()
    files["u1/audio.JSON"] = files["copy u1/audio.json"] = files[
        "My  Data u1/Audio_0.json"
    ]
    malformed_contents = [
        *MALFORMED_BODIES,
        generate_history_json()[:-5],
        generate_history_json() + "]",
        [record("s1"), None],
        [record("s1"), 7],
    ]
    files.update(
        {
            f"u2/audio_bad_{index}.json": content
            for index, content in enumerate(malformed_contents)
        }
    )
    return export_files(files)


def _generate_responses(rng, keys, count, body_factory):
    for response_id in range(count):
        body = body_factory() if rng.random() < 0.85 else rng.choice(MALFORMED_BODIES)
        fetched_at = rng.choice(
            ["2025-03-09", "2025-05-31T23:59:59", "2025-06-01", "2025-06-22"]
        )
        status = rng.choice([*[200] * 12, 404, 429, None])
        yield response(response_id, _skewed_choice(rng, keys), body, status, fetched_at)


def _generate_track_body(rng):
    invalid_fields = [
        {"popularity": "high"},
        {"duration_ms": 1.5},
        {"album": None},
        {"album": {"name": ""}},
    ]
    overrides = rng.choice(
        [
            *invalid_fields,
            *[{"explicit": True}, {"explicit": "yes"}, {"popularity": 7}] * 8,
        ]
    )
    return make_track_body(
        rng.choice(TEXTS),
        rng.sample(ARTIST_NAMES, rng.choice([0, *[1] * 12, 2])),
        **overrides,
    )


def _generate_albums_body(rng, album_ids):
    def generate_item():
        group = rng.choice(
            ["album", "album", "single", "single", "Album", "compilation", None]
        )
        markets = rng.choice(
            [["US"], ["US"], ["DE", "US"], [None, "US"], ["us"], [], None]
        )
        return make_album_item(
            rng.choice([*album_ids, None]), rng.choice(DATES), group, markets
        )

    return {
        "items": [
            7,
            *(generate_item() for _ in range(rng.choice([0, 3, 3, 5, 5, 8, 170]))),
            None,
            "text",
            ["list"],
        ]
    }


def _generate_album_tracks_body(rng):
    song_ids = [None, "s1", "s2", *(f"release{index}" for index in range(150))]
    tracks = rng.choices(song_ids, k=rng.choice([0, 2, 4, 6, 55]))
    return {
        "items": [
            *(
                {"id": song_id, "name": rng.choice(TEXTS), "explicit": False}
                for song_id in tracks
            ),
            7,
        ]
    }


def _generate_playlist_requests(rng):
    yield (0, ["u3", "u1", "u2", "u1"], "night", "alternative", None, None)
    for playlist_id in range(1, 60):
        listeners = rng.choices(
            [*LISTENERS, *["u1"] * 6, None, "nobody"],
            k=rng.choice([0, 1, 2, 3, 3, 3, 9]),
        )
        yield (
            playlist_id,
            rng.choice([*[listeners] * 12, *[["u1", "u2", "u3"]] * 4, None]),
            rng.choice(
                [*["morning", "afternoon", "night", "night"] * 5, "Night", None]
            ),
            rng.choice(
                [
                    *["rock", "alternative", "alternative", "pop", None, None] * 3,
                    "Rock",
                    "*",
                    "unplayed",
                ]
            ),
            rng.choice([True, True, False, None]),
            rng.choice([True, False, False, None]),
        )


def _generate_playlist_files(rng):
    for file_id in range(400):
        kind = rng.choice(["queue", "queue", "ledger", "remote_id", "note"])
        if kind == "remote_id":
            content = rng.choice(["abc", "abc", " padded\n", "\u00a0\t", "", None])
        elif rng.random() < 0.2:
            content = rng.choice(MALFORMED_LISTS)
        else:
            content = rng.choices(
                [*SONG_IDS[:90], None, "", "gone"], k=rng.choice([0, 5, 60])
            )
        yield make_playlist_file(file_id, _skewed_choice(rng, range(45)), kind, content)


def tables(seed=7):
    rng = random.Random(seed)
    artist_names = [name for name in ARTIST_NAMES if name is not None]
    catalog_ids = [f"artist{index}" for index in range(12)]
    album_ids = [f"album{index}" for index in range(60)]
    genre_ids = [1, 2, 3, 3, 3, 4, 5, None, 77]
    return {
        "genres": GENRES,
        "artists": [
            (n, name, rng.choice(genre_ids) if n else 3)
            for n, name in enumerate(ARTIST_NAMES)
        ],
        "songs": list(_generate_songs(rng)),
        "listening_records": list(_plays(rng)),
        "export_files": _generate_exports(rng),
        "tag_responses": list(
            _generate_responses(
                rng,
                [*artist_names, "NEW "],
                250,
                lambda: make_tags_body(*rng.choices(TAGS, k=2)),
            )
        ),
        "track_responses": list(
            _generate_responses(
                rng,
                [*SONG_IDS[:180], "fresh1", "fresh2"],
                700,
                lambda: _generate_track_body(rng),
            )
        ),
        "album_responses": list(
            _generate_responses(
                rng, catalog_ids, 80, lambda: _generate_albums_body(rng, album_ids)
            )
        ),
        "album_track_responses": list(
            _generate_responses(
                rng, album_ids, 200, lambda: _generate_album_tracks_body(rng)
            )
        ),
        "followed_artists": [
            (
                rng.choice([*range(15), None, 999]),
                rng.choice([*catalog_ids, None, "typo"]),
            )
            for _ in range(30)
        ],
        "playlist_requests": list(_generate_playlist_requests(rng)),
        "playlist_files": list(_generate_playlist_files(rng)),
    }
