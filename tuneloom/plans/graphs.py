"""Graph jobs over artists linked by shared names, tracks or listeners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5, sort_array, to_json

from tuneloom import schemas
from tuneloom.functions.json_text import parse_json_elements
from tuneloom.operators import answers, catalog, graphs
from tuneloom.operators.genres import artist_genres
from tuneloom.plans.audience import listener_profiles
from tuneloom.plans.features import DEFAULT_GROUP
from tuneloom.plans.history import read_exported_plays
from tuneloom.runtime import materialize_all
from tuneloom.sources.warehouse import Warehouse


def artist_alias_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Group an artist's spellings and former names under the most played name, so renames don't split preferences."""
    return graphs.find_alias_groups(
        read_exported_plays(Warehouse(spark, data_dir, output_dir), export_dir)
    )


def propagate_artist_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate genres from collaborators to unlabelled artists, so their songs can appear in genre playlists."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    artists = warehouse.read("artists")
    seed_genres = artist_genres(artists, warehouse.read("genres")).selectExpr(
        "artist_id", "if(genre_name IS NULL, NULL, genre_id) AS genre_id"
    )
    track_responses = answers.deduplicate_responses(warehouse.read("track_responses"))
    collaborations = answers.parse_responses(
        track_responses, schemas.TRACK_RESPONSE_SCHEMA
    ).filter("size(answer.artists) > 1")
    lineups = collaborations.select(
        sort_array(
            parse_json_elements("answer.artists", schemas.ARTIST_ITEM_SCHEMA)["name"]
        ).alias("names")
    )
    credited_artists = lineups.withColumn("lineup", md5(to_json("names"))).selectExpr(
        "lineup", "explode(names) AS artist"
    )
    credits = (
        catalog.match_artists(credited_artists.distinct(), artists)
        .drop("artist")
        .dropna()
        .distinct()
    )
    return graphs.propagate_genres(*materialize_all(seed_genres, credits))


def group_artist_walk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    listeners: Sequence[str] = DEFAULT_GROUP,
    steps: int = 10,
    restart: float = 0.15,
) -> DataFrame:
    """Score all artists by a random walk with restart from the group through other listeners, to broaden discovery."""
    profiles = listener_profiles(Warehouse(spark, data_dir, output_dir))
    return graphs.random_walk_with_restart(profiles, listeners, steps, restart)
