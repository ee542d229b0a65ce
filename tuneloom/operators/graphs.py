"""Iterative work on the graphs of artist names, collaborations and plays.

Every iteration ends in shared storage, so plans stay short and a lost executor costs one step at most.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tuneloom.functions.text import artist_key
from tuneloom.operators.ranking import first_row_per_key
from tuneloom.operators.skew import join_aggregates, clear_partitioning
from tuneloom.runtime import materialize, materialize_all

# Artists credited together are paired directly only in line-ups up to this size.
MAX_PAIRWISE_LINEUP = 16

ROUNDS_PER_PLAN = 8
WALK_STEPS_PER_PLAN = 3

# A listener or artist with more edges than this is spread over several rows of about this many.
EDGES_PER_ROW = 1024


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return join_aggregates(links, lowest, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _large_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("parent").alias("lowest"))
    relinked = join_aggregates(links, lowest, "node")
    return relinked.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(links: DataFrame) -> bool:
    roles = links.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    nodes = roles.groupBy("node").agg(
        F.sum("is_child").alias("parents"), F.count("*").alias("links")
    )
    return nodes.filter("parents > 0 AND links > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Turn ``(node, parent)`` links with ``parent < node`` into one link per node, to its component's lowest.

    The lowest node itself gets no row. Alternating the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), halves a chain in each iteration.
    """
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_large_star(_small_star(links).distinct()).distinct())
    return links


def find_alias_groups(plays: DataFrame) -> DataFrame:
    """Group the artist names that share a spelling or a song, directly or through other names."""
    credits = plays.filter("trim(artist) <> ''").groupBy("song_id", "artist").count()
    credits = materialize(credits.withColumn("node", artist_key("artist")))
    lowest = credits.groupBy("song_id").agg(F.min("node").alias("parent"))
    links = (
        join_aggregates(credits, lowest, "song_id")
        .filter("node <> parent")
        .select("node", "parent")
    )

    names = (
        credits.groupBy("artist", "node")
        .agg(F.sum("count").alias("plays"))
        .join(connected_components(links), "node", "left")
        .withColumn("component", coalesce("parent", "node"))
    )
    groups = names.groupBy("component").agg(
        min_by("artist", struct(-col("plays"), "artist")).alias("group_name"),
        F.count("*").alias("group_size"),
    )
    return join_aggregates(names, groups, "component").select(
        "artist", "plays", "group_name", "group_size"
    )


def _neighbourhoods(
    credits: DataFrame, unlabelled: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Each unlabelled artist's neighbours, as ``(circle, artist_id)`` and ``(circle, neighbour)`` tables.

    Pairing up a charity single's thousand singers would be quadratic. So artists who stand in the same
    large line-ups share one circle of all their members. Neighbours from small line-ups that aren't in
    that circle form a second, private one.
    """
    sized = join_aggregates(
        credits, credits.groupBy("lineup").agg(F.count("*").alias("size")), "lineup"
    )
    sized = materialize(
        sized.filter("size > 1").withColumn("large", col("size") > MAX_PAIRWISE_LINEUP)
    )
    askers = sized.join(unlabelled, "artist_id", "left_semi")
    members = sized.selectExpr("lineup", "large", "artist_id AS neighbour")

    fingerprint = "concat_ws(':', count(*), bit_xor(xxhash64(lineup, 1)), bit_xor(xxhash64(lineup, 2)))"
    shared = materialize(
        askers.filter("large")
        .groupBy("artist_id")
        .agg(expr(fingerprint).alias("circle"))
    )
    shared_members = (
        askers.filter("large")
        .join(shared, "artist_id")
        .select("circle", "lineup")
        .distinct()
        .join(members, "lineup")
        .select("circle", "neighbour")
    )
    private_members = (
        askers.filter("NOT large")
        .join(members, "lineup")
        .filter("neighbour <> artist_id")
        .join(shared, "artist_id", "left")
        .join(shared_members, ["circle", "neighbour"], "left_anti")
        .selectExpr("string(artist_id) AS circle", "neighbour")
    )
    circles = shared.unionByName(
        unlabelled.selectExpr("artist_id", "string(artist_id) AS circle")
    )
    return circles, materialize(shared_members.union(private_members).distinct())


def propagate_genres(artists: DataFrame, credits: DataFrame) -> DataFrame:
    """Give artists with a null ``genre_id`` their collaborators' commonest genre, ring by ring.

    ``credits`` holds distinct ``(lineup, artist_id)`` rows. ``assigned_round`` is the distance to the
    nearest artist who had a genre. An artist still waiting can only border on the newest ring.
    """
    labelled = artists.filter("genre_id IS NOT NULL").withColumn(
        "assigned_round", lit(0)
    )
    waiting = artists.filter("genre_id IS NULL").select("artist_id")
    circles, members = _neighbourhoods(credits, waiting)

    ring, reached = labelled, labelled.limit(0)
    for distance in count(1):
        votes = (
            members.join(ring, col("neighbour") == col("artist_id"))
            .groupBy("circle", "genre_id")
            .count()
        )
        tallies = (
            join_aggregates(
                circles.join(reached, "artist_id", "left_anti"), votes, "circle"
            )
            .groupBy("artist_id", "genre_id")
            .agg(F.sum("count").alias("votes"))
        )
        winners = first_row_per_key(tallies, ["artist_id"], [desc("votes"), "genre_id"])
        ring = materialize(
            winners.select(
                "artist_id", "genre_id", lit(distance).alias("assigned_round")
            )
        )
        reached = reached.unionByName(ring)
        if distance % ROUNDS_PER_PLAN == 0:
            reached = materialize(reached)
        if ring.isEmpty():
            return labelled.unionByName(waiting.join(reached, "artist_id", "left"))


def _node_totals(profiles: DataFrame, node: str) -> DataFrame:
    parts = expr(f"int(ceil(count(*) / {EDGES_PER_ROW})) AS parts")
    return profiles.groupBy(node).agg(F.sum("listen_count").alias("total"), parts)


def _adjacency_lists(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Edges that carry their source's ``_node_totals``, packed into arrays of ``targets`` and their ``counts``."""
    dealt = edges.selectExpr(
        source,
        target,
        "listen_count",
        "total",
        f"pmod(xxhash64({target}), parts) AS part",
    )
    links = sort_array(collect_list(struct("listen_count", target))).alias("links")
    packed = (
        dealt.repartition(source, "part").groupBy(source, "part", "total").agg(links)
    )
    return packed.selectExpr(
        source, "total", f"links.{target} AS targets", "links.listen_count AS counts"
    )


def random_walk_with_restart(
    profiles: DataFrame, seeds: Sequence[str], steps: int, restart: float
) -> DataFrame:
    """Where a walk from the seeds to artists and on to their other listeners stands after ``steps``.

    Each move follows the play counts, and after each step ``restart`` of the mass returns to the seeds.
    Every move joins the whole graph, so the graph is packed first: listeners go by number, and edges lie in arrays.
    """
    if steps < 1:
        raise ValueError(f"A walk needs at least one step, got {steps}.")
    named = _node_totals(profiles, "user_name").filter("user_name IS NOT NULL")
    listeners = materialize(named.withColumn("listener", monotonically_increasing_id()))
    present = materialize(
        listeners.filter(col("user_name").isin(*seeds)).select("listener")
    )
    seed_count = present.count()
    if not seed_count:
        return profiles.selectExpr(
            "artist_id", "0D AS walk_score", "false AS known_to_group"
        ).limit(0)
    start = present.withColumn("mass", lit(1 / seed_count))
    returning = start.withColumn("mass", restart * col("mass"))

    def unpacked(lists: DataFrame, target: str, *columns: str) -> DataFrame:
        return lists.selectExpr(
            *columns, f"inline(arrays_zip(targets, counts)) AS ({target}, listen_count)"
        )

    by_listener, artists = materialize_all(
        _adjacency_lists(
            join_aggregates(profiles, listeners, "user_name"), "listener", "artist_id"
        ),
        _node_totals(profiles, "artist_id"),
    )
    edges = join_aggregates(
        unpacked(by_listener, "artist_id", "listener"), artists, "artist_id"
    )
    edge_lists = {
        "listener": by_listener,
        "artist_id": materialize(_adjacency_lists(edges, "artist_id", "listener")),
    }

    def passed_on(
        masses: DataFrame, source: str, target: str, part: float
    ) -> DataFrame:
        share = part * col("mass") * col("listen_count") / col("total")
        # Packed edges look small enough to broadcast long after they are not, and they need no sorting.
        reached = edge_lists[source].join(
            clear_partitioning(masses).hint("shuffle_hash"), source
        )
        return unpacked(reached, target, "mass", "total").select(
            target, share.alias("mass")
        )

    def gathered(shares: DataFrame, node: str) -> DataFrame:
        return shares.groupBy(node).agg(F.sum("mass").alias("mass"))

    at_artists = first_step = materialize(
        gathered(passed_on(start, "listener", "artist_id", 1.0), "artist_id")
    )
    for step in range(1, steps):
        onward = passed_on(at_artists, "artist_id", "listener", 1 - restart)
        at_listeners = gathered(onward.union(returning), "listener")
        at_artists = gathered(
            passed_on(at_listeners, "listener", "artist_id", 1.0), "artist_id"
        )
        if step % WALK_STEPS_PER_PLAN == 0:
            at_artists = materialize(at_artists)

    known = first_step.selectExpr("artist_id", "true AS known")
    everyone = (
        edge_lists["artist_id"]
        .select("artist_id")
        .distinct()
        .join(known, "artist_id", "left")
    )
    return everyone.join(at_artists, "artist_id", "left").selectExpr(
        "artist_id",
        "coalesce(mass, 0D) AS walk_score",
        "known IS NOT NULL AS known_to_group",
    )
