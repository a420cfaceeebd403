"""Strategies for matching listens to songs that are stricter or looser than an exact match on artist and title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from playmart.functions.text import normalize_text
from playmart.operators.edit_distance import nearest_texts
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join, anti_join_after_aggregation
from playmart.operators.ordered import OrderedGroups
from playmart.operators.ranking import top_n_per_group
from playmart.star.plays import SONG_KEY, keyed_catalog, listens
from playmart.storage.scratch import materialize

SHORTLIST_SIZE = 32


def _is_finite_sql(sql_expr: str) -> str:
    """Return a SQL predicate that is true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    return f"abs({sql_expr}) < double('Infinity')"


def _find_closest_recordings(lengths: DataFrame, recordings: DataFrame) -> DataFrame:
    """Find the `closest` recordings below and above each song's logged `length`, using a sort.

    When a length is far from all durations, several differences can round to the same value. This is detected as a tie
    between the nearest and second nearest, and only those lengths are compared with every duration of their song.
    """
    duration_groups = recordings.filter(_is_finite_sql("recording.duration")).groupBy(
        *SONG_KEY, expr("recording.duration AS length")
    )
    durations = materialize(duration_groups.agg(expr("min(recording) AS recording")))
    group_keys = [*SONG_KEY, "direction"]

    def explode_directions(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "explode(array(1, -1)) AS direction").selectExpr(
            "*", "direction * length AS place"
        )

    lagged_durations = (
        OrderedGroups.of(explode_directions(durations), group_keys, ["place"])
        .with_previous("place")
        .rows
    )
    combined = union_all(
        [lagged_durations, explode_directions(lengths.filter(_is_finite_sql("length")))]
    )
    combined = materialize(combined.withColumn("is_query", isnull("recording")))
    forward_filled = OrderedGroups.of(
        combined, group_keys, ["place", "is_query"]
    ).with_running_max(
        "passed", expr("if(is_query, NULL, struct(place, previous_place, recording))")
    )
    rounding_tie_sql = "place - passed.place = place - passed.previous_place AS blurred"
    nearest = materialize(
        forward_filled.rows.filter("is_query").selectExpr(
            *SONG_KEY, "length", "passed.recording", rounding_tie_sql
        )
    )

    tie_candidates = lookup_join(
        nearest.filter("blurred").select(*SONG_KEY, "length"),
        durations.drop("length"),
        SONG_KEY,
    )
    best_match = expr(
        "min(struct(abs(length - recording.duration), recording)).recording AS recording"
    )
    matches = union_all(
        [nearest, tie_candidates.groupBy(*SONG_KEY, "length").agg(best_match)]
    )
    return materialize(
        matches.groupBy(*SONG_KEY, "length").agg(
            expr("collect_list(recording) AS closest")
        )
    )


def by_duration(
    events: DataFrame, catalog: DataFrame, shortlist_size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Return one song per matched event: the recording whose duration is nearest to the logged length.

    Unknown differences sort last, and ties are broken by the smaller song id, then artist id. Each event is compared
    with the first `shortlist_size` recordings of its song. If there are more, a sort finds the nearest of the rest.
    The result does not depend on `shortlist_size`.
    """
    recording_sql = "struct(song_id, artist_id IS NULL AS anonymous, artist_id, duration) AS recording"
    recordings = (
        keyed_catalog(catalog, "song_id", "artist_id", "duration")
        .distinct()
        .selectExpr(*SONG_KEY, recording_sql)
    )
    shortlists = top_n_per_group(
        recordings, SONG_KEY, [col("recording")], shortlist_size
    ).groupBy(*SONG_KEY)
    candidate_counts = recordings.groupBy(*SONG_KEY).agg(
        expr("count(DISTINCT recording.song_id) AS candidates"),
        expr(f"count(*) > {shortlist_size} AS has_more"),
    )
    songs = materialize(
        shortlists.agg(expr("collect_list(recording) AS shortlist")).join(
            candidate_counts, SONG_KEY
        )
    )

    listen_events = listens(events).select("event_id", *SONG_KEY, "length")
    matched = lookup_join(listen_events, songs, SONG_KEY)
    overflow_keys = songs.filter("has_more").select(*SONG_KEY)
    if not overflow_keys.isEmpty():
        lengths = lookup_join(
            listen_events.drop("event_id"), overflow_keys, SONG_KEY, "semi"
        ).distinct()
        closest = _find_closest_recordings(
            lengths, lookup_join(recordings, overflow_keys, SONG_KEY, "semi")
        )
        matched = lookup_join(
            matched, closest, [*SONG_KEY, "length"], "left", sampled=listen_events
        )
        matched = matched.withColumn(
            "shortlist", expr("coalesce(shortlist || closest, shortlist)")
        )

    difference_sql = (
        "coalesce(nanvl(abs(length - recording.duration), NULL), double('Infinity'))"
    )
    best_match = expr(
        f"array_min(transform(shortlist, recording -> struct({difference_sql}, recording AS chosen))).chosen"
    )
    return matched.withColumn("best", best_match).select(
        "event_id", "best.song_id", "best.artist_id", "candidates"
    )


def find_unmatched_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the `listen_count` of each logged artist and song that has no exact match."""
    listen_counts = (
        listens(events).groupBy(*SONG_KEY).agg(expr("count(*) AS listen_count"))
    )
    return anti_join_after_aggregation(listen_counts, keyed_catalog(catalog), SONG_KEY)


def by_normalized_text(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the unmatched songs that match after normalizing case, whitespace and Unicode form."""
    normalized_keys = {f"plain_{name}": normalize_text(name) for name in SONG_KEY}
    catalog_groups = (
        keyed_catalog(catalog, "song_id")
        .withColumns(normalized_keys)
        .groupBy(*normalized_keys)
    )
    songs = catalog_groups.agg(
        expr("min(song_id) AS song_id"), expr("count(DISTINCT song_id) AS candidates")
    )
    matched = (
        find_unmatched_songs(events, catalog)
        .withColumns(normalized_keys)
        .join(songs, list(normalized_keys))
    )
    return matched.select(*SONG_KEY, "song_id", "candidates", "listen_count")


def by_spelling(events: DataFrame, catalog: DataFrame, edits: int = 2) -> DataFrame:
    """Fuzzy-match each unmatched song to the same artist's nearest title within an edit distance of `edits`."""
    unmatched = materialize(find_unmatched_songs(events, catalog)).toDF(
        "group", "query", "listen_count"
    )
    titles = keyed_catalog(catalog, "song_id").toDF("group", "text", "song_id")
    nearest = nearest_texts(
        unmatched.drop("listen_count"), titles.drop("song_id").distinct(), edits
    )
    min_song_ids = titles.groupBy("group", "text").agg(expr("min(song_id) AS song_id"))
    return (
        nearest.join(unmatched, ["group", "query"])
        .join(min_song_ids, ["group", "text"])
        .selectExpr(
            "group AS artist",
            "query AS song",
            "song_id",
            "text AS title",
            "distance",
            "listen_count",
        )
    )
