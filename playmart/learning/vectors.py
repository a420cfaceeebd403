"""Song embeddings learned from the order of songs in sessions."""

from __future__ import annotations

import math
from itertools import count

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from playmart.analytics.sessions import moves
from playmart.operators.joins import lookup_join, prefilter_by_keys
from playmart.operators.ordered import OrderedGroups
from playmart.star.plays import SONG_KEY, listens
from playmart.storage.scratch import materialize

NEIGHBOURS_PER_SHARD = 100_000
PAIRS_PER_BLOCK = 5_000_000
TARGET_BLOCKS = 10

# The total weight of observed pairs relative to the whole matrix, and the L2 regularization per unit of that weight.
# Both are ratios, so they apply to any catalogue size even though the matrix gets sparser as it grows.
OBSERVED_WEIGHT, SHRINKAGE = 0.05, 0.2


def _l2_normalize(vector_col: str) -> Column:
    norm = f"sqrt(aggregate({vector_col}, 0D, (total, x) -> total + double(x) * x))"
    return expr(
        f"zip_with({vector_col}, array_repeat({norm}, size({vector_col})), (x, n) -> nvl(try_divide(x, n), 0))"
    )


def _block_count(pair_count: int) -> int:
    """Choose the number of ALS blocks.

    Each iteration shuffles a vector to every block containing a neighbour, so use few unless memory requires more.
    """
    return max(
        min(1 + math.isqrt(pair_count // 20_000), TARGET_BLOCKS),
        1 + pair_count // PAIRS_PER_BLOCK,
    )


def _total(vector_col: str, dimensions: int) -> Column:
    return expr(
        f"array({', '.join(f'sum(get({vector_col}, {index}))' for index in range(dimensions))}) AS total"
    )


def _code(attempt: int) -> Column:
    return xxhash64(*SONG_KEY, *([lit(attempt)] if attempt else []))


def _collision_free_hash(songs: DataFrame) -> Column:
    """Return a hash verified to be unique across `songs`, as a surrogate key that listens can derive without a join."""
    return next(
        key
        for key in map(_code, count())
        if songs.groupBy(key).count().filter("count > 1").isEmpty()
    )


def _count_adjacent_pairs(events: DataFrame, song_hash: Column) -> DataFrame:
    """Count how many `times` two songs are played consecutively, with one row per unordered pair."""
    transitions = moves(events.withColumn("code", song_hash), "code")
    pairs = transitions.groupBy(
        expr("least(code, next_code) AS one"),
        expr("greatest(code, next_code) AS other"),
    )
    return pairs.agg(expr("sum(transition_count) AS times"))


def _fit_song_vectors(
    events: DataFrame,
    played_songs: DataFrame,
    dimensions: int,
    iterations: int,
    neighbours_per_shard: int,
) -> DataFrame:
    """Fit vectors for the `played_songs` that have at least one neighbour."""
    song_hash = _collision_free_hash(played_songs)
    pairs = materialize(_count_adjacent_pairs(events, song_hash))

    degree_aggs = [
        expr("count(*) AS neighbour_count"),
        expr(f"ceil(count(*) / {neighbours_per_shard}) AS shards"),
    ]
    degrees = (
        pairs.selectExpr("explode(array(one, other)) AS code")
        .groupBy("code")
        .agg(*degree_aggs)
    )
    ordered = OrderedGroups.of(
        materialize(played_songs.withColumn("code", song_hash).join(degrees, "code")),
        [],
        SONG_KEY,
    )
    songs = materialize(ordered.with_running_sum("last_row", col("shards")).rows)
    row_count, pair_count = songs.selectExpr(
        "sum(shards)", "sum(neighbour_count)"
    ).first()
    if not pair_count:
        return songs.selectExpr(
            *SONG_KEY, "neighbour_count", "cast(array() AS array<double>) AS vector"
        )

    def with_matrix_index(
        df: DataFrame, song_col: str, neighbour_col: str, output_col: str
    ) -> DataFrame:
        joined = lookup_join(
            df,
            songs.selectExpr(f"code AS {song_col}", "last_row", "shards"),
            [song_col],
            sampled=pairs,
        )
        return joined.selectExpr(
            "* EXCEPT (last_row, shards)",
            f"last_row - pmod({neighbour_col}, shards) AS {output_col}",
        )

    indexed_pairs = with_matrix_index(
        with_matrix_index(pairs, "one", "other", "a"), "other", "one", "b"
    )
    half_matrix = materialize(indexed_pairs.select("a", "b", "times"))
    ratings = half_matrix.selectExpr(
        "stack(2, a, b, b, a) AS (user, item)", "log2(1 + times) AS rating"
    )
    confidence = OBSERVED_WEIGHT * row_count**2 / pair_count
    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=confidence,
        seed=1,
    )
    model = (
        als.setRegParam(SHRINKAGE * (1 + confidence))
        .setNumBlocks(_block_count(pair_count))
        .fit(ratings)
    )

    shard_ids = songs.filter("shards > 1").selectExpr(
        "last_row", "explode(sequence(last_row - shards + 1, last_row)) AS id"
    )
    factors = lookup_join(
        model.userFactors.unionByName(model.itemFactors), shard_ids, ["id"], "left"
    )
    song_factors = songs.join(
        factors.selectExpr("nvl(last_row, id) AS last_row", "features"), "last_row"
    )
    per_song = song_factors.withColumn("part", _l2_normalize("features")).groupBy(
        "last_row", *SONG_KEY, "neighbour_count"
    )
    summed = per_song.agg(_total("part", dimensions))
    return materialize(
        summed.select(
            *SONG_KEY, "neighbour_count", _l2_normalize("total").alias("vector")
        )
    )


def song_vectors(
    events: DataFrame,
    dimensions: int = 16,
    iterations: int = 6,
    neighbours_per_shard: int = NEIGHBOURS_PER_SHARD,
) -> DataFrame:
    """Return a unit-length `vector` for each song listened to, so that dot products are cosine similarities.

    Implicit ALS factorizes the co-occurrence matrix of consecutively played songs, so songs with similar neighbours
    get similar vectors. Unlike Word2Vec, this keeps the model distributed across the cluster. A popular song with very
    many neighbours is sharded across several matrix rows, whose vectors are averaged.

    A song with a `neighbour_count` of 0 falls back to the mean direction of its artist's other songs, then to that of
    all songs, and finally, if no song has a neighbour, to the first basis vector.
    """
    played_songs = materialize(listens(events).select(*SONG_KEY).distinct())
    learned = _fit_song_vectors(
        events, played_songs, dimensions, iterations, neighbours_per_shard
    )
    global_sum = learned.agg(_total("vector", dimensions)).first()[0]
    default_vector = lit(
        global_sum if any(global_sum) else [1.0] + [0.0] * (dimensions - 1)
    )

    cold_start_songs = materialize(played_songs.join(learned, SONG_KEY, "anti"))
    same_artist_songs = prefilter_by_keys(learned, cold_start_songs.select("artist"))
    artist_sums = same_artist_songs.groupBy("artist").agg(_total("vector", dimensions))
    imputed = lookup_join(
        cold_start_songs, artist_sums, ["artist"], "left", measured=same_artist_songs
    )
    imputed = imputed.withColumn("total", coalesce("total", default_vector))
    imputed = imputed.select(
        *SONG_KEY, expr("0L AS neighbour_count"), _l2_normalize("total").alias("vector")
    )
    return learned.unionByName(imputed)
