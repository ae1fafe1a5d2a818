"""Partition sets into tiles of bounded size and choose the tiles to compare each set against.

``prefixes_df`` has one row of ``node``, ``tile`` and ``shingle`` per shingle in a set's prefix.
Similar sets share at least one prefix shingle. An assignment is a row of ``node``, ``tile`` and the
candidate ``tiles`` that one shingle generates for that set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fillbook.llm.ordering import with_exclusive_prefix_sum
from fillbook.operators.relational import lookup_join


def build_tiled_prefixes(ranked_df: DataFrame, tile_weight: int) -> DataFrame:
    """Order the sets by ``locality``, split them into tiles by ``weight`` and explode prefixes."""
    offsets_df = with_exclusive_prefix_sum(
        ranked_df.select("node", "locality", "weight", "prefix"),
        ["locality", "node"],
        F.col("weight"),
        "before",
    )
    tile = F.call_function("div", F.col("before"), F.lit(tile_weight))
    return offsets_df.select(
        "node", tile.alias("tile"), F.explode("prefix").alias("shingle")
    )


def assign_all_tile_pairs(prefixes_df: DataFrame) -> DataFrame:
    """Pair each set with every tile that shares one of its prefix shingles."""
    return lookup_join(
        prefixes_df,
        prefixes_df.groupBy("shingle").agg(_collect_tiles()),
        ["shingle"],
        "inner",
    )


def assign_nearest_tile_pairs(prefixes_df: DataFrame, window_radius: int) -> DataFrame:
    """Pair each set with its own tile and, per shingle, the ``window_radius`` nearest on each side.

    This covers all tiles containing a shingle, unless it is in :func:`find_shingles_beyond_reach`.
    """
    neighbor_window = (
        Window.partitionBy("shingle")
        .orderBy("tile")
        .rowsBetween(-window_radius, window_radius)
    )
    shingle_tiles_df = prefixes_df.select("shingle", "tile").distinct()
    nearest_tiles_df = shingle_tiles_df.withColumn(
        "tiles", F.collect_list("tile").over(neighbor_window)
    )
    return lookup_join(prefixes_df, nearest_tiles_df, ["shingle", "tile"], "inner")


def find_shingles_beyond_reach(prefixes_df: DataFrame, window_radius: int) -> DataFrame:
    """Return shingles in too many tiles for :func:`assign_nearest_tile_pairs` to pair them all."""
    tile_counts_df = prefixes_df.groupBy("shingle").agg(
        F.count_distinct("tile").alias("spread")
    )
    return tile_counts_df.where(F.col("spread") > window_radius + 1).select("shingle")


def assign_cross_component_tile_pairs(
    prefixes_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Assign tile pairs covering all sets that share a shingle but not yet a component ``root``.

    In any such pair, at least one set is outside the shingle's largest component. These outside
    sets are paired with every tile containing the shingle, and the rest only with their tiles.
    """
    with_roots_df = lookup_join(prefixes_df, roots_df, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    component_sizes_df = with_roots_df.groupBy("shingle", "root").count()
    largest_component_df = component_sizes_df.groupBy("shingle").agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    flagged_df = lookup_join(
        with_roots_df, largest_component_df, ["shingle"], "inner"
    ).select(
        "node", "tile", "shingle", (F.col("root") != F.col("main")).alias("outsider")
    )
    join_flags = F.explode(
        F.when(F.col("outsider"), F.lit([True, False])).otherwise(F.lit([True]))
    )
    candidate_tiles_df = (
        flagged_df.withColumn("outsider", join_flags)
        .groupBy("shingle", "outsider")
        .agg(_collect_tiles())
    )
    return lookup_join(flagged_df, candidate_tiles_df, ["shingle", "outsider"], "inner")


def group_by_tile_pair(ranked_df: DataFrame, assignments_df: DataFrame) -> GroupedData:
    """Group the sets by tile pair, deduplicating assignments so a set appears once per group."""
    partners_df = assignments_df.groupBy("node", "tile").agg(
        F.array_distinct(F.flatten(F.collect_set("tiles"))).alias("partners")
    )
    return (
        ranked_df.join(partners_df, "node")
        .withColumn("partner", F.explode("partners"))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .drop("prefix", "weight", "partners", "partner")
        .groupBy("low", "high")
    )


def _collect_tiles() -> Column:
    return F.sort_array(F.collect_set("tile")).alias("tiles")
