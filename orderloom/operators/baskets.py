"""Exact co-occurrence counts that avoid expanding very large baskets into pairs.

The operators take `members`: one row per `basket` and `item`, with the basket's `size`. It is read
several times, so it should be materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    struct,
)

from orderloom.operators.joins import skew_safe_join
from orderloom.scratch import materialize
from orderloom.session import get_shuffle_partitions

# Side length of a tile: the square block of item pairs that may share a join key.
TILE_SIZE = 256
# Baskets above this size are counted with bitmasks instead of being expanded into pairs.
LARGE_BASKET_THRESHOLD = 256
# A bigint mask tracks up to this many large baskets. The rest use the tiled self-join.
MASK_BITS = 64


def memberships(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Build `members` from a basket column and an item column, dropping nulls and duplicates."""
    members = (
        df.selectExpr(f"{basket_col} AS basket", f"{item_col} AS item")
        .filter("basket IS NOT NULL AND item IS NOT NULL")
        .distinct()
    )
    return skew_safe_join(
        members, members.groupBy("basket").agg(count("*").alias("size")), "basket"
    )


def find_frequent_pairs(members: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Return the pairs `item` < `partner` that co-occur in at least two baskets.

    `shared` is the co-occurrence count; `item_baskets` and `partner_baskets` are per-item totals.

    Uses prefix filtering, as in set-similarity joins. With baskets ordered by size, only a pair's
    last shared basket can be either item's largest, so the pair is still found if every item skips
    its largest basket. One lookup per candidate then adds back the skipped basket. The largest
    basket overall generates no pairs, and the others only pair items also found in a larger one.

    The lookup and the count share one shuffle. Only pairs that could co-occur more than `tile`
    times are also pre-aggregated.
    """
    item_stats = members.groupBy("item").agg(
        count("*").alias("item_baskets"),
        F.max(struct("size", "basket")).alias("item_last"),
    )
    prefix = skew_safe_join(members.filter("size > 1"), item_stats, "item").filter(
        "basket != item_last.basket"
    )
    prefix = materialize(prefix)
    partners = prefix.toDF(
        *(column.replace("item", "partner") for column in prefix.columns)
    )
    pair_cols = ["item", "partner", "item_baskets", "partner_baskets"]
    membership_lookup = members.selectExpr(
        "basket AS skipped", "item AS other", "1 AS also_shared"
    )
    # If both items have the same largest basket, look up the rarer one to avoid a hot key.
    lookup_by_partner = "item_last < partner_last"
    lookup_by_partner += (
        " OR item_last = partner_last AND partner_baskets < item_baskets"
    )
    candidates = _self_join_by_basket(prefix, partners, tile).filter("item < partner")
    candidates = candidates.selectExpr(
        *pair_cols,
        "least(item_last, partner_last).basket AS skipped",
        f"if({lookup_by_partner}, partner, item) AS other",
    )
    may_be_hot = (col("item_baskets") > tile) & (col("partner_baskets") > tile)
    return (
        candidates.filter(~may_be_hot)
        .withColumn("count", lit(1))
        .union(candidates.filter(may_be_hot).groupBy(*candidates.columns).count())
        .join(membership_lookup, ["skipped", "other"], "left")
        .groupBy(*candidates.columns)
        .agg(expr("sum(count) + coalesce(max(also_shared), 0) AS shared"))
        .filter("shared >= 2")
        .select(*pair_cols, "shared")
    )


def count_distinct_partners(
    members: DataFrame, large: int = LARGE_BASKET_THRESHOLD, tile: int = TILE_SIZE
) -> DataFrame:
    """Return each `item` with `partners`, the exact number of other items it shares a basket with.

    Each item gets a bitmask with one bit per large basket that contains it. Two items share a large
    basket if and only if their masks overlap, so those partners are counted per mask and a huge
    basket reduces to one count. The remaining baskets add the partners that the masks miss.
    """
    large_baskets = (
        members.filter(col("size") > large).select("size", "basket").distinct()
    )
    large_baskets = [
        row.basket
        for row in large_baskets.orderBy(desc("size"), "basket").take(MASK_BITS)
    ]
    if large_baskets:
        bit_index = array_position(lit(large_baskets), col("basket")).cast("int") - 1
        masks = materialize(
            members.withColumn("bit_no", bit_index)
            .filter("bit_no >= 0")
            .groupBy("item")
            .agg(expr("bit_or(shiftleft(1L, bit_no)) AS mask"))
        )
        remaining_members = skew_safe_join(
            members.filter(~col("basket").isin(large_baskets)), masks, "item", "left"
        )
        partner_counts = _count_partners_outside_mask(
            remaining_members.fillna(0, "mask"), tile
        )
        partner_counts = partner_counts.unionByName(
            _count_partners_by_mask(masks, tile)
        )
    else:
        partner_counts = _count_partners_outside_mask(
            members.withColumn("mask", lit(0)), tile
        )
    return partner_counts.groupBy("item").agg((F.sum("reached") - 1).alias("partners"))


def _count_partners_by_mask(masks: DataFrame, tile: int) -> DataFrame:
    """For each item, count the items whose masks overlap its own, including itself."""
    set_bits = expr(f"filter(sequence(0, {MASK_BITS - 1}), n -> bit_get(mask, n) = 1)")
    mask_counts = masks.groupBy("mask").count().withColumn("basket", explode(set_bits))
    item_masks = mask_counts.selectExpr("basket", "mask AS item")
    partner_masks = mask_counts.selectExpr("basket", "mask AS partner", "count")
    partner_counts = (
        _self_join_by_basket(item_masks, partner_masks, tile)
        .selectExpr("item AS mask", "partner", "count")
        .distinct()
        .groupBy("mask")
        .agg(F.sum("count").alias("reached"))
    )
    return skew_safe_join(masks, partner_counts, "mask").drop("mask")


def _count_partners_outside_mask(members: DataFrame, tile: int) -> DataFrame:
    """For each item, count the distinct items in its baskets whose masks don't overlap its own."""
    partners = members.selectExpr("basket", "item AS partner", "mask AS partner_mask")
    return (
        _self_join_by_basket(members, partners, tile)
        .filter("mask & partner_mask = 0")
        .groupBy("item")
        .agg(count_distinct("partner").alias("reached"))
    )


def _self_join_by_basket(items: DataFrame, partners: DataFrame, tile: int) -> DataFrame:
    """Join two views of the same members on basket, tiling large baskets across tasks."""
    large_baskets = items.groupBy("basket").count().filter(col("count") > tile)
    # Materialize so Spark sees how few baskets are large and can avoid shuffling both sides.
    tile_counts = materialize(
        large_baskets.selectExpr("basket", f"ceil(count / {tile}) AS tiles")
    )

    def assign_tiles(
        df: DataFrame, hash_col: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return skew_safe_join(
            df.drop("size"), tile_counts, "basket", "left"
        ).selectExpr(
            "* EXCEPT (tiles)",
            f"pmod(hash({hash_col}), coalesce(tiles, 1)) AS {hashed_axis}",
            f"explode(sequence(0, coalesce(tiles, 1) - 1)) AS {replicated_axis}",
        )

    join_keys = ["basket", "tile_row", "tile_column"]
    # Fix the partition count, since AQE would size partitions by the join's small input.
    left = assign_tiles(items, "item", "tile_row", "tile_column")
    left = left.repartition(get_shuffle_partitions(items.sparkSession), *join_keys)
    return left.join(
        assign_tiles(partners, "partner", "tile_column", "tile_row"), join_keys
    )
