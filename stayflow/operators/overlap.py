"""Exact item co-occurrence counts over skewed baskets, where one basket may contain nearly every item.

Enumerating the pairs in a basket is quadratic in its size, so it is done only for *small* baskets. No basket is
dropped or truncated; *large* baskets are handled as follows:

* An item's *signature* is the set of large baskets that contain it. The number of large baskets two items share is the
  size of the intersection of their signatures.
* Items that co-occur only in large baskets are found by joining on signature subsets. All items with a given subset
  share at least those baskets, so only the first few in tie-break order are candidates for top partners.
* A *hub* is an item in too many large baskets to enumerate the subsets. It is matched against those baskets directly
  with a tiled join, which takes one pass over them.
* When hubs are common and large baskets are few, top partners are computed with ``BasketMasks`` instead.
"""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import IntegralType

from stayflow.operators.basket_masks import BasketMasks
from stayflow.operators.joins import lookup, repartition_before_explode, tiled_join
from stayflow.operators.partner_lists import top_partner_candidates
from stayflow.operators.ranking import top_k_per_group
from stayflow.scratch import materialize


class OverlapThresholds(NamedTuple):
    """Thresholds for choosing a counting strategy. They affect performance only, not results.

    Attributes:
        small_basket: Maximum number of rows in a small basket.
        signature: Maximum number of large baskets in a signature; an item in more is a hub.
        negligible_pairs: Maximum total number of pairs in large baskets for which direct enumeration is cheapest.
        mask_bits: Maximum number of large baskets that a bitmask can represent.
        busy_item: Maximum number of baskets an item can be in and still have its partners counted in one task.
    """

    small_basket: int = 64
    signature: int = 6
    negligible_pairs: int = 1_000_000
    mask_bits: int = 1024
    busy_item: int = 1024


# Approximate cost of shuffling a pair, relative to scoring one with bitmasks.
_PAIR_ENUMERATION_COST = 20


def _intersection_size(signature: str, other: str) -> Column:
    return greatest(size(array_intersect(signature, other)), lit(0))


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    """Sum each pair's ``listed`` counts and add its signature overlap once, as ``signed`` may repeat across rows."""
    return pairs.groupBy("item", "partner").agg(
        (F.sum("listed") + F.max("signed")).alias("shared")
    )


def _flag_hub_items(links: DataFrame, max_signature_size: int) -> DataFrame:
    hubs = materialize(
        links.groupBy("item").count().where(col("count") > max_signature_size)
    )
    return materialize(
        lookup(links, hubs, ["item"]).select(
            "basket", "item", isnotnull("count").alias("is_hub")
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row of ``pairs`` both unchanged and with ``item`` and ``partner`` swapped, in a single pass."""
    both_directions = (
        "inline(array(struct(item, partner), struct(partner AS item, item AS partner)))"
    )
    return pairs.selectExpr(
        both_directions,
        *(name for name in pairs.columns if name not in ("item", "partner")),
    )


class Overlaps:
    """Co-occurrence queries over non-null ``(basket, item)`` rows. Materialize the input, as it is read repeatedly.

    Rows must be distinct unless ``may_repeat`` is set. Results have the columns ``item``, ``partner`` and ``shared``.
    Items can be of any orderable type, including structs.
    """

    def __init__(
        self,
        links: DataFrame,
        thresholds: OverlapThresholds = OverlapThresholds(),
        may_repeat: bool = False,
    ) -> None:
        self._links = links.toDF("basket", "item")
        large = materialize(
            self._links.groupBy("basket")
            .count()
            .where(col("count") > thresholds.small_basket)
        )
        (n_pairs,) = large.selectExpr("coalesce(sum(pow(count, 2)), 0)").first()
        self._limits = thresholds
        self._large_baskets = None
        if n_pairs > thresholds.negligible_pairs:
            self._large_baskets = large
            if may_repeat:
                self._links = materialize(self._links.distinct())
            self._large_links = _flag_hub_items(
                self._large(self._links, "left_semi"), thresholds.signature
            )
            signature = sort_array(collect_list("basket")).alias("signature")
            self._signatures = materialize(
                self._large_links.where("NOT is_hub").groupBy("item").agg(signature)
            )

    def nearest(
        self, top_n: int, targets: DataFrame | None = None, score: Column | None = None
    ) -> DataFrame:
        """Return candidate pairs that include the ``top_n`` partners of every item, or of single-column ``targets``.

        Partners are ranked by ``score``, if given, then by ``shared``, with ties broken by the smaller ID. A partner
        with a smaller ID and at least as many shared baskets must never score lower. Counts are exact for the top
        partners.
        """
        targets = None if targets is None else targets.toDF("item")
        if masks := self._masks:
            closest = masks.closest(top_n, targets, score).selectExpr(
                "item", "partner", "0", "shared"
            )
            return _sum_pair_counts(
                self._small_meetings(targets, masks.masks, masks.in_common).union(
                    closest
                )
            )

        if (
            targets is None
            and score is None
            and isinstance(self._links.schema["item"].dataType, IntegralType)
        ):
            return self._nearest_from_lists(top_n)

        pairs = self._listed_meetings(targets)
        pairs = pairs.where("item < partner") if targets is None else pairs
        if self._large_baskets is not None:
            pair_cols = (
                ["least(item, partner)", "greatest(item, partner)"]
                if targets is None
                else ["item", "partner"]
            )
            pairs = pairs.union(
                self._leader_meetings(top_n, targets).selectExpr(
                    *pair_cols, "listed", "signed"
                )
            )
        return (
            symmetrize_pairs(_sum_pair_counts(pairs))
            if targets is None
            else _sum_pair_counts(pairs)
        )

    def at_least(self, min_shared: int) -> DataFrame:
        """Return one row per pair that shares at least ``min_shared`` baskets, with ``item < partner``."""
        pairs = self._listed_meetings(None)
        if self._large_baskets is not None:
            # Any pair with a common subset of this size meets the threshold.
            subsets = self._subsets().where(size("subset") == min_shared)
            matches = tiled_join(
                subsets,
                subsets.toDF("partner", "partner_signature", "subset"),
                ["subset"],
            )
            signature_overlap = _intersection_size("signature", "partner_signature")
            pairs = pairs.union(
                matches.select("item", "partner", lit(0), signature_overlap)
            )
        return _sum_pair_counts(pairs.where("item < partner")).where(
            col("shared") >= min_shared
        )

    def _nearest_from_lists(self, top_n: int) -> DataFrame:
        """Compute ``nearest`` for all items by ``shared`` only, shuffling each small basket as one array per item."""
        small_links = (
            self._links
            if self._large_baskets is None
            else self._large(self._links, "left_anti")
        )
        baskets = (
            repartition_before_explode(small_links, ["basket"])
            .groupBy("basket")
            .agg(collect_set("item").alias("partners"))
        )
        lists = baskets.where(size("partners") > 1).selectExpr(
            "explode(partners) AS item", "partners", "0 AS signed"
        )
        hot_items = (
            self._links.groupBy("item")
            .count()
            .where(col("count") > self._limits.busy_item)
            .select("item")
        )
        max_pairs = self._links.count() * self._limits.small_basket
        if self._large_baskets is not None:
            with_signatures = lookup(small_links, self._signatures, ["item"], "inner")
            pairs = _generate_basket_pairs(
                with_signatures,
                None,
                _intersection_size("one.signature", "other.signature"),
            )
            large_pairs = self._hub_meetings(None).union(
                self._leader_meetings(top_n, None)
            )
            lists = lists.union(
                pairs.where("signed > 0")
                .union(large_pairs)
                .select("item", array("partner"), "signed")
            )
            hot_items = hot_items.union(
                self._large_links.where("is_hub").select("item")
            ).distinct()
            *_, n_hub_pairs = self._large_sizes
            max_pairs += 2 * int(n_hub_pairs)
        return top_partner_candidates(lists, materialize(hot_items), top_n, max_pairs)

    @cached_property
    def _large_sizes(self) -> tuple[int, float, float]:
        """Counts of large baskets, the pairs in them, and the subset of those pairs whose first item is a hub."""
        sizes = expr("double(count(*)) AS n"), expr("count_if(is_hub) AS hubs")
        baskets = self._large_links.groupBy("basket").agg(*sizes)
        return baskets.selectExpr("count(*)", "sum(n * n)", "sum(n * hubs)").first()

    @cached_property
    def _masks(self) -> BasketMasks | None:
        """Bitmasks of the large baskets, if scoring all their pairs is cheaper than enumerating the hub pairs."""
        if self._large_baskets is None:
            return None
        n_baskets, n_pairs, n_hub_pairs = self._large_sizes
        if (
            n_baskets > self._limits.mask_bits
            or n_hub_pairs * _PAIR_ENUMERATION_COST < n_pairs
        ):
            return None
        return BasketMasks(self._large_links, self._large_baskets)

    def _large(self, links: DataFrame, how: str) -> DataFrame:
        return lookup(links, self._large_baskets, ["basket"], how, frequency="count")

    @staticmethod
    def _only(df: DataFrame, targets: DataFrame | None) -> DataFrame:
        return df if targets is None else lookup(df, targets, ["item"], "left_semi")

    def _subsets(self) -> DataFrame:
        masks = self._signatures.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(signature)) - 1)) AS mask"
        )
        return masks.selectExpr(
            "item",
            "signature",
            "filter(signature, (basket, i) -> getbit(mask, i) = 1) AS subset",
        )

    def _listed_meetings(self, targets: DataFrame | None) -> DataFrame:
        """Return one row per pair and shared small basket, plus one per shared large basket if either item is a hub."""
        if self._large_baskets is None:
            return _generate_basket_pairs(self._links, targets, signed=lit(0))
        return self._small_meetings(
            targets, self._signatures, _intersection_size
        ).union(self._hub_meetings(targets))

    def _hub_meetings(self, targets: DataFrame | None) -> DataFrame:
        """Return the co-occurrences in large baskets where at least one of the two items is a hub."""
        hub_join_key = "explode(if(is_hub, array(true, false), array(true))) AS is_hub"
        partners = self._large_links.selectExpr(
            "basket", "item AS partner", hub_join_key
        )
        hub_pairs = tiled_join(
            self._only(self._large_links, targets), partners, ["basket", "is_hub"]
        )
        return hub_pairs.where("item != partner").selectExpr(
            "item", "partner", "1", "0"
        )

    def _leader_meetings(self, top_n: int, targets: DataFrame | None) -> DataFrame:
        """Pair each item with the lowest-ID items for every subset of its signature."""
        subsets = self._subsets()
        # Take one extra candidate, because the item itself may be among them.
        candidates = top_k_per_group(
            subsets, ["subset"], ["item"], top_n + 1
        ).selectExpr("subset", "item AS partner")
        matches = lookup(
            self._only(subsets, targets), candidates, ["subset"], "inner", ["item"]
        )
        # A candidate for one common subset is also a candidate for every larger one, so the largest match is the full
        # intersection.
        return matches.where("item != partner").selectExpr(
            "item", "partner", "0 AS listed", "size(subset) AS signed"
        )

    def _small_meetings(
        self,
        targets: DataFrame | None,
        signatures: DataFrame,
        overlap_fn: Callable[[str, str], Column],
    ) -> DataFrame:
        small_links = lookup(
            self._large(self._links, "left_anti"), signatures, ["item"]
        )
        return _generate_basket_pairs(
            small_links, targets, signed=overlap_fn("one.signature", "other.signature")
        )


def _generate_basket_pairs(
    links: DataFrame, targets: DataFrame | None, signed: Column
) -> DataFrame:
    """Return one row per ordered item pair in each basket. ``signed`` can reference them as ``one`` and ``other``."""
    if targets is not None:
        links = lookup(links, targets.withColumn("is_target", lit(True)), ["item"])
    item_struct = struct(*(name for name in links.columns if name != "basket"))
    return (
        repartition_before_explode(links, ["basket"])
        .groupBy("basket")
        .agg(collect_set(item_struct).alias("seats"))
        .select(explode("seats").alias("one"), "seats")
        .where("true" if targets is None else "one.is_target")
        .select("one", explode("seats").alias("other"))
        .select(
            "one.item",
            col("other.item").alias("partner"),
            lit(1).alias("listed"),
            signed.alias("signed"),
        )
        .where("item != partner")
    )
