"""Top-k neighbors per item when all items fall into a few hundred baskets, as with placeholder guests.

Nearly every item pair then shares a basket, so pairs must never be shuffled. Instead, each item's baskets are encoded
as a bitmask, and pairs are scored in the join stage and pruned unless they reach a threshold (``bar``) that enough
other partners are known to reach. The threshold comes from progressively larger samples of the item's first basket.
It is only an optimization: the final pass scans every basket in full.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    stack,
    struct,
    when,
    xxhash64,
)

from stayflow.operators.joins import lookup, tiled_join
from stayflow.operators.ranking import number_rows, top_k_per_group
from stayflow.scratch import materialize

_WORD_BITS = 64
_TILE_ROWS = 8192
# The first threshold uses a sample of about this many partners, and each later sample grows by this factor.
_GROWTH_FACTOR = 32


class BasketMasks:
    """Bitmasks built from distinct ``(basket, item)`` rows and each ``basket``'s ``count``. Requires few baskets.

    Attributes:
        masks: Each ``item`` with its ``signature``, a struct of 64-bit words.
    """

    def __init__(self, basket_items: DataFrame, basket_sizes: DataFrame) -> None:
        n_baskets, self._largest = basket_sizes.agg(count("*"), F.max("count")).first()
        self._words = [f"word_{index}" for index in range(-(-n_baskets // _WORD_BITS))]
        bits = number_rows(basket_sizes, ["count", "basket"], "bit").selectExpr(
            "basket", "int(bit - 1) AS bit", "count"
        )
        item_bits = lookup(
            basket_items.select("basket", "item"),
            materialize(bits),
            ["basket"],
            "inner",
            frequency="count",
        )
        words = [
            expr(
                f"bit_or(IF(bit DIV {_WORD_BITS} = {index}, shiftleft(1L, bit), 0L)) AS {word}"
            )
            for index, word in enumerate(self._words)
        ]
        baskets = expr("sort_array(collect_list(struct(bit, count))) AS baskets")
        self._items = materialize(
            item_bits.groupBy("item").agg(struct(*words).alias("signature"), baskets)
        )
        self.masks = self._items.drop("baskets")

    def in_common(self, left_mask: str, right_mask: str) -> Column:
        """Count the baskets set in both masks, or return 0 if either is null."""
        counts = (
            expr(f"bit_count({left_mask}.{word} & {right_mask}.{word})")
            for word in self._words
        )
        return coalesce(reduce(add, counts), lit(0))

    def closest(
        self, k: int, targets: DataFrame | None, score: Column | None
    ) -> DataFrame:
        """Return candidate ``item``, ``partner`` and ``shared`` rows that include each item's top ``k`` partners.

        Partners are ranked as in ``Overlaps.nearest``. A pair may appear more than once; for the top ``k`` partners,
        the maximum ``shared`` count is exact.
        """
        negated_score = lit(0) if score is None else -score
        distance = struct(
            negated_score.alias("score"), expr("-shared AS fewer"), "partner"
        )
        items = (
            self._items
            if targets is None
            else self._items.join(targets, "item", "left_semi")
        )
        members = self._items.selectExpr(
            "item AS partner", *self._flat_words("other_"), "inline(baskets)"
        )
        shared_count = expr(
            " + ".join(f"bit_count(own_{word} & other_{word})" for word in self._words)
        )

        def find_top_partners(queries: DataFrame, partners: DataFrame) -> DataFrame:
            queries = queries.selectExpr("*", *self._flat_words("own_")).drop(
                "signature"
            )
            pairs = tiled_join(queries, partners.drop("count"), ["bit"], _TILE_ROWS)
            # Wrap the count in a generator so Spark does not recompute it for every reference in the filter.
            scored = pairs.withColumn("shared", stack(lit(1), shared_count))
            if "bar" in queries.columns:
                may_qualify = (
                    expr("-shared <= bar.fewer")
                    if score is None
                    else negated_score <= col("bar.score")
                )
                scored = scored.where(
                    when(isnull("bar"), True).when(may_qualify, distance <= col("bar"))
                )
            candidates = scored.select("item", "bit", distance.alias("distance"))
            # Keep one extra row, because each item also matches itself.
            return top_k_per_group(candidates, ["item", "bit"], ["distance"], k + 1)

        with_threshold, sample_size = items, 1
        while sample_size < self._largest:
            sample_size *= _GROWTH_FACTOR
            sample = members.where(
                pmod(xxhash64("partner"), col("count")) < sample_size
            )
            nearest = find_top_partners(
                with_threshold.withColumn("bit", expr("baskets[0].bit")).drop(
                    "baskets"
                ),
                sample,
            )
            thresholds = nearest.where(col("rank") > k).selectExpr(
                "item", "distance AS bar"
            )
            with_threshold = materialize(items.join(thresholds, "item", "left"))
        nearest = find_top_partners(
            self._from_each_basket(with_threshold, by_count=score is None), members
        )
        return nearest.selectExpr(
            "item", "distance.partner", "-distance.fewer AS shared"
        ).where("item != partner")

    def _flat_words(self, prefix: str) -> list[str]:
        """Flatten ``signature`` into non-nullable word columns, for which Spark generates the most efficient code."""
        return [
            f"coalesce(signature.{word}, 0L) AS {prefix}{word}" for word in self._words
        ]

    def _from_each_basket(self, items: DataFrame, by_count: bool) -> DataFrame:
        """Explode each item to one row per basket, clearing the bits of earlier baskets from its mask.

        A pair therefore gets its full count only in its first shared basket, and rarely passes the threshold again.
        """
        exploded = items.select("*", posexplode("baskets.bit").alias("place", "bit"))
        if by_count:
            exploded = exploded.where(
                "bar IS NULL OR size(baskets) - place >= -bar.fewer"
            )
        words = [
            expr(
                f"signature.{word} & CASE WHEN bit DIV {_WORD_BITS} < {index} THEN -1L "
                f"WHEN bit DIV {_WORD_BITS} = {index} THEN shiftleft(-1L, bit) ELSE 0L END AS {word}"
            )
            for index, word in enumerate(self._words)
        ]
        return exploded.select("item", struct(*words).alias("signature"), "bar", "bit")
