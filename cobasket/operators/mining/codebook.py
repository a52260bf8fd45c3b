"""Dictionary encoding for items, so that the expensive passes sort, hash and shuffle plain longs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
)

from cobasket.operators.neighbourhoods import with_neighbourhood
from cobasket.plans.limits import (
    MAX_BROADCAST_BYTES,
    POPULAR_ITEM_ROWS,
    MAX_ROWS_PER_KEY,
)
from cobasket.plans.partitioning import collect_by
from cobasket.plans.scratch import materialize, snapshot

# A code's high bits hold log2 of the item's row count, which orders codes from rare to popular
# without a global sort. The low bits hold a unique row id, for up to 2**24 partitions.
_MAGNITUDE_SHIFT = 57

# Maximum items per block. Blocks shrink when a task would otherwise get too few of them.
_BLOCK_ITEMS = 4096
_BLOCKS_PER_TASK = 32

# Page lookups are linear scans, so pages are smaller than blocks.
_PAGE_ITEMS = 256

# Spread over many tasks, this few items give blocks too small to justify the ordering shuffle.
_FEW_ITEMS = 2048

# Finding neighbourhoods costs two extra passes, worthwhile above this multiple of MAX_ROWS_PER_KEY.
_LONG_INPUT = 20

# Estimated broadcast size in bytes of the items with at least 1, 2, 4, ... rows.
_BYTES_BY_MAGNITUDE = ", ".join(
    f"coalesce(sum(if(count >= {2**magnitude}, 96 + octet_length(string(item)), 0)), 0)"
    for magnitude in range(21)
)


def salt_count(code: Column | str, rows_per_salt: int) -> Column:
    """Return the number of salts an item needs for at most about ``rows_per_salt`` rows each."""
    return ceil(F.pow(lit(2), shiftright(code, _MAGNITUDE_SHIFT) + 1) / rows_per_salt)


@dataclass(frozen=True)
class Codebook:
    """A materialized ``(item, code)`` table of ``size`` items, which occur in ``pair_rows`` rows.

    Codes at or above ``popular_from`` belong to popular items; ``rare_items`` counts the others.
    ``has_blocks`` indicates whether related items have adjacent codes. Codes at or above
    ``broadcast_from`` fit within the broadcast limit; it is ``None`` if none fit.
    """

    table: DataFrame
    size: int
    popular_from: int
    pair_rows: int
    rare_items: int
    has_blocks: bool
    broadcast_from: int | None

    @classmethod
    def build(
        cls,
        pairs: DataFrame,
        min_rows: int = 1,
        among: DataFrame | None = None,
        related_together: bool = False,
    ) -> Codebook:
        """Assign codes to items with at least ``min_rows`` rows, restricted to ``among`` if given.

        Row counts include duplicates, which gives an upper bound on support without shuffling the
        pairs themselves. With ``related_together``, large codebooks are ordered by the MinHash of
        each item's baskets, so items that share more baskets are more likely to share a
        :meth:`block`. For large inputs, these groups are in turn ordered by neighbourhood.
        """
        min_hash = (
            [F.min(F.hash("basket")).alias("least_hash")] if related_together else []
        )
        counts = pairs.groupBy("item").agg(count("*").alias("count"), *min_hash)
        counts = counts.filter(col("count") >= min_rows)
        if among is not None:
            counts = counts.join(among, "item", "left_semi")
        magnitude = shiftleft(length(F.bin("count")).cast("long") - 1, _MAGNITUDE_SHIFT)
        code = magnitude + monotonically_increasing_id()
        popular_from = (
            POPULAR_ITEM_ROWS.of(pairs).bit_length() - 1
        ) << _MAGNITUDE_SHIFT
        encoded = snapshot(
            counts.withColumn("code", code),
            pair_rows=expr("coalesce(sum(count), 0)"),
            rare_items=expr(f"count_if(code < {popular_from})"),
            sizes=expr(f"concat_ws(' ', {_BYTES_BY_MAGNITUDE})"),
        )
        sizes = map(int, encoded.metrics.pop("sizes").split())
        max_bytes = MAX_BROADCAST_BYTES.of(pairs)
        cutoffs = (
            n << _MAGNITUDE_SHIFT
            for n, size in enumerate(sizes)
            if 0 < size <= max_bytes
        )
        table = encoded.frame.select("item", "code")
        if has_blocks := related_together and encoded.rows > _FEW_ITEMS:
            items = encoded.frame.withColumn("group", col("least_hash"))
            if encoded.metrics["pair_rows"] > _LONG_INPUT * MAX_ROWS_PER_KEY.of(pairs):
                labelled = with_neighbourhood(pairs.select("basket", "item"))
                labels = labelled.filter("neighbourhood IS NOT NULL").groupBy("item")
                items = items.join(
                    labels.agg(F.min("neighbourhood").alias("near")), "item", "left"
                )
                items = items.withColumn("group", coalesce("near", "group"))
            sorted_items = items.repartition("group").sortWithinPartitions(
                "group", "least_hash"
            )
            table = materialize(sorted_items.select("item", code.alias("code")))
            encoded.discard()
        return cls(
            table,
            encoded.rows,
            popular_from,
            has_blocks=has_blocks,
            broadcast_from=next(cutoffs, None),
            **encoded.metrics,
        )

    @property
    def popular_items(self) -> int:
        """The number of popular items."""
        return self.size - self.rare_items

    def is_rare_leader(self, code: Column, size: int) -> Column:
        """Check that ``code``, the rarest in an itemset of ``size`` items, is not a popular item.

        Returns a literal when the result is constant, so Spark can prune the unused branch.
        """
        if not self.rare_items or self.popular_items < size:
            return lit(self.rare_items > 0)
        return code < self.popular_from

    def block(self, code: Column | str, tasks: int) -> Column:
        """Return the block of ``code``: a range of consecutive ids, sized to spread over ``tasks``."""
        block_size = max(
            1, min(_BLOCK_ITEMS, self.rare_items // (_BLOCKS_PER_TASK * tasks))
        )
        return call_function(
            "div", pmod(code, lit(2**_MAGNITUDE_SHIFT)), lit(block_size)
        )

    def with_values(
        self, rows: DataFrame, values: DataFrame, **codes: str
    ) -> DataFrame:
        """Replace code columns with structs looked up in the ``(code, ...)`` table ``values``.

        ``codes`` maps each output column name to the code column it replaces. The join key is the
        page, a range of consecutive ids, rather than the code. This keeps rows for related items
        co-located, so they compress well and can be pruned as a group.
        """

        def get_page_and_slot(code: str) -> tuple[Column, Column]:
            page_id = call_function(
                "div", pmod(code, 2**_MAGNITUDE_SHIFT), lit(_PAGE_ITEMS)
            )
            # A popular item occurs in enough rows to get a dedicated page.
            page = when(col(code) < self.popular_from, page_id).otherwise(
                -1 - col(code)
            )
            return page.alias("page"), pmod(code, _PAGE_ITEMS).cast("int")

        page, slot = get_page_and_slot("code")
        entries = collect_list(struct(slot, struct(*values.drop("code").columns)))
        slots = map_from_entries(entries).alias("slots")
        pages = materialize(
            collect_by(values.select("*", page), ["page"], slots, rows=self.size)
        )
        for name, code in codes.items():
            page, slot = get_page_and_slot(code)
            joined = (
                rows.select("*", page, slot.alias("slot"))
                .drop(code)
                .join(pages, "page")
            )
            # Without the explode, a downstream filter would repeat the lookup for each reference.
            value = expr("explode(array(slots[slot]))")
            rows = joined.withColumn(name, value).drop("page", "slot", "slots")
        return rows

    def encode_pairs(self, pairs: DataFrame, *extra_cols: str) -> DataFrame:
        """Replace each item with its code, dropping items that are not in the codebook.

        The most frequent items use a broadcast join, so only the rows of rarer items are shuffled
        and hot items cannot skew a partition.
        """
        columns = ["basket", col("code").alias("item"), *extra_cols]
        if self.broadcast_from is None:
            return pairs.join(self.table, "item").select(columns)
        is_common = col("code") >= self.broadcast_from
        joined = pairs.join(broadcast(self.table.filter(is_common)), "item", "left")
        common = joined.filter("code IS NOT NULL").select(columns)
        if self.broadcast_from == 0:
            return common
        rare = joined.filter("code IS NULL").drop("code")
        return common.union(
            rare.join(self.table.filter(~is_common), "item").select(columns)
        )

    def encode_itemsets(self, itemsets: DataFrame) -> DataFrame:
        """Return ``(itemset, codes)``, in matching order, per distinct, fully encodable itemset."""
        return (
            itemsets.select("itemset", explode("itemset").alias("item"))
            .join(self.table, "item")
            .groupBy("itemset")
            .agg(sort_array(collect_set(struct("item", "code")))["code"].alias("codes"))
            .filter(F.size("codes") == F.size("itemset"))
        )

    def decode(self, counts: DataFrame) -> DataFrame:
        """Decode ``(codes, support)`` rows into itemsets."""
        items = counts.withColumn("code", explode("codes")).join(self.table, "code")
        itemset = sort_array(collect_list("item")).alias("itemset")
        decoded = collect_by(items, ["codes", "support"], itemset)
        return decoded.select(F.size("codes").alias("k"), "itemset", "support")
