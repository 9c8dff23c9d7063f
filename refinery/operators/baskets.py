"""Items that the same baskets hold: frequent pairs, and what to offer a basket next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.session import stored_once

BLOCK = 256
#: Baskets of one item that are matched with its similar items by one task.
SHARE = 100_000
#: Sorts an item that a basket holds before all similar ones, whose values are -1 to 0.
OWN = -2.0


def _held(rows: DataFrame, basket: str, item: str) -> DataFrame:
    held = rows.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    return stored_once(held, "baskets")


def _pairs(kept: DataFrame) -> DataFrame:
    """Pairs of items in each basket, with column ``n`` of both items.

    A large basket is cut into blocks of about BLOCK items, and pairs of blocks are
    combined apart from each other."""
    sizes = kept.groupBy("basket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    kept = kept.join(sizes, "basket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    kept = kept.withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    kept = stored_once(kept, "common-items")

    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = kept.select("basket", F.col("own").alias("block_a"), others.alias("block_b"), F.col("item").alias("item_a"), F.col("n").alias("baskets_a"))
    b = kept.select("basket", others.alias("block_a"), F.col("own").alias("block_b"), F.col("item").alias("item_b"), F.col("n").alias("baskets_b"))
    pairs = a.join(b, ["basket", "block_a", "block_b"]).where("item_a < item_b")
    return pairs.groupBy("item_a", "item_b").agg(
        F.count("*").alias("together"), F.max("baskets_a").alias("baskets_a"), F.max("baskets_b").alias("baskets_b")
    )


def frequent_pairs(rows: DataFrame, basket: str, item: str, min_percent: int = 1) -> DataFrame:
    """Pairs of items (``item_a`` < ``item_b``) found together in at least ``min_percent``
    of all baskets: ``together``, ``baskets_a``, ``baskets_b`` (baskets holding each) and
    ``baskets``, the number of all.  Repeats within a basket don't count, and rows
    without a basket or an item are ignored.

    A pair can't be more frequent than its items, so rare items are dropped before
    any pair is made."""
    held = _held(rows, basket, item)
    total = held.select("basket").distinct().count()
    common = held.groupBy("item").agg(F.count("*").alias("n")).where(100 * F.col("n") >= min_percent * total)
    counted = _pairs(held.join(common, "item"))
    return counted.where(100 * F.col("together") >= min_percent * total).withColumn("baskets", F.lit(total).cast("long"))


def _similar(held: DataFrame, counts: DataFrame, min_together: int) -> DataFrame:
    """(item, other, similarity) both ways: baskets with both over baskets with either,
    for pairs that at least ``min_together`` baskets hold.

    Such a pair is also found outside the ``min_together - 1`` largest baskets.  These
    never make pairs; each item carries a bit for each of them that holds it, below its
    number of baskets."""
    sizes = held.groupBy("basket").agg(F.count("*").alias("size"))
    largest = [r.basket for r in sizes.orderBy(F.desc("size"), "basket").take(min_together - 1)]
    bits = sum((F.when(F.col("basket") == b, 1 << k).otherwise(0) for k, b in enumerate(largest)), F.lit(0))
    in_largest = held.where(F.col("basket").isin(largest)).groupBy("item").agg(F.sum(bits).alias("largest"))
    common = counts.where(F.col("n") >= min_together).join(in_largest, "item", "left")
    held_by = (1 << min_together - 1) - 1
    common = common.select("item", (F.col("n") * (held_by + 1) + F.coalesce("largest", F.lit(0))).alias("n"))

    pairs = _pairs(held.where(~F.col("basket").isin(largest)).join(common, "item"))
    both = F.col("together") + F.bit_count(F.col("baskets_a").bitwiseAND(F.col("baskets_b")).bitwiseAND(F.lit(held_by)))
    pairs = pairs.withColumn("together", both).where(F.col("together") >= min_together)
    n = lambda c: F.shiftright(c, min_together - 1)
    similarity = F.col("together") / (n("baskets_a") + n("baskets_b") - F.col("together"))
    ways = F.array(*(F.struct(F.col(a).alias("item"), F.col(b).alias("other")) for a, b in (("item_a", "item_b"), ("item_b", "item_a"))))
    return pairs.select(similarity.alias("similarity"), F.inline(ways))


def _best_new(entries: DataFrame, offers: int) -> DataFrame:
    """The first ``offers`` of each basket's (basket, item, less, other), with the reason
    that is most similar.  An item of the basket itself is an entry with less = OWN."""
    best = entries.groupBy("basket", "other").agg(F.min(F.struct("less", "item")).alias("best")).where(F.col("best.less") > OWN)
    rank = F.row_number().over(Window.partitionBy("basket").orderBy("best.less", "other"))
    return best.withColumn("rank", rank).where(F.col("rank") <= offers)


def next_items(rows: DataFrame, basket: str, item: str, offers: int = 5, min_together: int = 3) -> DataFrame:
    """For each ``basket`` up to ``offers`` items it lacks: ``rank``, ``item``, ``because_of``
    and ``similarity``.

    An item counts as much as its similarity to the most similar item in the basket,
    ``because_of``; ties go to the smaller item.  Of the items similar to one in a basket
    of n, only the first n - 1 + ``offers`` can matter, since at most n - 1 of them are in
    the basket already.  Items in very many baskets are matched by several tasks.

    A basket of up to BLOCK items gets these as one list per item and is settled in one
    place.  The candidates of a larger one are spread over the cluster."""
    held = _held(rows, basket, item)
    counts = held.groupBy("item").agg(F.count("*").alias("n"))
    nearest = Window.partitionBy("item").orderBy("less", "other")
    similar = _similar(held, counts, min_together).select("item", (-F.col("similarity")).alias("less"), "other")
    similar = stored_once(similar.withColumn("place", F.row_number().over(nearest)), "similar-items")
    lists = similar.where(F.col("place") < BLOCK + offers).groupBy("item").agg(F.array_sort(F.collect_list(F.struct("less", "other"))).alias("near"))

    shares = F.ceil(F.col("n") / SHARE).cast("int")
    shared = lambda found: found.join(counts, "item").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("n")
    sizes = held.groupBy("basket").agg(F.count("*").cast("int").alias("size"))
    wanting = held.join(sizes, "basket").join(counts, "item").withColumn("share", F.pmod(F.xxhash64("basket"), shares).cast("int"))
    small, large = wanting.where(F.col("size") <= BLOCK), wanting.where(F.col("size") > BLOCK)

    own = F.struct(F.lit(OWN).alias("less"), F.col("item").alias("other"))
    near = small.join(shared(lists), ["item", "share"]).select("basket", "item", F.slice("near", F.lit(1), F.col("size") - 1 + offers).alias("near"))
    settled = _best_new(near.repartition("basket").select("basket", "item", F.inline(F.concat(F.array(own), "near"))), offers)

    found = large.join(shared(similar), ["item", "share"]).where(F.col("place") < F.col("size") + offers).select("basket", "item", "less", "other")
    spread = _best_new(found.unionByName(large.select("basket", "item", own["less"].alias("less"), own["other"].alias("other"))), offers)
    return settled.unionByName(spread).select(
        F.col("basket").alias(basket), "rank", F.col("other").alias(item), F.col("best.item").alias("because_of"), (-F.col("best.less")).alias("similarity")
    )
