"""Mix sources to target shares of words by dependent rounding.

Every document of a source is due the same number of copies, target size over
source size. Whole copies are certain; the fractions are settled in pairs:
words move at random from one document of a pair to the other until one of
them is due all or none of its copy, which keeps the pair's sum. The document
left over meets those of other blocks one level up, so a source of any size is
settled by a tree of small blocks and only one document a source is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.row_keys import ROW_KEY, keyed
from pricewise.llm.words import WORD
from pricewise.session import checkpoint_root

#: Relative weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: A source is repeated at most so many times.
MOST_COPIES = 3
#: Documents that one block settles.
BLOCK = 64


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size and target from rows with a source and a size.

    Targets share the size of all rows by weight. None exceeds ``most`` times
    its source's size; what is cut off goes to the others by weight. With the
    sources in order of that limit per unit of weight, the limited ones come
    first, and the first source that is not limited sets the level of the rest.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = totals.select(
        "source", "source_size", F.element_at(F.lit(list(weights)), turn + 1).cast("double").alias("_weight"),
        (F.lit(float(most)) * F.col("source_size")).alias("_limit"))
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    rest = lambda column, over: F.sum(column).over(everything) - F.coalesce(F.sum(over).over(before), F.lit(0))
    levelled = ranked.withColumn("_level", rest("source_size", "_limit") / rest("_weight", "_weight"))
    free = F.when(F.col("_limit") / F.col("_weight") >= F.col("_level"), F.col("_limit") / F.col("_weight"))
    level = F.min_by("_level", free).over(everything)
    return levelled.select("source", "source_size", F.least("_limit", level * F.col("_weight")).alias("target"))


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that only the given values decide."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _settle(items: Column) -> Column:
    """Fold a block's documents into those settled and the one left over.

    An item has an order, id, size and due words strictly between 0 and its
    size. ``left`` is null when the last pair was settled together.
    """
    item = "struct<ord:bigint,id:bigint,size:bigint,due:double>"
    settled = "array<struct<ord:bigint,id:bigint,size:bigint,due:double>>"

    def meet(state: Column, b: Column) -> Column:
        a = state["left"]
        up, down = F.least(a["size"] - a["due"], b["due"]), F.least(a["due"], b["size"] - b["due"])
        # Moving `up` to a is as likely as `down` is large, so neither gains on average.
        moved = F.when(_chance(a["ord"], b["ord"], F.lit("pair")) * (up + down) < down, up).otherwise(-down)

        def divide(by: Column) -> Column:
            due_a, due_b = a["due"] + by, b["due"] - by
            whole = lambda due, size: (due <= 1e-6) | (due >= size - 1e-6)
            new = lambda x, due: F.struct(x["ord"].alias("ord"), x["id"].alias("id"), x["size"].alias("size"),
                                          due.alias("due")).cast(item)
            done_a, done_b = whole(due_a, a["size"]), whole(due_b, b["size"])
            return F.struct(
                F.when(done_a & done_b, F.lit(None).cast(item)).when(done_a, new(b, due_b)).otherwise(
                    new(a, due_a)).alias("left"),
                F.concat(state["done"], F.when(done_a & done_b, F.array(new(a, due_a), new(b, due_b))).when(
                    done_a, F.array(new(a, due_a))).otherwise(F.array(new(b, due_b)))).alias("done"))

        met = F.element_at(F.transform(F.array(moved), divide), 1)
        return F.when(a.isNull(), F.struct(b.cast(item).alias("left"), state["done"].alias("done"))).otherwise(met)

    start = F.struct(F.lit(None).cast(item).alias("left"), F.array().cast(settled).alias("done"))
    return F.aggregate(items, start, meet)


def _taken(item: Column) -> Column:
    return item["due"] * 2 > item["size"]


def _round_last(state: Column) -> Column:
    """The documents of a source's last block with ``extra`` 0 or 1.

    The one left over goes to the nearer whole number. Where a settled
    document is closer in size to the words that this adds or loses than they
    are to none, it is settled the other way, so long texts miss the target by little.
    """
    left, done = state["left"], state["done"]
    missed = F.coalesce(F.when(_taken(left), left["size"]).otherwise(0) - left["due"], F.lit(0.0))
    swaps = F.transform(F.filter(done, lambda x: _taken(x) == (missed > 0)), lambda x: F.struct(
        F.abs(F.abs(missed) - x["size"]).alias("off"), x["ord"].alias("ord"), x["id"].alias("id")))
    best = F.array_min(swaps)
    swapped = lambda x: (best["off"] < F.abs(missed)) & (x["ord"] == best["ord"]) & x["id"].eqNullSafe(best["id"])
    return F.transform(F.filter(F.concat(done, F.array(left)), lambda x: x.isNotNull()), lambda x: F.struct(
        x["id"].alias("id"), x["size"].alias("size"),
        (_taken(x) != F.coalesce(swapped(x) & (missed != 0), F.lit(False))).cast("int").alias("extra")))


def draw_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, key: str = "doc_id") -> DataFrame:
    """The column ``key``, size, source_size, target and copies for every row of ``docs``.

    A row's size is its number of words; null and empty texts have size 0 and
    are due whole copies only. The same rows give the same copies on every
    run. Rows that share an id are settled one by one.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    # The text is part of the order, so that rows with the same id, or none, spread over the blocks.
    order = F.xxhash64(F.col("doc_id").cast("bigint"), "text")
    sized = docs.select(F.col(key).cast("bigint").alias("id"), F.col("source").cast("string").alias("source"),
                        size.alias("size"), order.alias("ord")).checkpoint()
    targets = source_targets(sized, weights, most)
    rated = targets.withColumn("_rate", F.when(
        F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0))
    due = sized.join(rated.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    fraction = F.col("_rate") - F.floor("_rate")
    due = due.select("id", "source", "size", "ord", (F.col("size") * fraction).alias("due"))
    open_ = (F.col("due") > 1e-6) & (F.col("due") < F.col("size") - 1e-6)
    extra = F.when((F.col("size") > 0) & (F.col("due") >= F.col("size") - 1e-6), 1).otherwise(0)
    outputs = [due.filter(~open_).select("id", "source", "size", extra.alias("extra"))]

    level = due.filter(open_).select("source", F.struct("ord", "id", "size", "due").alias("item"))
    largest = level.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    depth = 0
    while largest:
        blocks = -(-largest // BLOCK)
        block = F.pmod(F.xxhash64(F.col("item.ord"), F.lit(depth)), F.lit(blocks))
        folded = (level.groupBy("source", block.alias("block"))
                  .agg(_settle(F.sort_array(F.collect_list("item"))).alias("state"))
                  .select("source", "state").checkpoint())
        if blocks == 1:
            outputs.append(folded.select("source", F.explode(_round_last(F.col("state"))).alias("x")).select(
                "x.id", "source", "x.size", "x.extra"))
            break
        settled = folded.select("source", F.explode("state.done").alias("item"))
        outputs.append(settled.select("item.id", "source", "item.size", _taken(F.col("item")).cast("int")))
        level = folded.filter(F.col("state.left").isNotNull()).select("source", F.col("state.left").alias("item"))
        largest, depth = blocks, depth + 1
    drawn = outputs[0]
    for rows in outputs[1:]:
        drawn = drawn.union(rows)
    return drawn.join(rated.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(key), "size", "source_size", "target", (F.floor("_rate") + F.col("extra")).cast("int").alias("copies"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The rows of ``docs``, each as often as it was drawn, with their columns as they are.

    Every row is drawn for itself, whether its id is repeated, null or neither.
    Row keys are left out, as the copies of a row would share one.
    """
    rows = keyed(docs)
    drawn = draw_copies(rows, weights, most, ROW_KEY).filter("copies > 0")
    copies = drawn.select(F.col(ROW_KEY).alias("_key"), F.col("copies").alias("_n"))
    columns = F.struct(*(c for c in docs.columns if c != ROW_KEY)).alias("_row")
    return (rows.select(F.col(ROW_KEY).alias("_key"), columns).join(copies, "_key")
            .select("_row", F.explode(F.array_repeat(F.lit(0), F.col("_n")))).select("_row.*"))
