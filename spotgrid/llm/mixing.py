"""Mix sources to target weights by pivotal dependent rounding.

A source's target over its size is the number of copies that each of its
documents should get.  The whole part is given to all.  The rest is a chance
below one: two documents at a time put theirs together until one has a whole
copy or none, and the other goes on with what is left.  Documents meet in small
groups of like size, the groups' leftovers meet in larger groups, and so on, so
that a source's total stays near its target and no task sees a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotgrid.functions.plan import BROADCAST_MAX_ROWS, materialize
from spotgrid.llm.rows import spare_name

WORD = r"[^\x20\x09-\x0D]+"
GROUP_BITS = 7  # about 2 ** GROUP_BITS units meet in one group
MOST_COPIES = 3
LARGE = 0.04  # part of its source from which a document counts as large


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``sources(source, source_size)`` with ``weight`` 1, 2, ... ``cycle``, repeating, in code point order, null last.

    The order is that of a range-partitioned sort: a row's rank is its place in
    its partition plus the rows of the partitions before.
    """
    place = F.monotonically_increasing_id()
    ranked = materialize(sources.orderBy(F.col("source").asc_nulls_last()).withColumn("at", place), "sources")
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before = (
        ranked.groupBy(part.alias("part")).count()
        .withColumn("before", F.sum("count").over(Window.orderBy("part")) - F.col("count"))
        .select("part", "before")
    )
    rank = F.col("before") + F.col("row")
    return (
        ranked.withColumn("part", part).withColumn("row", row).join(F.broadcast(before), "part")
        .select("source", "source_size", (F.pmod(rank, F.lit(cycle)) + 1).cast("double").alias("weight"))
    )


def mix_targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``.

    Targets share the sum of all sizes by weight.  One above ``most`` times its
    source's size stops there and the excess is shared again by weight, until
    none is above.
    """
    sources = materialize(sources, "weights")
    cap = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, stopped = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) > cap
        n, held, weight = sources.agg(
            F.count_if(over), F.sum(F.when(over, cap).otherwise(0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == stopped or not weight:
            break
        level, stopped = (total - held) / weight, n
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))


def _meet(units: Column) -> Column:
    """Fold units ``(p, u)`` two by two.

    Gives ``ones``, the places of units that got a whole copy, and ``at`` and
    ``p``, the place and chance of the unit left over (-1 and 0 if none).
    """
    start = F.struct(F.lit(-1).alias("at"), F.lit(0.0).alias("p"), F.array().cast("array<int>").alias("ones"))

    def step(acc: Column, x: Column) -> Column:
        both = acc["p"] + x["p"]
        short = both < 1
        ahead = x["u"] < F.when(short, F.try_divide(acc["p"], both)).otherwise((1 - x["p"]) / (2 - both))
        up, down = F.when(ahead, acc["at"]).otherwise(x["i"]), F.when(ahead, x["i"]).otherwise(acc["at"])
        return F.struct(
            F.when(short, up).otherwise(down).alias("at"),
            F.when(short, both).otherwise(both - 1).alias("p"),
            F.when(short, acc["ones"]).otherwise(F.concat(acc["ones"], F.array(up))).alias("ones"),
        )

    placed = F.transform(units, lambda x, i: F.struct(i.alias("i"), x["p"].alias("p"), x["u"].alias("u")))
    return F.aggregate(placed, start, step)


def _chance(seed: int, *cols: str) -> Column:
    """A number from 0 up to 1 that depends on the seed and the columns alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _settled(level: DataFrame) -> DataFrame:
    """The units of a level, each with ``one``: whether it got a whole copy."""
    units = level.select("source_no", "met", "last", F.posexplode("units").alias("i", "unit"))
    won = F.array_contains("met.ones", F.col("i")) | ((F.col("i") == F.col("met.at")) & F.col("last"))
    return units.select("source_no", "unit.*", won.alias("one"))


def round_shares(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Round ``docs(doc_id, text_hash, source_no, size, share)`` to whole ``copies``.

    A row gets its ``share`` rounded down or up, up with the chance that its
    fraction gives, and each source's copies sum to its shares' sum, give or
    take one.  Equal seeds and rows give equal results.
    """
    whole = F.floor(F.col("share") + 1e-9)
    bits = max(0, math.ceil(math.log2(max(docs.count(), 1))) - GROUP_BITS)
    band = F.least(F.floor(F.log2(F.col("size") + 1.0) * 2), F.lit(127)).cast("long")
    units = docs.select(
        "source_no",
        (band * (1 << bits) + F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.lit(1 << bits))).alias("slot"),
        F.struct(
            F.col("size").alias("order"), _chance(seed, "doc_id", "text_hash").alias("u"),
            F.greatest(F.col("share") - whole, F.lit(0.0)).alias("p"),
            "doc_id", "text_hash", "size", whole.cast("int").alias("whole"),
        ).alias("unit"),
    )
    levels, bits = [], bits + 7
    while True:
        met = units.groupBy("source_no", "slot").agg(F.sort_array(F.collect_list("unit")).alias("units"))
        levels.append(materialize(met.withColumn("met", _meet(F.col("units"))), "level"))
        if bits <= 0:
            break
        bits -= GROUP_BITS
        left = levels[-1].withColumn("u", _chance(seed + len(levels), "source_no", "slot"))
        units = left.select(
            "source_no",
            F.shiftright("slot", GROUP_BITS).alias("slot"),
            F.struct(F.col("slot").alias("order"), "u", F.col("met.p").alias("p")).alias("unit"),
        )
    level = levels.pop().withColumn("last", _chance(seed - 1, "source_no") < F.col("met.p"))
    while levels:
        told = _settled(level).select("source_no", F.col("order").alias("slot"), F.col("one").alias("last"))
        level = levels.pop().join(told, ["source_no", "slot"])
    return _settled(level).select(
        "doc_id", "text_hash", "source_no", "size", (F.col("whole") + F.col("one").cast("int")).alias("copies")
    )


def mix(
    docs: DataFrame,
    weigh: Callable[[DataFrame], DataFrame] = cyclic_weights,
    most: int = MOST_COPIES,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each row: ``(doc_id, text_hash, size, source_size, target, copies, taken)``.

    ``weigh`` adds ``weight`` to a table ``(source, source_size)``.  Sizes are
    word counts.  A null source is a source of its own; one without words has
    target 0 and none of its rows is taken.  Documents that are a large part of
    their source are rounded first, and the others make up for the difference.
    """
    sizes = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.xxhash64(F.col(text_col)).alias("text_hash"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "sizes",
    )
    sources = weigh(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = materialize(
        mix_targets(sources, most).withColumn("source_no", F.monotonically_increasing_id()), "targets"
    )
    side = F.broadcast(targets) if targets.count() <= BROADCAST_MAX_ROWS else targets
    named = side.withColumnRenamed("source", "of")
    due = sizes.join(named, F.col("source").eqNullSafe(F.col("of")))
    columns = ["doc_id", "text_hash", "source_no", "size"]
    large = F.col("size") > F.col("source_size") * LARGE
    share = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    first = materialize(round_shares(due.where(large).select(*columns, share.alias("share")), seed), "large")
    got = first.groupBy("source_no").agg(
        F.sum("size").alias("large_size"), F.sum(F.col("size") * F.col("copies")).alias("large_taken")
    )
    got = materialize(
        side.join(got, "source_no", "left").select(
            "source_no",
            F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.coalesce(F.try_divide(
                F.col("target") - F.coalesce("large_taken", F.lit(0)),
                F.col("source_size") - F.coalesce("large_size", F.lit(0)),
            ), F.lit(0.0)))).alias("share"),
        ),
        "shares",
    )
    rest = due.where(~large).join(F.broadcast(got) if side is not targets else got, "source_no")
    dealt = first.unionByName(round_shares(rest.select(*columns, "share"), seed))
    return dealt.join(side, "source_no").select(
        "doc_id", "text_hash", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix` takes it.  Equal rows get the most copies dealt to any."""
    dealt = mix(docs, id_col=id_col, text_col=text_col, **options).where("copies > 0")
    dealt = dealt.groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
    key, hashed, times = (spare_name(docs, c) for c in ("key", "hashed", "times"))
    keys = dealt.select(F.col("doc_id").alias(key), F.col("text_hash").alias(hashed), F.col("copies").alias(times))
    on = F.col(id_col).cast("long").eqNullSafe(F.col(key)) & (F.xxhash64(F.col(text_col)) == F.col(hashed))
    rows = docs.join(keys, on)
    return rows.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)
