"""Mixing sources to target weights as a curriculum that changes over time.

Each source has a target number of words and a weight that moves in a straight
line from the start of training to its end. The integral of that line says how
much of the target is used up by any time; its inverse says when the words of a
document are due. Documents of a source are lined up by a hash, a second time
where the target exceeds the source, and each gets the position at which its
first word is due. What is due before training ends makes up the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_lake.llm.columns import set_aside

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 1024


def words(text: str) -> Column:
    """The number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _cycle(values: tuple[float, ...], place: Column) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])[(place % len(values)).cast("int")]


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most: float
) -> DataFrame:
    """Share ``share`` times all words among sources by weight.

    ``sizes`` has ``source`` and ``source_size``. Weights go round by the code
    points of the source, null last. No target exceeds ``most`` times its source;
    what is too much goes to the others by weight. In the order in which sources
    fill up, the first that need not be cut sets the level for all after it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(most))
    rows = sizes.withColumn("place", F.row_number().over(by_name) - 1)
    rows = rows.withColumns({"weight": _cycle(weights, F.col("place")), "limit": limit})
    rows = rows.withColumns(
        {
            "full_at": F.col("limit") / F.col("weight"),
            "total": F.sum("source_size").over(everything) * F.lit(float(share)),
        }
    )
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    return rows.withColumn("reached", reached["level"]).select(
        "source", "source_size", "place",
        F.least("limit", F.coalesce(F.col("reached") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    slopes: tuple[float, ...] = (-0.8, 0.0, 0.8),
    in_order: bool = True,
) -> DataFrame:
    """Say how many words of each document the mix takes, and when.

    ``docs`` has ``doc_id``, ``source`` and ``text``; its columns stay, and these
    are added in place of older ones: ``size`` (words), ``source_size``,
    ``target`` (words of the source in the mix), ``taken`` (words of the document
    in the mix, repeats counted), ``position`` and ``again`` (from 0 to 1, when
    its first and second use are due, else null). The document at a target's end
    is used in part, so a source's taken words are its target, rounded down.
    ``slopes`` go round like ``weights``: at -1 a source is used mostly at the
    start, at 1 at the end. ``most`` is at most 2. Without any word, nothing is
    taken. A null source is a source; rows alike in id and text are told apart
    by nothing, and either may come first. Rows come in the order in which training
    first needs them, those it never needs last; without ``in_order`` in any order.

    Sources are cut into 1,024 slices by the hash that lines up their documents,
    and sums of slices give each document's place, so no source is sorted whole.
    """
    if not 0 < most <= 2:
        raise ValueError("most is above 0 and at most 2")
    added = ["size", "source_size", "target", "taken", "position", "again"]
    docs, names = set_aside(docs.drop(*added), "doc_id", "source", "text")
    sized = docs.withColumns({"size": words("text"), "_order": F.xxhash64("doc_id")})
    sized = sized.withColumn("_slice", F.pmod(F.shiftrightunsigned("_order", 40), F.lit(SLICES)))
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("_slice")
    slices = slices.withColumns(
        {
            "_before": F.sum("slice_size").over(earlier) - F.col("slice_size"),
            "source_size": F.sum("slice_size").over(Window.partitionBy("source")),
        }
    )
    targets = source_targets(
        slices.groupBy("source").agg(F.max("source_size").alias("source_size")), weights, share, most
    ).select(F.col("source").alias("_source"), "place", F.floor("target").alias("goal"), "target")
    slices = slices.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"), F.col("_slice").alias("_part"), "_before", "source_size", "target", "goal", "place"
    )
    within = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size")
    lined = sized.withColumn(
        "_within",
        F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"),
    ).join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_part")))
    start = F.col("_before") + F.col("_within")

    def use(begin: Column) -> Column:
        """When a use is due that starts after ``begin`` words of its source, and its
        words up to the target. 1 + slope (2t - 1) integrates to
        (1 - slope) t + slope t², whose inverse gives the time."""
        demand = begin / F.col("target")
        slope = _cycle(slopes, F.col("place"))
        root = F.sqrt((1 - slope) * (1 - slope) + 4 * slope * demand)
        due = F.when(begin < F.col("goal"), 2 * demand / (1 - slope + root))
        return F.struct(due.alias("at"), F.least(F.col("size"), F.col("goal") - begin).alias("n"))

    uses = F.array(use(start), use(start + F.col("source_size")))
    mixed = lined.withColumn("_uses", F.filter(uses, lambda u: (u["at"] <= 1) & (u["n"] > 0)))
    mixed = mixed.withColumns(
        {
            "taken": F.aggregate("_uses", F.lit(0).cast("long"), lambda total, u: total + u["n"]),
            "position": F.get("_uses", F.lit(0))["at"],
            "again": F.get("_uses", F.lit(1))["at"],
        }
    )
    if in_order:
        mixed = mixed.orderBy(F.col("position").asc_nulls_last(), "doc_id")
    return mixed.select(*docs.columns, *added).withColumnsRenamed(names)


def training_order(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix in the order of training.

    Returns the columns of ``docs``, with a row per use of a document. A use that
    ends at its source's target keeps only the words that the mix takes.
    """
    docs, names = set_aside(docs, "doc_id", "source", "text")
    mixed = mix_sources(docs, **settings, in_order=False)
    first = F.least("size", "taken")
    uses = F.array(
        F.struct(F.col("position").alias("at"), first.alias("n")),
        F.struct(F.col("again").alias("at"), (F.col("taken") - first).alias("n")),
    )
    used = mixed.withColumn("_use", F.explode(uses)).where("_use.n > 0")
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("_use.n").cast("int")), "")
    text = F.when(F.col("_use.n") == F.col("size"), F.col("text")).otherwise(cut)
    return used.withColumn("text", text).orderBy("_use.at", "doc_id").select(*docs.columns).withColumnsRenamed(names)
