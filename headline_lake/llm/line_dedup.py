"""Dropping lines that repeat, exactly or nearly, across a corpus.

Lines are compared without regard to case and the width of white space. Words
count by their length: so common short words don't make lines look alike, and a
changed word weighs what it adds to the edit distance. Each line draws some of
its words at random, in a way that like lines mostly draw the same. Lines that
agree in three draws are candidates unless their SimHashes are far apart, and
those whose edit similarity is high enough are linked. Of every connected group
one occurrence stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_lake.llm.columns import set_aside
from headline_lake.operators.links import durable, link_by_keys

BITS = 63
LANES = 3
WIDTH = BITS // LANES
MOST_BITS = 28
DRAWS = 3
CHOICES = 7
SLOTS = 1 << 20
KEY_BITS = 40
PLACE = ["doc_id", "text_hash", "place"]


def _plain(line: str) -> Column:
    """The line in lower case with single spaces. Few lines need the pattern."""
    low = F.lower(line)
    uneven = reduce(Column.__or__, [F.contains(low, F.lit(c)) for c in ("  ", "\t", "\r", "\v", "\f")])
    return F.trim(F.when(uneven, F.regexp_replace(low, r"\s+", " ")).otherwise(low))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with words: its place, its number and its comparable text.

    Two hashes of a line stand for it; where only the first agrees, the lines
    differ.
    """
    lines = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.split("text", "\n")).alias("place", "line"),
    )
    return (
        lines.withColumn("plain", _plain("line"))
        .where("plain <> ''")
        .select(*PLACE, "plain", F.xxhash64("plain").alias("id"))
    )


def _simhash(lines: DataFrame) -> DataFrame:
    """The 63-bit SimHash ``sign`` of each line's words, weighed by length.

    Three bits are counted in one number, 21 binary digits apart. In lines of over
    a million characters, words weigh less, so that the sums still fit. A number
    is added to every sum that takes it to 2^20 or more just if it is over half of
    the total, so one digit of each sum gives the bit.
    """
    lane = sum(1 << WIDTH * k for k in range(LANES))
    scale = F.shiftright(F.length("plain"), WIDTH - 1) + 1
    hashed = lines.select("id", *PLACE, scale.alias("scale"), F.explode(F.split("plain", " ")).alias("word"))
    hashed = hashed.select(
        "id", *PLACE, F.xxhash64("word").alias("hash"), F.expr("length(word) div scale").alias("weight")
    )
    sums = [
        F.sum(F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit(lane)) * F.col("weight")).alias(f"s{shift}")
        for shift in range(WIDTH)
    ]
    counted = hashed.groupBy("id", *PLACE).agg(F.sum("weight").alias("total"), *sums)
    top = WIDTH - 1
    lift = (F.lit((1 << top) - 1) - F.shiftright("total", 1)) * F.lit(lane)
    bits = [
        F.shiftleft(F.shiftrightunsigned(F.col(f"s{shift}") + F.col("lift"), top).bitwiseAND(F.lit(lane)), shift)
        for shift in range(WIDTH)
    ]
    return counted.withColumn("lift", lift).select("id", *PLACE, reduce(Column.bitwiseOR, bits).alias("sign"))


def _keys(lines: DataFrame) -> DataFrame:
    """Every different line's ``id`` with each ``key``, made of three draws.

    A draw takes the word with the largest ``ln(u) / length``, where ``u`` is a
    random number that hangs on the word. Two lines draw alike with the
    probability that their words agree in, weighed by length. There are
    ``CHOICES`` draws for each of the three places of a key; any two keys have
    one draw in common at most (``CHOICES`` is prime).

    Draws and keys are the bulk of what is moved, so draws are kept in single
    precision and keys in ``KEY_BITS`` bits. Lines that share one by chance are told
    apart later.
    """
    words = lines.select("id", F.explode(F.split("plain", " ")).alias("word"))
    words = words.select("id", F.xxhash64("word").alias("hash"), F.length("word").alias("length"))
    draws = [[f"d{place}_{choice}" for choice in range(CHOICES)] for place in range(DRAWS)]
    tops = []
    for number, name in enumerate(name for names in draws for name in names):
        chance = (F.shiftrightunsigned(F.xxhash64("hash", F.lit(number)), 11) + 1) / float(1 << 53)
        tops.append(F.max((F.log(chance) / F.col("length")).cast("float")).alias(name))
    keys = [
        F.xxhash64(F.lit(step * CHOICES + start), *[draws[k][(start + k * step) % CHOICES] for k in range(DRAWS)])
        for step in range(CHOICES)
        for start in range(CHOICES)
    ]
    keyed = words.groupBy("id").agg(*tops).select("id", F.explode(F.array(*keys)).alias("key"))
    return keyed.withColumn("key", F.shiftrightunsigned("key", 64 - KEY_BITS))


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of ``lines`` that are at wanted places, each once.

    Only lines that may be wanted are moved. They are told by a table of at most
    1,048,576 hash slots, whatever the number of lines, so it can be broadcast.
    """
    slot = F.pmod("id", F.lit(SLOTS)).cast("int").alias("slot")
    slots = F.broadcast(wanted.select(slot).distinct())
    some = lines.withColumn("slot", slot).join(slots, "slot", "left_semi").drop("slot")
    # Each line is wanted at one place, which repeats only in repeated documents.
    found = some.join(wanted.withColumnRenamed("id", "own"), PLACE).where("id = own")
    return found.dropDuplicates([*PLACE, "id"]).select("id", *PLACE, "plain")


def repeated_lines(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """The occurrences of lines to drop: ``doc_id``, ``text_hash``, ``place``.

    ``similarity`` is one less the edit distance over the longer line's length.
    Equal lines are always found. Near-equal ones are found with a probability
    that hangs on the words they share: nearly always if whole words differ, less
    often the more words have a changed letter, and never without a common word.
    """
    first = F.struct(*PLACE)
    lines = _lines(docs)
    keyed = _keys(lines).repartition("key")
    # Needing both columns, as the join does, lets the two share one shuffle.
    common = keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key")
    keyed = durable(keyed.join(common.hint("merge"), "key"))
    places = durable(lines.select("id", *PLACE))
    distinct = durable(places.groupBy("id").agg(F.min(first).alias("first"), F.count("*").alias("n")))
    texts = durable(_texts(lines, keyed.select("id").distinct().join(distinct.select("id", "first.*"), "id")))

    def allowed(length: Column, other: Column) -> Column:
        return F.floor(F.greatest(length, other) * (1 - similarity) + 1e-9).cast("int")

    def close(a: Column, b: Column) -> Column:
        near = F.abs(a["length"] - b["length"]) <= allowed(a["length"], b["length"])
        return near & (F.bit_count(a["bits"].bitwiseXOR(b["bits"])) <= MOST_BITS)

    def alike(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("id").alias("a"), F.col("plain").alias("p"))
        right = texts.select(F.col("id").alias("b"), F.col("plain").alias("q"))
        # What led to the pairs leaves the disk before texts are moved.
        both = durable(pairs).join(left, "a").join(right, "b").withColumn("allowed", allowed(F.length("p"), F.length("q")))
        return both.where("levenshtein(p, q, allowed) >= 0").select("a", "b")

    # Lengths tell most pairs apart before any text is moved.
    signs = texts.select("id", F.length("plain").alias("length")).join(_simhash(texts), "id")
    signs = signs.select("id", F.struct(F.col("sign").alias("bits"), "length").alias("sign"))
    groups = link_by_keys(keyed, close, alike, signs)
    grouped = distinct.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("total")).where("total > 1")
    repeated = grouped.join(kept, "component").select("id", "kept")
    return places.join(repeated, "id").where(~first.eqNullSafe(F.col("kept"))).select(*PLACE)


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Keep one occurrence of every group of equal or nearly equal lines.

    The columns of ``docs`` stay (``doc_id`` and ``text`` are needed) and so do
    all its rows; a document may lose all its lines and end up empty. The first
    occurrence by ``doc_id`` and place stays. Lines without words are never
    dropped, and null texts stay null. Rows alike in id and text count as one
    document and come back as often as they came.
    """
    docs, names = set_aside(docs, "doc_id", "text")
    dropped = repeated_lines(docs, similarity).groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("_dropped"))
    dropped = dropped.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_dropped")
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_dropped", at))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(dropped, same, "left").withColumn("text", text).select(*docs.columns).withColumnsRenamed(names)
