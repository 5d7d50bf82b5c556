"""Groups of similar sets from buckets of signature bands, with every link confirmed on the full sets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.components import components
from pricetide.llm.membership import with_possible
from pricetide.llm.storage import stored

SKETCH_WORDS = 8
# Rounds in which a bucket's members are compared with one of them only.
LEADER_ROUNDS = 2


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least ``percent`` of their union in common."""
    left, right = sets.select(F.col("id").alias("a"), F.col("items").alias("left")), sets.select(F.col("id").alias("b"), F.col("items").alias("right"))
    common = F.size(F.array_intersect("left", "right")).cast("long")
    both = pairs.join(left, "a").join(right, "b")
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def sketch(item: str, words: int, merge: Callable[[Column], Column]) -> list[Column]:
    """Aggregates ``s0``, ``s1`` ...: 64 * ``words`` bits of which each ``item`` sets or flips one, as ``merge`` says."""
    word = F.pmod(F.shiftright(item, 6), F.lit(words))
    bit = F.expr(f"shiftleft(1L, cast({item} & 63 as int))")
    return [merge(F.when(word == k, bit).otherwise(F.lit(0).cast("long"))).alias(f"s{k}") for k in range(words)]


def _sketches(sets: DataFrame) -> DataFrame:
    """``id`` and ``about``: the least and greatest size its set can have (here both are its size), and a sketch of it."""
    items = sets.select("id", F.size("items").alias("size"), F.explode("items").alias("item"))
    found = items.groupBy("id").agg(F.max("size").alias("most"), *sketch("item", SKETCH_WORDS, F.bit_xor))
    return found.select("id", F.struct(F.col("most").alias("least"), "most", *(f"s{k}" for k in range(SKETCH_WORDS))).alias("about"))


def _can_be_alike(mine: str, other: str, words: int, percent: int) -> Column:
    """False only for pairs that surely fall short, by their sizes or by their sketches.

    Items that only one of two sets has number at least as many as the bits in which the
    sketches differ, and in similar sets they are few.
    """
    differing = sum((F.bit_count(F.col(f"{mine}.s{k}").bitwiseXOR(F.col(f"{other}.s{k}"))) for k in range(words)), F.lit(0))
    few = (100 + percent) * differing <= (100 - percent) * (F.col(f"{mine}.most") + F.col(f"{other}.most"))
    return few & (100 * F.col(f"{mine}.most") >= percent * F.col(f"{other}.least")) & (100 * F.col(f"{other}.most") >= percent * F.col(f"{mine}.least"))


def _shared(buckets: DataFrame) -> DataFrame:
    """The rows of buckets that more than one id is in, with ``met``, the number of ids there."""
    full = stored(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("met")).where("met > 1"), "buckets")
    # Most buckets hold one id; their rows stop here, before the join's shuffle.
    return stored(with_possible(buckets, "bucket", full.select("bucket"), "often").where("often").drop("often").join(full, "bucket"), "buckets")


def similar_groups(buckets: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``id`` and ``component`` for every id that is linked with another one.

    ``buckets`` has ``bucket`` and ``id``; ids that share a bucket are candidates.
    ``sets_of`` gets a frame of ids and returns ``id`` and ``items``, the distinct hashes
    of the items of each set.
    """
    shared = _shared(buckets)
    sets = stored(sets_of(shared.select("id").distinct()), "sets")
    return _grouped(shared, _sketches(sets), lambda pairs: _alike(pairs, sets, percent), percent)


def sketched_groups(buckets: DataFrame, about: DataFrame, confirmed: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Like :func:`similar_groups`, for sets that are built only for pairs whose sketches are close.

    ``about`` has ``id`` and ``about``, a struct of ``least`` and ``most``, bounds of the
    set's size, and the words of its :func:`sketch`. ``confirmed`` gets pairs (a, b) and
    returns those that are similar.
    """
    return _grouped(_shared(buckets), about, confirmed, percent)


def _grouped(shared: DataFrame, about: DataFrame, confirmed: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Components of the similar pairs among ids that share a bucket.

    Copies of one text tend to be closest to the original, which shares more buckets with
    them than they do with each other. So each bucket first compares its members with the
    one that meets most others, then with the one that meets most of what that left apart.
    What this ties together needs no more comparing, nor do these leaders. Only other members
    that are still in different components are compared with each other, by their sketches first.

    Members are bare ids; sketches only join the distinct pairs, which are far fewer.
    """
    words = len(about.schema["about"].dataType) - 2
    meets = shared.groupBy("id").agg(F.sum("met").alias("meets"))
    known, links = shared.join(meets, "id").select("bucket", "id", "meets", F.col("id").alias("component"), F.lit(False).alias("led")), None
    for step in range(LEADER_ROUNDS):
        rest = known
        if step:
            first = known.where("led").select("bucket", F.col("component").alias("tied"))
            rest = known.join(first, "bucket").where("component <> tied")
        leaders = rest.groupBy("bucket").agg(F.max_by(F.struct("id", "component"), F.struct("meets", "id")).alias("leader"))
        # Buckets without a new leader are tied together and stay behind.
        met = stored(known.join(leaders, "bucket").select("bucket", "id", "meets", "component", "led", F.col("leader.id").alias("with"), F.col("leader.component").alias("apart")), "members")
        pairs = stored(_pairs(met.where("NOT led AND component <> apart")), "pairs")
        asked = _asked(about, pairs.select(F.explode(F.array("a", "b"))))
        pairs = pairs.join(asked.toDF("a", "mine"), "a").join(asked.toDF("b", "other"), "b")
        near = stored(confirmed(pairs.where(_can_be_alike("mine", "other", words, percent)).select("a", "b")), "links")
        links = links.union(near) if links else near
        now = met.select("bucket", "id", "meets", (F.col("led") | (F.col("id") == F.col("with"))).alias("led"))
        known = stored(now.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id")), "members")
    others = known.where("NOT led")
    mixed = others.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    apart = stored(others.join(mixed, "bucket"), "members")
    still = apart.join(_asked(about, apart.select("id")), "id").select("bucket", "id", "component", "about")
    beside = still.select("bucket", F.col("id").alias("with"), F.col("about").alias("beside"), F.col("component").alias("apart"))
    rest = still.join(beside.withColumnRenamed("bucket", "same"), (F.col("bucket") == F.col("same")) & (F.col("component") < F.col("apart")) & _can_be_alike("about", "beside", words, percent))
    return components(links.union(stored(confirmed(_pairs(rest)), "links")))


def _asked(about: DataFrame, ids: DataFrame) -> DataFrame:
    """The sketches of ``ids``, and few others, so that a join need not shuffle all."""
    return with_possible(about, "id", ids, "asked").where("asked").drop("asked")


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("id", "with").alias("a"), F.greatest("id", "with").alias("b")).distinct()
