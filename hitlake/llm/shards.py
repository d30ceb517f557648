"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: every document starts in a shard chosen by its id. In
each round a group of linked documents elects the shard where most of it is, and
its documents ask to move there. Each shard takes as many as its quota allows;
what does not fit fills the emptiest other shards, one after the other, so that it
stays together too. Documents linked with no other fill what is left at the end.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 4
#: Rows of a shard are numbered in so many parts.
PARTS = 256


def _filled(rows: DataFrame, quota: list[int], taken: list[int]) -> tuple[DataFrame, list[int]]:
    """Give each row (id, grp, wish) a shard and a slot after those taken; also return how many each shard takes.

    Rows beyond a shard's quota fill the emptiest shards, one after the other.
    Rows are numbered in parts, so that no task holds a whole shard or group.
    """
    part = F.pmod(F.coalesce(F.xxhash64("grp"), F.lit(0)), F.lit(16)) * 16 + F.pmod(F.xxhash64("id"), F.lit(16))
    rows = rows.withColumn("part", F.when(F.col("grp").isNull(), F.pmod(F.xxhash64("id"), F.lit(PARTS))).otherwise(part))
    # At most PARTS numbers for each shard reach the driver.
    asked, offsets = [0] * len(quota), []
    for wish, nth, n in sorted(rows.groupBy("wish", "part").agg(F.count(F.lit(1)).alias("n")).collect()):
        offsets.append((wish, nth, asked[wish]))
        asked[wish] += n
    stay = [min(a, q) for a, q in zip(asked, quota, strict=True)]
    left_before = [0, *accumulate(a - s for a, s in zip(asked, stay, strict=True))]
    free = sorted(range(len(quota)), key=lambda i: (stay[i] - quota[i], i))
    free_before = [0, *accumulate(quota[i] - stay[i] for i in free)]
    takes = stay.copy()
    for nth, i in enumerate(free):
        takes[i] += max(0, min(free_before[nth + 1], left_before[-1]) - free_before[nth])

    def listed(values: list[int]) -> str:
        return f"array({', '.join(f'{v}L' for v in values)})"

    number = F.row_number().over(Window.partitionBy("wish", "part").orderBy("grp", "id")) - 1
    before = F.broadcast(rows.sparkSession.createDataFrame(offsets, "wish int, part bigint, offset bigint"))
    ranked = rows.join(before, ["wish", "part"]).withColumn("rank", number + F.col("offset"))
    ranked = ranked.withColumn("left", F.expr(f"IF(rank < {listed(stay)}[wish], NULL, rank - {listed(stay)}[wish] + {listed(left_before)}[wish])"))
    ranked = ranked.withColumn("nth", F.expr(f"size(filter({listed(free_before[1:])}, f -> f <= left))"))
    ranked = ranked.withColumn("shard", F.expr(f"IF(left IS NULL, wish, CAST({listed(free)}[nth] AS INT))"))
    slot = F.expr(f"{listed(taken)}[shard] + IF(left IS NULL, rank, {listed(stay)}[shard] + left - {listed(free_before)}[nth])")
    return ranked.select("id", "grp", "shard", slot.alias("slot")), takes


def _elected(placed: DataFrame) -> tuple[DataFrame, int, int]:
    """For each group of rows (id, grp, shard) the shard where most of it is; the pieces of all groups, and the groups."""
    votes = placed.groupBy("grp", "shard").agg(F.count(F.lit(1)).alias("n"))
    elected = votes.groupBy("grp").agg(F.max_by("shard", F.struct("n", -F.col("shard"))).alias("wish"), F.count(F.lit(1)).alias("pieces")).checkpoint()
    pieces, groups = elected.agg(F.coalesce(F.sum("pieces"), F.lit(0)), F.count(F.lit(1))).first()
    return elected.select("grp", "wish"), pieces, groups


def shard_linked(docs: DataFrame, id_col: str, group_col: str, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """One row per document: id, `shard` from 0 and `slot`, gapless from 0 in each shard.

    Documents with the same group are linked; a null group links nothing. A group
    larger than a shard fills as few shards as it can. Row counts are at most one
    apart. Ids can be of any type that sorts; rows that repeat an id, or have none,
    are placed each.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[group_col].alias("grp"))
    linked = rows.where("grp IS NOT NULL").groupBy("grp").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("grp", F.lit(True).alias("linked"))
    wish = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("wish")
    rows = rows.join(linked, "grp", "left").select("id", F.when(F.col("linked"), F.col("grp")).alias("grp"), wish).checkpoint()
    total = rows.count()
    quota = [total // shards + (i < total % shards) for i in range(shards)]

    # Linked documents come first, so the others need a place only once, when these have theirs.
    placed, takes = _filled(rows.where("grp IS NOT NULL"), quota, [0] * shards)
    placed = placed.checkpoint()
    elected, pieces, groups = _elected(placed)
    for _ in range(rounds):
        if pieces == groups:
            break
        moved, taken = _filled(placed.join(elected, "grp").select("id", "grp", "wish"), quota, [0] * shards)
        moved = moved.checkpoint()
        elected, left, _ = _elected(moved)
        # Groups that no shard can hold move on for ever; stop once cutting them another way wins nothing.
        if left >= pieces:
            break
        placed, takes, pieces = moved, taken, left
    others, _ = _filled(rows.where("grp IS NULL"), [q - t for q, t in zip(quota, takes, strict=True)], takes)
    return placed.unionByName(others).select(F.col("id").alias(id_col), "shard", "slot")
