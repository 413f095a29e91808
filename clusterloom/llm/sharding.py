"""Sharding of a corpus by balanced label propagation.

Documents that share lines are linked, equal texts most of all.  Every document
starts in a shard given by its text.  Then, round by round, documents move to the
shard where most of their neighbours are, as long as that shard has room, also
room that others leave; of all that want to move to a shard, those that gain most
go first.  This puts linked
documents together, cuts few links and keeps every shard within its quota.

At the end the shards get the same number of documents, to within one.  Equal
texts move as one, unless there are more copies than fit a shard.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterloom.llm.groups import each_part, part_bit, part_of, with_group
from clusterloom.operators.ranking import rank_within
from clusterloom.session import materialize

ROUNDS = 3
#: Gains are told apart in this many steps when a shard's room is dealt out.
GAIN_STEPS = 1024
#: Share of its quota by which a shard may be too large between the rounds; without it, full shards could not exchange texts.
SLACK = 0.05
#: Votes of a line whose texts are all in one shard.
VOTE = 1024


def _link_keys(text: Column) -> Column:
    """The hashes of the text's lines that are not blank."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x) != "")
    return F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x)))


def _room_cut(flows: list[tuple[int, int, int, int]], load: dict[int, int], quota: int) -> dict[int, int]:
    """For each shard the least gain step that may still move in.

    ``flows`` has shard, target, step and rows of all wishes to move.  All are
    granted at first, so rows that leave a shard make room in it.  Then shards over
    the quota refuse those that gain least, until none is over it by rows moved in.
    """
    size, coming, cut = Counter(load), defaultdict(lambda: defaultdict(list)), {}
    for shard, target, step, rows in flows:
        size[target] += rows
        size[shard] -= rows
        coming[target][step].append((shard, rows))
    while over := [t for t, steps in coming.items() if steps and size[t] > quota]:
        for target in over:
            step = min(coming[target])
            cut[target] = step + 1
            for shard, rows in coming[target].pop(step):
                size[target] -= rows
                size[shard] += rows
    return cut


def _propagate(units: DataFrame, links: DataFrame, n_shards: int, quota: int) -> DataFrame:
    """One round: moves each unit to the shard of most of its neighbours while that has room."""
    labels = units.select("unit", "rows", "shard")
    votes = links.join(labels, "unit").groupBy("key", "shard").agg(F.sum("rows").alias("votes"), F.bit_or(part_bit("part")).alias("parts"))
    # A hash decides between equal shards, so that no shard is everyone's second choice.
    choice = F.struct("votes", F.xxhash64("key", "shard").alias("tie"), F.col("shard").alias("target"))
    best = votes.groupBy("key").agg(F.max(choice).alias("best"), F.sum("votes").alias("all"), F.bit_or("parts").alias("parts"))
    # A line counts by the share of its texts in the shard, or common lines would outvote those that few texts share.
    share = F.ceil(F.lit(VOTE) * F.col("best.votes") / F.col("all"))
    wish = (
        links.join(best.select("key", "best.target", "best.tie", share.alias("votes"), each_part("parts").alias("part")), ["key", "part"])
        .groupBy("unit", "target")
        .agg(F.sum("votes").alias("votes"), F.max("tie").alias("tie"))
        .groupBy("unit")
        .agg(F.max(F.struct("votes", "tie", "target")).alias("w"))
        .select("unit", "w.votes", "w.target")
    )
    # Steps follow the logarithm of the votes; the hash deals units of equal votes among the steps' fractions.
    fine = F.pmod(F.xxhash64("unit", "target"), F.lit(32)) / 32
    step = F.least(F.floor(16 * (F.log2(F.col("votes") + 1) + fine)), F.lit(GAIN_STEPS - 1)).cast("int")
    wanted = materialize(units.drop("bound").join(wish, "unit", "left").withColumn("step", step))
    # Single texts without links take no room: they go wherever places are left in the end.
    bound = F.col("target").isNotNull() | (F.col("rows") > 1)
    load = {r["shard"]: r["rows"] for r in wanted.where(bound).groupBy("shard").agg(F.sum("rows").alias("rows")).collect()}
    # At most one row for each two shards and step.
    flows = wanted.where("target <> shard").groupBy("shard", "target", "step").agg(F.sum("rows").alias("rows")).collect()
    cut = _room_cut([tuple(r) for r in flows], load, math.ceil(quota * (1 + SLACK)))
    least = F.get(F.array(*(F.lit(cut.get(s, 0)) for s in range(n_shards))), F.col("target"))
    shard = F.when(F.col("target").isNotNull() & (F.col("step") >= least), F.col("target")).otherwise(F.col("shard"))
    return wanted.select("unit", "rows", shard.cast("int").alias("shard"), bound.alias("bound"))


def _homes(large: list[tuple[int, int]], n_shards: int, most: int) -> tuple[list[tuple[int, int, list[int]]], list[int]]:
    """For each large group (key and rows) the shards of its parts of ``most`` rows and of the rest, and the room left in each shard."""
    room, homes, after = [most] * n_shards, [], 0
    for key, n in large:
        own = [(after + i) % n_shards for i in range(n // most)]
        after += len(own)
        for shard in own:
            room[shard] = 0
        homes.append((key, n, own))
    for _, n, own in homes:
        if n % most:
            own.append(max(range(n_shards), key=lambda s: room[s]))
            room[own[-1]] = max(0, room[own[-1]] - n % most)
    return homes, room if any(room) else [1] * n_shards


def shard_documents(documents: DataFrame, n_shards: int = 16, rounds: int = ROUNDS) -> DataFrame:
    """Per document its shard and its place there.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id,
    size (UTF-8 bytes of the text and 1), text_crc32, shard (from 0) and slot
    (from 0, without gaps).  Shards differ by one document at most.  Equal texts
    share a shard, unless they are too many for one or fill the last places.

    A null text counts as empty but for its crc, which is null.  Every row gets
    a place, also rows that repeat a doc_id or lack one.
    """
    text = F.col("text")
    n_rows = documents.count()
    quota = max(1, n_rows // n_shards)
    keyed = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(1), text).alias("text_key"),
        _link_keys(text).alias("keys"),
    )
    keyed = materialize(keyed)
    copies = keyed.groupBy("text_key").agg(F.count("*").alias("n"), F.first("keys").alias("keys"))
    # Copies too many for one shard fill whole shards; the rest of them is a unit that their near copies can join.
    most = max(1, math.ceil(n_rows / n_shards))
    large = copies.where(F.col("n") > quota).select("text_key", "n").orderBy(F.desc("n"), "text_key").collect()  # at most about n_shards rows
    homes, room = _homes([tuple(r) for r in large], n_shards, most)
    many = documents.sparkSession.createDataFrame(homes, "text_key long, n long, homes array<int>")
    placed = keyed.drop("keys").join(F.broadcast(many), "text_key", "left")
    part = F.coalesce(F.floor(F.pmod(F.xxhash64("doc_id", "size"), F.col("n")) / most).cast("int"), F.lit(0))
    placed = placed.withColumns({"unit": F.xxhash64("text_key", part), "home": F.get("homes", part), "whole": F.coalesce((part + 1) * most <= F.col("n"), F.lit(False))})

    units = placed.groupBy("unit").agg(*(F.first(c).alias(c) for c in ("text_key", "home", "whole")), F.count("*").alias("rows"))
    # All others start evenly in the room that is left.
    spot, start, end = F.pmod(F.xxhash64("unit"), F.lit(sum(room))), F.lit(n_shards - 1), sum(room)
    for shard in reversed(range(n_shards)):
        start = F.when(spot < end, shard).otherwise(start)
        end -= room[shard]
    units = materialize(units.withColumn("shard", F.coalesce("home", start).cast("int")))
    placed = placed.drop("n", "homes", "home", "whole")
    keys = copies.select("text_key", F.explode("keys").alias("key"))
    common = with_group(keys, ["key"], ["text_key"], {"n": F.count("*")}, "n > 1")
    links = materialize(common.join(units.where("not whole").select("unit", "text_key"), "text_key").select("unit", "key", part_of("unit").alias("part")))
    units = units.select("unit", "rows", "shard", F.lit(False).alias("bound"))
    for _ in range(rounds):
        units = _propagate(units, links, n_shards, quota)

    return _even_out(placed.join(units, "unit"), n_shards, n_rows)


def _even_out(placed: DataFrame, n_shards: int, n_rows: int) -> DataFrame:
    """Gives each shard its exact number of documents: what is over goes to the shards with room, single texts first."""
    target = [n_rows // n_shards + (s < n_rows % n_shards) for s in range(n_shards)]
    # Large groups come first in a shard, then linked texts, so that those beyond its size are single texts where there are any.
    ranked = rank_within(placed, ["shard"], [F.desc("rows"), F.desc("bound"), "unit", "doc_id"], "place")
    ranked = materialize(ranked.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - 1).alias("slot")))
    used = {r["shard"]: r["n"] for r in ranked.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    free, start = [], 0
    for s in range(n_shards):
        room = max(0, target[s] - used.get(s, 0))
        free.append((start, start + room, s, used.get(s, 0)))
        start += room
    over, before = {}, 0
    for s in range(n_shards):
        over[s] = before
        before += max(0, used.get(s, 0) - target[s])
    by_shard = lambda values, shard: F.get(F.array(*(F.lit(v).cast("bigint") for v in values)), shard)
    size = by_shard(target, F.col("shard"))
    # The documents over, numbered through all shards, take the free places in the shards' order.
    number = by_shard([over[s] for s in range(n_shards)], F.col("shard")) + F.col("slot") - size
    new_shard, new_slot = F.lit(None).cast("int"), F.lit(None).cast("bigint")
    for low, high, s, first in free:
        here = (number >= low) & (number < high)
        new_shard, new_slot = F.when(here, s).otherwise(new_shard), F.when(here, number - low + first).otherwise(new_slot)
    stays = F.col("slot") < size
    return ranked.select(
        "doc_id",
        "size",
        "text_crc32",
        F.when(stays, F.col("shard")).otherwise(new_shard).alias("shard"),
        F.when(stays, F.col("slot")).otherwise(new_slot).alias("slot"),
    )
