"""Interleave the documents of several sources so that every stretch holds them in their target shares."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.storage import stored
from shelfscope.llm.texts import unused_name
from shelfscope.session import new_run_folder

#: Bytes of text in a block.
BLOCK_BYTES = 64 * 1024
#: Documents that are put in order together.
GROUP_ROWS = 50_000
#: Slots from here on belong to sources without a weight.
LAST_SLOT = 2**62
#: Slots of the schedule that are worked out before they are written.
SCHEDULE_SLOTS = 1_000_000


def fair_slots(weights: Mapping[str, float], blocks: Mapping[str, int]) -> Iterator[tuple[str, int, int]]:
    """The source, block and slot of every block of the sources with a weight, by Pfair scheduling, in order of slots.

    Block j of a source with share w is released at slot j / w and due by slot
    (j + 1) / w. Of the released blocks, the one due first takes the next slot.
    All are then on time, so at every slot each source that has not run out has
    had its share of the slots so far, give or take less than one block. The
    shares are exact fractions, so nothing adds up over a long run. The slots
    of sources that have run out stay empty unless another block is waiting.
    Only the next block of each source is held at any time: its release slot
    and the fraction of a slot, as a numerator, that the release was rounded down by.
    """
    exact = {source: Fraction(weight) for source, weight in weights.items() if weight > 0}
    scale = math.lcm(*(weight.denominator for weight in exact.values()))
    parts = {source: int(weight * scale) for source, weight in exact.items()}
    steps = {source: divmod(sum(parts.values()), part) for source, part in parts.items()}
    waiting = [(0, source, 0, 0) for source in parts if blocks.get(source, 0) > 0]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, source, block, rest = heapq.heappop(waiting)
            whole, more = steps[source]
            carry, rest = divmod(rest + more, parts[source])
            release += whole + carry
            heapq.heappush(ready, (release + (rest > 0), source, block, release, rest))
        _, source, block, release, rest = heapq.heappop(ready)
        yield source, block, min(slot, LAST_SLOT - 1)
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, (release, source, block + 1, rest))
        slot += 1


def _schedule(spark: SparkSession, slots: Iterable[tuple[str, int, int]], batch: int = SCHEDULE_SLOTS) -> DataFrame:
    """The slots as a stored table of source, block and slot, written in batches as they are worked out."""
    fields = pa.schema([("source", pa.string()), ("block", pa.int64()), ("slot", pa.int64())])
    path = f"{new_run_folder(spark, 'mix_schedule')}/slots"
    slots, found = iter(slots), None
    while found is None or len(found) == batch:
        found = list(islice(slots, batch))
        columns = zip(*found) if found else ((), (), ())
        part = pa.table([pa.array(values, field.type) for values, field in zip(columns, fields)], schema=fields)
        spark.createDataFrame(part).write.mode("append").parquet(path)
    return spark.read.schema("source string, block long, slot long").parquet(path)


def damped_weights(docs: DataFrame, power: float = 0.5) -> dict[str, float]:
    """A weight for each source: its bytes of text to a power below one, so that small sources gain.

    One row per source reaches the calling process.
    """
    sizes = docs.groupBy(_source().alias("source")).agg(F.sum(_size()).alias("bytes")).collect()
    return {row.source: float(row.bytes) ** power for row in sizes}


def _source() -> F.Column:
    return F.coalesce(F.col("source"), F.lit(""))


def _size() -> F.Column:
    return F.greatest(F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(1)).cast("long")


def mix_sources(docs: DataFrame, weights: Mapping[str, float], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The place of every document in a mix of the sources by ``weights``.

    Returns doc_id, source, block (the document's block within its source),
    slot (the block's place in the mix) and place (order within the slot), one
    row per row of ``docs``: reading by slot and place gives the mix. No document is left out or repeated; once a
    source has run out its slots stay empty, and the others keep their
    proportions. Documents are taken in a random but repeatable order. A null
    source is the source named by an empty string; sources without a weight
    follow after all others, and a null or empty text counts as one byte.

    A source may hold most of the corpus, so its documents are ordered in many
    groups by hash, and running sums over the groups place each one. The calling
    process holds the sizes of the sources and one batch of the schedule,
    however many blocks there are. It takes some seconds for each million
    blocks, so larger blocks suit a very large corpus.
    """
    sized = docs.select("doc_id", _source().alias("source"), _size().alias("size"))
    sized = stored(sized.withColumn("order", F.xxhash64("doc_id", "size")), "document_sizes")
    totals = sized.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).collect()
    blocks = {row.source: -(-row.bytes // block_bytes) for row in totals}
    schedule = _schedule(docs.sparkSession, fair_slots(weights, blocks))
    groups = sum(row.rows for row in totals) // GROUP_ROWS + 1
    sized = sized.withColumn("group", F.pmod("order", F.lit(groups)))
    sums = sized.groupBy("source", "group").agg(F.sum("size").alias("group_size"))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "group", F.coalesce(F.sum("group_size").over(before), F.lit(0)).alias("group_start"))
    within = Window.partitionBy("source", "group").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, ["source", "group"])
        .withColumn("start", F.col("group_start") + F.col("start"))
        .withColumn("block", F.floor(F.col("start") / block_bytes))
    )
    last = F.lit(LAST_SLOT) + F.col("block")
    return placed.join(schedule, ["source", "block"], "left").select(
        "doc_id", "source", "block", F.coalesce("slot", last).alias("slot"), F.col("start").alias("place")
    )


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents themselves, sorted into the mix, with all their columns.

    The documents are numbered and written first, so rows with a missing or a repeated id have places of their own.
    """
    row = unused_name(docs.columns, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    placed = mix_sources(numbered.select(F.col(row).alias("doc_id"), "source", "text"), weights, block_bytes)
    place = unused_name([*docs.columns, row], "place")
    placed = placed.select(F.col("doc_id").alias(row), F.struct("slot", "source", "place").alias(place))
    return numbered.join(placed, row).orderBy(place).select(docs.columns)
