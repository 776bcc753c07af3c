"""Mix sources to target weights by Pfair scheduling.

Time is a row of slots, each for one block of one source. With a share w of the slots,
block k of a source is released at slot floor(k / w) and due by slot ceil((k + 1) / w);
in each slot the released block with the earliest deadline goes first. So after any number
of slots every source has had its share of them, to within less than one block.

The schedule depends on the weights and the sources' lengths alone and repeats itself, so
one period of it is worked out beforehand. Documents then find their own slots in parallel.
When a source runs out, the others go on by their weights among themselves: every document
is in the mix exactly once.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import names_kept, running_total, text_or_empty, without

MAX_SOURCES = 2_000  # their schedule has up to 4 million slots
DAMPED = 0.5  # power of a source's size that keeps large ones from drowning small ones


def whole_weights(weights: dict[str, float], period: int) -> dict[str, int]:
    """Weights as whole numbers that add up to about `period`, at least 1 each."""
    total = sum(weights.values())
    return {source: max(1, round(weight * period / total)) for source, weight in weights.items()}


def period_for(weights: dict[str, float]) -> int:
    """Slots of a period in which the smallest weight comes out to within a fifth of its share."""
    return min(40_000, max(1_000, round(2.5 * sum(weights.values()) / min(weights.values()))))


def schedule_period(weights: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks in one period of sum(weights) slots, earliest deadline first."""
    period = sum(weights.values())
    waiting = [(0, -(-period // weight), source, 0) for source, weight in sorted(weights.items())]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {source: [] for source in weights}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, due, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (due, source, block))
        _, source, block = heapq.heappop(ready)
        slots[source].append(slot)
        block, weight = block + 1, weights[source]
        if block < weight:
            heapq.heappush(waiting, (block * period // weight, -(-(block + 1) * period // weight), source, block))
    return slots


def plan_mix(blocks: dict[str, int], weights: dict[str, int]) -> list[tuple]:
    """Phases of the mix: in each, the sources that still have blocks share the slots.

    Returns rows (source, first block, blocks a period, slots a period, first slot, slots of
    a period's blocks), one for each source and phase.
    """
    left, phases, start = {source: count for source, count in blocks.items() if count}, [], 0
    while left:
        active = {source: weights[source] for source in left}
        slots, period = schedule_period(active), sum(active.values())
        # The phase ends with the slot in which the first source gives its last block.
        end = 1 + min((n - 1) // active[s] * period + slots[s][(n - 1) % active[s]] for s, n in left.items())
        full, rest = divmod(end, period)
        for source, count in list(left.items()):
            weight = active[source]
            phases.append((source, blocks[source] - count, weight, period, start, slots[source]))
            count -= full * weight + sum(slot < rest for slot in slots[source])
            if count:
                left[source] = count
            else:
                del left[source]
        start += end
    return phases


@names_kept
def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    default_weight: float = 1.0,
    block_chars: int = 20_000,
    period: int | None = None,
    size_power: float = 0.0,
    source_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``mix_slot`` and ``mix_offset``; sorted by them, the documents are the mix.

    A source's documents, in an order that a hash of their ids shuffles, form one stretch
    of text that is cut into blocks of `block_chars` characters; a document belongs to the
    block in which it starts, and ``mix_offset`` is its place there. A document longer than
    a block leaves the slots of the blocks it covers empty, so shares count text and not
    documents. Sources without a weight get `default_weight`, times their number of characters to the
    power of `size_power`: 0 gives equal shares, 1 the shares they have, `DAMPED` something
    between. Weights must be positive; in a `period` of slots they become whole numbers. Null
    sources are one source and null texts empty. A document counts one character more than
    it has. All rows stay; earlier columns of these names are replaced. There can be
    `MAX_SOURCES` sources, whose schedule all tasks get (`period` numbers for each phase).
    """
    rows = without(docs, "mix_slot", "mix_offset").withColumns(
        {
            # Null sources get a name that no other can have.
            "_source": F.when(F.col(source_column).isNull(), "").otherwise(F.concat(F.lit("="), source_column)),
            "_chars": F.char_length(text_or_empty(text_column)).cast("long") + 1,
        }
    )
    sizes = rows.groupBy("_source").agg(F.sum("_chars").alias("chars")).limit(MAX_SOURCES + 1).collect()
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    blocks = {row["_source"]: -(-row["chars"] // block_chars) for row in sizes}
    wanted = {
        row["_source"]: (weights or {}).get(row["_source"][1:] if row["_source"] else None, default_weight * row["chars"] ** size_power)
        for row in sizes
    }
    if any(weight <= 0 for weight in wanted.values()):
        raise ValueError("weights must be positive")
    phases: dict[str, list[tuple]] = {}
    for source, *phase in plan_mix(blocks, whole_weights(wanted, period or period_for(wanted))) if blocks else []:
        phases.setdefault(source, []).append(tuple(phase))
    plan = docs.sparkSession.createDataFrame(
        list(phases.items()),
        "_source string, _phases array<struct<first: long, weight: long, period: long, start: long, slots: array<long>>>",
    )
    placed = running_total(rows, "_source", [id_column], "_chars", "_before").join(F.broadcast(plan), "_source")
    block = F.floor(F.col("_before") / block_chars)
    phase = F.element_at(F.filter("_phases", lambda p: p["first"] <= F.col("_block")), -1)
    inside = F.col("_block") - F.col("_phase.first")
    weight = F.col("_phase.weight")
    return (
        placed.withColumn("_block", block)
        .withColumn("_phase", phase)
        .withColumn(
            "mix_slot",
            F.col("_phase.start")
            + F.floor(inside / weight) * F.col("_phase.period")
            + F.get("_phase.slots", (inside % weight).cast("int")),
        )
        .withColumn("mix_offset", F.col("_before") % block_chars)
        .drop("_source", "_chars", "_before", "_phases", "_block", "_phase")
    )


def in_mix_order(docs: DataFrame, **options) -> DataFrame:
    """The rows and columns of `docs`, range-partitioned and sorted in the order of the mix."""
    mixed = mix_sources(docs, **options)
    order = ["mix_slot", "mix_offset"]
    kept = [c for c in mixed.columns if c not in order]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*kept)
