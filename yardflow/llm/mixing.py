"""Mix overlapping sources to target weights while minimising document repetition.

Documents that belong to the same set of sources (a membership *pattern*) are interchangeable, so the
corpus is aggregated to one size per pattern. A minimum-cost flow allocates those sizes to the source
quotas, and a seeded hash ordering within each pattern selects the documents for each flow.
"""

from __future__ import annotations

import json
from collections import Counter, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.llm.frames import HASH_RANGE, seeded_hash, with_offsets
from yardflow.operators.relational import collect_bounded, create_literal_df
from yardflow.sources.scratch import materialize

Source = str | None
Pattern = tuple[Source, ...]
Weights = Mapping[Source, float]

# The flow network is solved on the driver and the result is broadcast, so exceeding this limit is an error.
MAX_PATTERNS = 200_000

# When a flow ends mid-document, scan about LOOK_AHEAD documents for a closer fit, skipping at most MAX_SKIPS.
LOOK_AHEAD = 1_000
MAX_SKIPS = 16


def cyclic_weights(
    sources: Sequence[Source], cycle: Sequence[float] = (1, 2, 3)
) -> Weights:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: cycle[i % len(cycle)] for i, source in enumerate(sorted_sources)}


def allocate_budget(
    budget: int, weights: Weights, limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing any excess over a source's limit to the others by weight."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(limits, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        targets[source] = min(
            Fraction(limits[source]),
            budget_left * positive_weights[source] / weight_left,
        )
        budget_left = budget_left - targets[source]
        weight_left = weight_left - positive_weights[source]
    return targets


def round_quotas(targets: Mapping[Source, Fraction]) -> dict[Source, int]:
    """Round each target up or down while preserving the total."""
    boundaries = map(int, accumulate(targets.values(), initial=0))
    return {
        source: end - start
        for source, (start, end) in zip(targets, pairwise(boundaries), strict=True)
    }


def _find_augmenting_path(
    start: Pattern,
    flows: Mapping[Source, Counter],
    unmet_quotas: Mapping[Source, int],
    dead_ends: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find a path of arcs from `start` to an unmet quota using breadth-first search.

    Each pattern after the first reroutes flow from the previous arc's source to its own arc's source.
    """
    queue = deque([(start, source)] for source in start if source not in dead_ends)
    visited = set(start)
    while queue:
        path = queue.popleft()
        _, current = path[-1]
        if unmet_quotas[current]:
            return path
        for pattern in +flows[current]:
            queue.extend(
                [*path, (pattern, other)]
                for other in pattern
                if other not in visited and other not in dead_ends
            )
            visited.update(pattern)
    dead_ends.update(visited)
    return []


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter]:
    """Solve min-cost max-flow from patterns to quotas, returning the amount each source draws from each pattern.

    Each pattern has one incoming arc per epoch, with capacity equal to the pattern's size and a cost
    that increases with the epoch. All other arcs have zero cost. Successive shortest paths therefore
    saturate the epochs in order, and the flow is optimal for any convex repetition cost.
    """
    flows = {source: Counter() for source in quotas}
    unmet_quotas = dict(quotas)
    dead_ends = set()
    for _ in range(max_epochs):
        for start, capacity in sizes.items():
            while capacity and (
                path := _find_augmenting_path(start, flows, unmet_quotas, dead_ends)
            ):
                _, end = path[-1]
                reverse_arcs = [
                    (pattern, source) for (_, source), (pattern, _) in pairwise(path)
                ]
                bottleneck = min(
                    capacity,
                    unmet_quotas[end],
                    *(flows[source][pattern] for pattern, source in reverse_arcs),
                )
                for pattern, source in path:
                    flows[source][pattern] += bottleneck
                for pattern, source in reverse_arcs:
                    flows[source][pattern] -= bottleneck
                capacity, unmet_quotas[end] = (
                    capacity - bottleneck,
                    unmet_quotas[end] - bottleneck,
                )
    return flows


def _find_closest_cutoff(
    candidates: Column, stop_offset: Column, max_skips: Column
) -> Column:
    """Return the cutoff closest to `stop_offset`: the `last` hash to include and the hashes `skipped` before it.

    `candidates` starts at the document containing the stop offset. Documents that fit the remaining gap
    are included, and up to `max_skips` that don't are skipped. The error (`miss`) is at most half the
    size of the first candidate.
    """

    def make_cutoff(error: Column, last_hash: Column, skipped: Column) -> Column:
        return F.struct(
            F.abs(error).alias("miss"),
            last_hash.alias("last"),
            skipped.alias("skipped"),
        )

    def make_state(gap: Column, skipped: Column, best: Column) -> Column:
        return F.struct(gap.alias("gap"), skipped.alias("skipped"), best.alias("best"))

    def update_state(acc: Column, document: Column) -> Column:
        remaining = acc["gap"] - document["size"]
        skipped = acc["skipped"]
        best = F.least(acc["best"], make_cutoff(remaining, document["lot"], skipped))
        return (
            F.when(F.size(skipped) > max_skips, acc)
            .when(remaining >= 0, make_state(remaining, skipped, best))
            .otherwise(
                make_state(
                    acc["gap"], F.concat(skipped, F.array(document["lot"])), best
                )
            )
        )

    gap = stop_offset - candidates[0]["offset"]
    empty_array = F.array().cast("array<long>")
    return F.aggregate(
        candidates,
        make_state(
            gap, empty_array, make_cutoff(gap, candidates[0]["lot"] - 1, empty_array)
        ),
        update_state,
    )["best"]


def _compute_cutoffs(
    doc_sizes: DataFrame,
    pattern_sizes: Mapping[str, int],
    flows: Mapping[Source, Counter],
) -> DataFrame:
    """Compute the ordered cutoffs (`marks`) that divide each pattern's documents among its sources.

    A cutoff holds the number of full `epochs` and the `end` of a partial epoch. Only a pattern's last
    source may skip documents, because each source resumes from the previous source's cutoff.
    """
    stops, start = [], 0
    for key, size in pattern_sizes.items():
        pattern, consumed = tuple(json.loads(key)), 0
        active_sources = [source for source in pattern if flows[source][pattern]]
        for position, source in enumerate(active_sources, start=1):
            consumed += flows[source][pattern]
            stops.append(
                (
                    key,
                    position,
                    source,
                    consumed // size,
                    start + consumed % size,
                    MAX_SKIPS * (position == len(active_sources)),
                )
            )
        start += size
    schema = "pattern string, turn int, source string, epochs int, stop long, skips int"
    stops = create_literal_df(doc_sizes.sparkSession, stops, schema)
    sizes_by_hash = doc_sizes.groupBy("pattern", "lot").agg(F.sum("size").alias("size"))
    offsets = with_offsets(sizes_by_hash, ["pattern", "lot"], F.col("size")).join(
        F.broadcast(stops), "pattern"
    )
    remaining = offsets.filter(
        F.col("offset") + F.greatest("size", F.lit(1)) > F.col("stop")
    )
    # Hashes (`lot`) are uniform, so a range filter finds the next documents without ranking a huge pattern in one task.
    upper_bound = F.min("lot") + LOOK_AHEAD * (
        (HASH_RANGE - F.min("lot")) / F.count("*")
    )
    upper_bounds = materialize(
        remaining.groupBy("pattern", "turn").agg(upper_bound.alias("horizon"))
    )
    candidates = remaining.join(F.broadcast(upper_bounds), ["pattern", "turn"]).filter(
        F.col("lot") <= F.col("horizon")
    )
    sorted_candidates = F.sort_array(F.collect_list(F.struct("lot", "offset", "size")))
    cutoffs = candidates.groupBy(stops.columns).agg(sorted_candidates.alias("ahead"))
    cutoffs = cutoffs.withColumn(
        "end", _find_closest_cutoff(F.col("ahead"), F.col("stop"), F.col("skips"))
    )
    sorted_cutoffs = F.sort_array(
        F.collect_list(F.struct("turn", "source", "epochs", "end"))
    )
    return materialize(cutoffs.groupBy("pattern").agg(sorted_cutoffs.alias("marks")))


@dataclass(frozen=True)
class Mix:
    """The result of `mix_sources`.

    `copies` is the mixed corpus, with each input row repeated once per selection. `documents` has each
    input row once, plus a `drawn_for` array of the source that each copy counts towards. `sources` has
    each source's `source_size`, its `target` and the amount `routed` to it.
    """

    copies: DataFrame
    documents: DataFrame
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Sample whole documents, each at most `max_epochs` times, to split `budget` across sources by weight.

    `sources` is the array of sources a document belongs to, and `size` is its token count. `weights` may
    be a function of the sources found. The budget defaults to the corpus size. Each target is capped at
    `max_epochs` times the source's size. Sources that compete for the same documents may receive less
    than their targets. The amount a source samples from a pattern is within one document of its flow,
    and usually much closer, because shorter documents can replace one that exceeds the remaining flow.

    Null is treated as a regular source. A null array or a source without a weight contributes nothing.
    A null or negative size counts as 0. Sampling depends only on ids, sizes, sources and the seed, so
    rows with the same id and sources are selected equally often. All columns pass through regardless
    of name, and the text is never shuffled. Empty input produces an empty mix.
    """
    pattern_key = F.to_json(
        F.sort_array(
            F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
        )
    )
    key_cols = [pattern_key.alias("pattern"), seeded_hash("doc_id", seed).alias("lot")]
    doc_sizes = materialize(
        docs.select(*key_cols, F.greatest(size.cast("long"), F.lit(0)).alias("size"))
    )
    sizes_by_key = dict(
        sorted(
            collect_bounded(
                doc_sizes.groupBy("pattern").sum("size"),
                MAX_PATTERNS,
                "sets of sources",
            )
        )
    )
    pattern_sizes = {
        tuple(json.loads(key)): total for key, total in sizes_by_key.items()
    }
    source_sizes = Counter()
    for pattern, total in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, total))

    targets = allocate_budget(
        sum(pattern_sizes.values()) if budget is None else budget,
        weights(list(source_sizes)) if callable(weights) else weights,
        {source: max_epochs * total for source, total in source_sizes.items()},
    )
    flows = solve_min_cost_flow(pattern_sizes, round_quotas(targets), max_epochs)
    source_stats = [
        (source, total, float(targets[source]), flows[source].total())
        for source, total in source_sizes.items()
    ]

    def assign_copies(acc: Column, cutoff: Column) -> Column:
        in_partial_epoch = (F.col("lot") <= cutoff["end"]["last"]) & ~F.array_contains(
            cutoff["end"]["skipped"], F.col("lot")
        )
        num_copies = cutoff["epochs"] + in_partial_epoch.cast("int")
        return F.concat(acc, F.array_repeat(cutoff["source"], num_copies - F.size(acc)))

    cutoffs = _compute_cutoffs(doc_sizes, sizes_by_key, flows)
    empty_array = F.array().cast("array<string>")
    # Wrap the input columns in a struct to avoid column name collisions.
    keyed = docs.select(F.struct("*").alias("row"), *key_cols)
    with_cutoffs = keyed.join(F.broadcast(cutoffs), "pattern", "left")
    assigned = with_cutoffs.select(
        "row",
        F.coalesce(F.aggregate("marks", empty_array, assign_copies), empty_array).alias(
            "drawn_for"
        ),
    )
    return Mix(
        assigned.select("row", F.explode("drawn_for")).select("row.*"),
        assigned.select(
            F.col("row").withField("drawn_for", F.col("drawn_for")).alias("row")
        ).select("row.*"),
        create_literal_df(
            docs.sparkSession,
            source_stats,
            "source string, source_size long, target double, routed long",
        ),
    )
