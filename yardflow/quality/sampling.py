"""Sample the extracts by visit for trial runs of the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardflow.operators.skew import join_lookup
from yardflow.sources.extracts import Extracts
from yardflow.sources.scratch import materialize
from yardflow.sources.store import TableStore

HASH_BUCKETS = 1_000_000


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a sampling predicate that hashes only `item_key` and `seed`, so the sample is deterministic."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), "item_key"), F.lit(HASH_BUCKETS))
        < fraction * HASH_BUCKETS
    )


def sample_extracts(
    extracts: Extracts, sample_store: TableStore, fraction: float = 0.05, seed: int = 0
) -> None:
    """Store all rows for about `fraction` of the visits, plus the full yard map, so that joins stay intact.

    The sampling filter is applied as each extract is scanned. Only the remaining rows are semi-joined
    to the sampled visit keys, which drops orphaned keys.
    """
    in_sample = is_sampled(fraction, seed)
    sampled_keys = materialize(
        extracts.item.filter(in_sample).select("item_key").dropna().distinct()
    )
    tables = {
        name: (
            join_lookup(df.filter(in_sample), sampled_keys, ["item_key"], "left_semi")
            if "item_key" in df.columns
            else df
        )
        for name, df in extracts.by_name().items()
    }
    with sample_store.update() as transaction:
        transaction.replace_all(tables)
