"""Join helpers: null-safe keys and folds of left joins onto a spine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` in which a null key matches a null key; keys come from the left."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, same).drop(*(f"_right_{k}" for k in keys))


def left_join_all(spine: DataFrame, blocks: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join each block onto the spine by ``keys``.

    Two blocks sharing a non-key column is an error rather than a silent rename.
    """
    seen = set(spine.columns)
    out = spine
    for block in blocks:
        extra = [c for c in block.columns if c not in keys]
        clash = seen.intersection(extra)
        if clash:
            raise ValueError(f"columns appear in more than one table: {sorted(clash)}")
        seen.update(extra)
        out = out.join(block, list(keys), "left")
    return out
