"""Repeatable stratified splits and label indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.joins import null_safe_join
from churnlens.operators.ranking import rank_within_groups

# Label classes are parameters of the model; more than this many is refused.
MAX_CLASSES = 1000


def _hash_order(seed: int, keys: Sequence[str]) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def stratified_split(df: DataFrame, keys: Sequence[str], label: str, test_size: float = 0.2,
                     seed: int = 1100) -> DataFrame:
    """Add ``set`` = 'test' for exactly round(test_size * n) rows of each class, else 'train'.

    Rows are ordered within their class by a hash of (seed, keys), so the
    split depends on the seed and the keys alone, never on partitioning or
    row order.  Rounding is half to even.  Rows without a label are a class of their own.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    quota = counts.select(label, F.bround(F.col("_class_n") * F.lit(test_size), 0)
                          .cast("bigint").alias("_quota"))
    ranked = rank_within_groups(df, [label], _hash_order(seed, keys), list(keys))
    return (null_safe_join(ranked, quota, [label])
            .withColumn("set", F.when(F.col("_rank") < F.col("_quota"), "test").otherwise("train"))
            .drop("_rank", "_quota"))


def stratified_folds(df: DataFrame, keys: Sequence[str], label: str, k: int = 5,
                     seed: int = 1100, fold_column: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1, dealing each class's hash-ordered rows round-robin over the folds."""
    ranked = rank_within_groups(df, [label], _hash_order(seed + 1, keys), list(keys))
    return ranked.withColumn(fold_column, (F.col("_rank") % k).cast("int")).drop("_rank")


def sorted_classes(df: DataFrame, label: str) -> list:
    """Distinct non-null labels, sorted as numbers for numeric labels and as text otherwise."""
    classes = [r[0] for r in df.select(label).where(F.col(label).isNotNull()).distinct()
               .limit(MAX_CLASSES + 1).collect()]
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes in {label}")
    return sorted(classes)


def binarize_labels(df: DataFrame, label: str, classes: Sequence | None = None,
                    prefix: str | None = None) -> tuple[DataFrame, list]:
    """Indicator columns over the sorted classes; two classes give one column (the second).

    Rows with a null label are left out.  Returns the frame and the classes.
    """
    classes = list(classes) if classes is not None else sorted_classes(df, label)
    prefix = prefix or label
    rows = df.where(F.col(label).isNotNull())
    chosen = classes[1:] if len(classes) == 2 else classes
    return rows.withColumns({f"{prefix}_{c}": F.when(F.col(label) == F.lit(c), 1).otherwise(0)
                             for c in chosen}), classes


def inverse_labels(df: DataFrame, classes: Sequence, prefix: str, label: str) -> DataFrame:
    """Map indicator columns back to the label value."""
    if len(classes) == 2:
        value = F.when(F.col(f"{prefix}_{classes[1]}") == 1, F.lit(classes[1])) \
            .otherwise(F.lit(classes[0]))
    else:
        value = F.coalesce(*[F.when(F.col(f"{prefix}_{c}") == 1, F.lit(c)) for c in classes])
    return df.withColumn(label, value)
