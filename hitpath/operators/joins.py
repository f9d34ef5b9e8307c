"""A left join that keeps NULL keys out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nonnull_keys(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_key_may_be_null: bool = True,
) -> DataFrame:
    """Left join on ``left_key == right_key`` that keeps NULL left keys out of the shuffle.

    A left row with a NULL key can never match, but a plain outer join would
    send every such row to the single reducer that owns the NULL hash. Those
    rows bypass the join instead and get NULL right-hand columns. When
    ``left`` ends in a shuffle, both branches reuse the same exchange. When
    the caller knows the key is never NULL (``left_key_may_be_null=False``)
    or the schema says so, it is a plain left join.
    """
    key = F.col(left_key)
    if not left_key_may_be_null or not left.schema[left_key].nullable:
        return left.join(right.where(F.col(right_key).isNotNull()), key == right[right_key], "left")
    matched = left.where(key.isNotNull()).join(
        right.where(F.col(right_key).isNotNull()),
        key == right[right_key],
        "left",
    )
    missing = left.where(key.isNull())
    for field in right.schema.fields:
        if field.name not in missing.columns:
            missing = missing.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(missing.select(*matched.columns))
