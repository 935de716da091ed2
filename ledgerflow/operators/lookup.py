"""Joins from a large fact table to a dimension that grows with the data.

When a dimension is too large to broadcast, these joins sample the facts to detect hot keys. If the
facts are expensive to compute, pass ``like``: a cheaper DataFrame with the same join keys to sample
instead, typically the one the facts were derived from.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.sizing import fits_in_memory, is_small, sized
from ledgerflow.operators.skew import (
    ROW_HASH,
    SAMPLE_FLAG_COLUMN,
    find_hot_keys,
    salted_join,
    with_row_hash,
)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join facts to a dimension, broadcasting it if small and salting hot keys otherwise.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    dimension = sized(dimension)
    if is_small(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    return salted_join(facts, dimension, on, how, find_hot_keys(like or facts, on))


def explode_role_keys(
    facts: DataFrame, key: str, roles: Mapping[str, str], on: Sequence[str] = ()
) -> DataFrame:
    """Return one row per fact and role, with the ``on`` columns and the role column as ``key``."""
    flag_columns = {SAMPLE_FLAG_COLUMN}.intersection(facts.columns)
    return facts.selectExpr(
        *on, *flag_columns, f"explode(array({', '.join(roles.values())})) AS {key}"
    )


def lookup_join_roles(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Mapping[str, str],
    on: Sequence[str] = (),
    like: DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """Left-join a role-playing dimension with unique keys once per role, e.g. sender and receiver.

    ``roles`` maps a prefix to the fact column that joins to the dimension's ``key``; ``on`` lists
    additional join keys. Every other dimension column is added once per role, as
    ``<prefix>_<column>``. The dimension is computed once and the facts are sampled at most once.

    Set ``wide`` when the facts are much larger than the dimension. They are then shuffled (once per
    role) only if the dimension does not fit in executor memory.
    """
    dimension = sized(dimension)
    can_broadcast = (
        fits_in_memory(dimension, [*on, key]) if wide else is_small(dimension)
    )
    hot_keys = (
        None
        if can_broadcast
        else find_hot_keys(explode_role_keys(like or facts, key, roles, on), [*on, key])
    )
    value_columns = [
        name for name in dimension.columns if name != key and name not in on
    ]
    facts = facts if hot_keys is None else with_row_hash(facts)
    for prefix, column in roles.items():
        role_dimension = dimension.selectExpr(
            *on,
            f"{key} AS {column}",
            *(f"{name} AS {prefix}_{name}" for name in value_columns),
        )
        if can_broadcast:
            facts = facts.join(F.broadcast(role_dimension), [*on, column], "left")
        else:
            facts = salted_join(
                facts, role_dimension, [*on, column], "left", hot_keys, unique=True
            )
    return facts if hot_keys is None else facts.drop(ROW_HASH)
