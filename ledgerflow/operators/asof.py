"""As-of and interval joins that look up the state in effect at a given time or block.

Facts are never sorted, and each fact matches at most one tick. Only the distinct keys and times
of the facts are merged with the ticks; the matches are then equi-joined back to the facts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.folds import LATEST
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.ordered import order_within_keys


def find_asof_matches(
    probes: DataFrame,
    ticks: DataFrame,
    on: Sequence[str],
    at: str,
    values: Sequence[str],
    tiebreak: Sequence[str] = (),
    nearest: bool = False,
) -> DataFrame:
    """Return the ``values`` of the latest tick as of each distinct ``(*on, at)`` in ``probes``.

    Exact time matches and ticks with null values are included. Among ticks at the same time, the
    greatest by ``tiebreak`` is used. With ``nearest``, a later tick is used if it is strictly
    closer; ``at`` must then be numeric. Unmatched probes are dropped.
    """
    join_keys = [*on, at]
    tick_values = F.max(F.struct(*tiebreak, F.struct(*values).alias("v")))["v"]
    deduped_ticks = (
        ticks.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(tick_values.alias("_values"))
    )
    distinct_probes = (
        probes.select(*join_keys).dropna().distinct().withColumn("_asked", F.lit(True))
    )

    tick = f"IF(_values IS NULL, NULL, struct({at} AS at, _values AS v))"
    history = order_within_keys(
        deduped_ticks.join(distinct_probes, join_keys, "full"), on, [at]
    ).running(LATEST, _match=tick)
    if nearest:
        later_is_closer = f"_match IS NULL OR _later.at - {at} < {at} - _match.at"
        history = history.running(LATEST, reverse=True, _later=tick).derive(
            _match=f"IF({later_is_closer}, _later, _match)"
        )
    return history.rows.where("_asked AND _match IS NOT NULL").select(
        *join_keys, "_match.v.*"
    )


def find_interval_matches(
    probes: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    at: str,
    values: Sequence[str],
) -> DataFrame:
    """Return the ``values`` of the interval containing each distinct ``(*on, at)`` in ``probes``.

    Intervals are ``[from_block, to_block_excl)``, with a null ``to_block_excl`` if open-ended.
    Intervals for the same key may be empty or leave gaps, but must not overlap.
    """
    starts = intervals.where("(from_block < to_block_excl) IS NOT FALSE").withColumn(
        at, F.col("from_block")
    )
    latest = find_asof_matches(probes, starts, on, at, [*values, "to_block_excl"])
    return latest.where(f"({at} < to_block_excl) IS NOT FALSE").drop("to_block_excl")


def asof_join(
    facts: DataFrame,
    ticks: DataFrame,
    on: Sequence[str],
    at: str,
    values: Sequence[str],
    tiebreak: Sequence[str] = (),
    nearest: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join the ``values`` from ``find_asof_matches`` to the facts, keeping one row per fact.

    The facts are read twice unless ``like`` provides a cheaper DataFrame containing all of their
    ``(*on, at)`` combinations.
    """
    matches = find_asof_matches(like or facts, ticks, on, at, values, tiebreak, nearest)
    return lookup_join(facts, matches, [*on, at], like=like)
