"""Backtest alert policies to find those that detect depegs with the fewest false alerts."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.times import HOUR, MINUTE, to_micros, time_between
from ledgerflow.operators.frames import create_literal_df, cross_join_config
from ledgerflow.risk.signals import explode_lookback_hours
from ledgerflow.sources.scratch import materialize

_POLICY_COLUMNS = ["threshold_pct", "hold_hours", "cooldown_hours"]


@dataclass(frozen=True)
class PolicyGrid:
    """Parameter grid of alert policies. Each combination alerts once the outflow share has met the
    threshold for ``hold_hours`` consecutive hours, then suppresses alerts during the cooldown.
    """

    threshold_pct: Sequence[int] = (15, 20, 25, 30)
    hold_hours: Sequence[int] = (1, 3, 6)
    cooldown_hours: Sequence[int] = (6, 24)


DEFAULT_GRID = PolicyGrid()


def generate_alerts(signals: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the ``token`` and ``hour_ts`` of every alert each policy raises on the hourly signals.

    Cooldowns depend on previous alerts, so each token's hours are collected and folded in order.
    The array size is bounded by the time range, regardless of transfer volume.
    """
    hour_micros = to_micros(HOUR)
    sustained_hours_sql = "filter(hours, (hour, at) -> get(hours, int(at - hold_hours + 1)) = hour - hold_hours + 1)"
    alert_hours_sql = f"""aggregate({sustained_hours_sql}, CAST(array() AS ARRAY<BIGINT>), (raised, hour) ->
        IF(hour - try_element_at(raised, -1) < cooldown_hours,
           raised, array_append(raised, hour)))"""
    return (
        cross_join_config(signals, policies)
        .where("dex_out_share >= threshold_pct / 100")
        .groupBy(*_POLICY_COLUMNS, "token")
        .agg(
            F.expr(
                f"sort_array(collect_list(unix_micros(hour_ts) DIV {hour_micros})) AS hours"
            )
        )
        .selectExpr(*_POLICY_COLUMNS, "token", f"explode({alert_hours_sql}) AS hour")
        .selectExpr(
            *_POLICY_COLUMNS,
            "token",
            f"timestamp_micros(hour * {hour_micros}) AS hour_ts",
        )
    )


def rank_policies(
    signals: DataFrame, episodes: DataFrame, grid: PolicyGrid = DEFAULT_GRID
) -> DataFrame:
    """Rank policies by matching their alerts to depeg episodes that start within 48 hours.

    ``place`` ranks by most episodes detected, then by fewest false alerts.
    """
    schema = ", ".join(f"{name} bigint" for name in _POLICY_COLUMNS)
    policies = create_literal_df(
        signals.sparkSession, set(product(*astuple(grid))), schema
    )
    episodes = materialize(episodes.select("token", "start_ts"))
    alerts_with_episodes = materialize(
        generate_alerts(signals, policies).join(
            explode_lookback_hours(episodes, timedelta(hours=48)),
            ["token", "hour_ts"],
            "left",
        )
    )
    alert_counts = alerts_with_episodes.groupBy(*_POLICY_COLUMNS).agg(
        F.expr("count(DISTINCT token, hour_ts) AS alerts"),
        F.expr("count_if(start_ts IS NULL) AS false_alerts"),
    )
    detection_stats = (
        alerts_with_episodes.where("start_ts IS NOT NULL")
        .groupBy(*_POLICY_COLUMNS, "token", "start_ts")
        .agg(F.max(time_between("hour_ts", "start_ts", MINUTE)).alias("lead"))
        .groupBy(*_POLICY_COLUMNS)
        .agg(
            F.expr("count(*) AS caught_episodes"),
            F.expr("avg(lead) AS mean_lead_minutes"),
        )
    )
    count_columns = ["alerts", "false_alerts", "caught_episodes"]
    rank_window = Window.orderBy(
        F.desc("caught_episodes"), "false_alerts", *_POLICY_COLUMNS
    )
    return (
        policies.join(alert_counts, _POLICY_COLUMNS, "left")
        .join(detection_stats, _POLICY_COLUMNS, "left")
        .fillna(0, count_columns)
        .select(
            *_POLICY_COLUMNS,
            *count_columns,
            (episodes.count() - F.col("caught_episodes")).alias("missed_episodes"),
            "mean_lead_minutes",
            F.row_number().over(rank_window).cast("bigint").alias("place"),
        )
    )
