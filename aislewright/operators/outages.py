"""Sessionize blocked fetches into outages."""

from pyspark.sql import DataFrame

from aislewright.frames import add, aggregate_by, sql
from aislewright.functions.clock import time_bucket
from aislewright.operators.keyed import lookup, with_running_aggregates

EPISODE_GAP_SECONDS = 300


def sessionize_outages(
    blocked_fetches: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Return (started_at, ended_at, fetches, urls) per outage. A gap longer than ``gap_seconds`` starts a new outage.

    To avoid a global sort, fetches are grouped into time buckets of ``gap_seconds``. Only the first fetch in a bucket
    can start an outage, and the previous bucket is enough to determine whether it does.
    """
    fetches_df = add(
        blocked_fetches,
        slot=time_bucket("fetched_at", gap_seconds),
        micros="unix_micros(fetched_at)",
    )
    buckets_df = sql(
        f"""
        SELECT slot, (first_at - previous_at > {gap_seconds * 1_000_000}) IS NOT FALSE AS opens
        FROM (
            SELECT slot + ahead AS slot, min(IF(ahead = 0, micros, NULL)) AS first_at,
                max(IF(ahead = 1, micros, NULL)) AS previous_at
            FROM @fetches LATERAL VIEW explode(array(0, 1)) AS ahead GROUP BY 1)
        WHERE first_at IS NOT NULL
        """,
        fetches=fetches_df,
    )
    cumulative_df = with_running_aggregates(
        buckets_df, [], ["slot"], sums={"opened": "INT(opens)"}
    )
    episodes_df = cumulative_df.selectExpr("slot", "opened + INT(opens) AS episode")
    sessionized_df = lookup(fetches_df, episodes_df, ["slot"], spread_by="fetch_id")
    return aggregate_by(
        sessionized_df,
        ["episode"],
        started_at="min(fetched_at)",
        ended_at="max(fetched_at)",
        fetches="count(*)",
        urls="count(DISTINCT url)",
    ).drop("episode")
