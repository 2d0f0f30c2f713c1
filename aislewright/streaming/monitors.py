"""Streaming jobs that monitor a crawl's backlog, blocked fetches and price changes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from aislewright.frames import add, aggregate_by, sql
from aislewright.functions.clock import truncate_to_utc_hour
from aislewright.operators.fetches import get_blocked_fetches, with_state
from aislewright.operators.history import (
    get_in_order_observations,
    get_price_observations,
)
from aislewright.operators.keyed import last_per_key
from aislewright.operators.outages import EPISODE_GAP_SECONDS, sessionize_outages
from aislewright.sources.scratch import materialize, materialize_with_metric
from aislewright.sources.tables import Table
from aislewright.streaming.runner import foreach_batch_writer

SLOW_AFTER_SECONDS = 3600

_EPISODE_SCHEMA = (
    "started_at TIMESTAMP, ended_at TIMESTAMP, fetches BIGINT, urls BIGINT"
)
_ALERT_SCHEMA = "detail_id BIGINT, link STRING, extracted_at TIMESTAMP, old_price DOUBLE, new_price DOUBLE, ratio DOUBLE"
_LATEST_PRICE_SCHEMA = "link STRING, extracted_at TIMESTAMP, price DOUBLE"


def track_backlog(
    listing_records: DataFrame, detail_records: DataFrame, table_path: str
) -> DataStreamWriter:
    """Track each run's links as 'open', 'done', 'slow' or 'unlisted', regardless of record arrival order.

    The two streams are unioned and aggregated rather than joined, so the state is two timestamps per link and run.
    """
    events = listing_records.selectExpr("run_id", "link", "seen_at").unionByName(
        detail_records.selectExpr("run_id", "link", "extracted_at"),
        allowMissingColumns=True,
    )
    statuses = add(
        aggregate_by(
            events,
            ["run_id", "link"],
            first_seen_at="min(seen_at)",
            first_extracted_at="min(extracted_at)",
        ),
        wait_seconds="(unix_micros(first_extracted_at) - unix_micros(first_seen_at)) / 1e6",
        status=f"""CASE WHEN first_extracted_at IS NULL THEN 'open' WHEN first_seen_at IS NULL THEN 'unlisted'
            WHEN wait_seconds > {SLOW_AFTER_SECONDS} THEN 'slow' ELSE 'done' END""",
    )
    return _upsert_aggregate(statuses, table_path, ["run_id", "link"])


def track_block_rate(fetches: DataFrame, table_path: str) -> DataStreamWriter:
    """Track the fraction of blocked fetches per page kind and UTC hour, so that the fetcher can be throttled."""
    hourly_counts = aggregate_by(
        add(with_state(fetches), hour_start=truncate_to_utc_hour("fetched_at")),
        ["page_kind", "hour_start"],
        fetches="count(*)",
        blocked="count_if(state = 'blocked')",
        no_content="count_if(state = 'no_content')",
    )
    return _upsert_aggregate(
        add(hourly_counts, block_rate="blocked / fetches"),
        table_path,
        ["page_kind", "hour_start"],
    )


def track_outages(
    fetches: DataFrame, blocked_path: str, episodes_path: str
) -> DataStreamWriter:
    """Record blocked fetches of both page kinds and sessionize them into outage episodes."""
    Table(fetches.sparkSession, episodes_path, key=["started_at"]).ensure_columns(
        _EPISODE_SCHEMA
    )
    blocked = get_blocked_fetches(fetches).selectExpr(
        "page_kind", "fetch_id", "url", "fetched_at"
    )
    return foreach_batch_writer(blocked, outage_batch, blocked_path, episodes_path)


def outage_batch(blocked: DataFrame, blocked_path: str, episodes_path: str) -> None:
    """Process one micro-batch of ``track_outages``.

    Episodes that ended more than the session gap before the batch's earliest fetch are kept; the rest are recomputed.
    """
    spark = blocked.sparkSession
    blocked, earliest_micros = materialize_with_metric(
        blocked.distinct(), "min(unix_micros(fetched_at))"
    )
    if earliest_micros is None:
        return
    history = Table(spark, blocked_path, key=["page_kind", "fetch_id"])
    episodes = Table(spark, episodes_path)
    history.insert_new(blocked)
    unaffected_episodes = episodes.read().filter(
        f"unix_micros(ended_at) < {earliest_micros - EPISODE_GAP_SECONDS * 1_000_000}"
    )
    recent_fetches = sql(
        "SELECT * FROM @history WHERE (fetched_at > (SELECT max(ended_at) FROM @standing)) IS NOT FALSE",
        history=history.read(),
        standing=unaffected_episodes,
    )
    episodes.replace(
        unaffected_episodes.unionByName(sessionize_outages(recent_fetches))
    )


def alert_price_moves(
    detail_records: DataFrame, alerts_path: str, latest_path: str
) -> DataStreamWriter:
    """Append an alert whenever a link's latest observation changes its price. Late observations are ignored.

    Each link's latest price is kept in a table instead of per-key streaming state, which would cause skew by sending
    all observations of a popular product to one task.
    """
    Table(detail_records.sparkSession, alerts_path, key=["detail_id"]).ensure_columns(
        _ALERT_SCHEMA
    )
    Table(detail_records.sparkSession, latest_path, key=["link"]).ensure_columns(
        _LATEST_PRICE_SCHEMA
    )
    return foreach_batch_writer(
        get_price_observations(detail_records),
        price_move_batch,
        alerts_path,
        latest_path,
    )


def price_move_batch(readings: DataFrame, alerts_path: str, latest_path: str) -> None:
    """Process one micro-batch of ``alert_price_moves``.

    Alerts are written before prices, so a crash between the two writes loses no alerts.
    """
    latest_prices = Table(readings.sparkSession, latest_path)
    in_order_readings = materialize(
        get_in_order_observations(readings, latest_prices.covering(readings))
    )
    price_changes = in_order_readings.filter("price <> old_price").selectExpr(
        "detail_id",
        "link",
        "extracted_at",
        "old_price",
        "price AS new_price",
        "price / old_price AS ratio",
    )
    Table(readings.sparkSession, alerts_path).insert_new(price_changes)
    latest_prices.upsert(
        last_per_key(
            in_order_readings.selectExpr("link", "extracted_at", "price"),
            ["link"],
            ["extracted_at"],
        )
    )


def _upsert_aggregate(
    aggregate: DataFrame, table_path: str, key: list[str]
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting the groups updated in each micro-batch."""
    Table(aggregate.sparkSession, table_path, key).ensure_columns(
        aggregate.schema.toNullable().toDDL()
    )
    return foreach_batch_writer(
        aggregate,
        lambda updates: Table(updates.sparkSession, table_path).upsert(updates),
    )
