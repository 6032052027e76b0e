"""Live tables over the request log of the recommendation service.

By default every late request is counted, and the state keeps one small row per window: it grows
with time, not with traffic. Setting ``max_lateness``, e.g. "1 day", adds a watermark that bounds
the state and drops rows that arrive later than that.
"""

from pyspark.sql import DataFrame

from cartlift.operators.monitoring import latency_by_minute, request_rate
from cartlift.sources.storage import TableStore
from cartlift.streaming.live_table import LiveTable, create_upsert_table


def stream_request_rate(
    request_log: DataFrame,
    out: TableStore,
    slide: str = "15 seconds",
    max_lateness: str | None = None,
) -> LiveTable:
    """Count requests per endpoint over a one-minute sliding window that advances by ``slide``."""
    rates_df = request_rate(_apply_watermark(request_log, max_lateness), slide)
    return create_upsert_table(
        rates_df, out, "request_rate", ["window_start", "endpoint"]
    )


def stream_latency_metrics(
    request_log: DataFrame, out: TableStore, max_lateness: str | None = None
) -> LiveTable:
    """Compute the mean latency and latency histogram per minute."""
    latency_df = latency_by_minute(_apply_watermark(request_log, max_lateness))
    return create_upsert_table(latency_df, out, "latency_metrics", ["window_start"])


def _apply_watermark(request_log: DataFrame, max_lateness: str | None) -> DataFrame:
    return (
        request_log.withWatermark("ts", max_lateness) if max_lateness else request_log
    )
