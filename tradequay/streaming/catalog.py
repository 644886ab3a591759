"""Registry of all streams, keyed by name."""

from tradequay.streaming import clickstream, orders, payments, tracking
from tradequay.streaming.streams import Stream

STREAMS: dict[str, Stream] = {
    stream.name: stream
    for stream in (
        clickstream.EVENT_LANDING,
        clickstream.HOURLY_TRAFFIC,
        clickstream.DEVICE_VISITS,
        orders.ORDER_REPLICA,
        orders.LINE_STATES,
        payments.CONFIRMED_PAYMENTS,
        tracking.DISTINCT_SCANS,
        tracking.WAYBILL_STATUS,
    )
}
