"""Options shared by the profile jobs."""

from __future__ import annotations

from dataclasses import dataclass

# The 13 status counters of a profile, in the order the CRM shows them.
STATUS_BUCKETS: tuple[str, ...] = (
    "pending",
    "pending_deleted",
    "paid",
    "waiting_for_delivery",
    "waiting_for_delivery_unpaid",
    "delivered",
    "waiting_for_pickup",
    "waiting_for_pickup_unpaid",
    "completed",
    "closed",
    "refund_pending",
    "refunded",
    "refund_failed",
)

# Every status the shop itself emits, compared exactly.
KNOWN_STATUSES: tuple[str, ...] = (
    "pending",
    "paid",
    "waiting_for_delivery",
    "waiting_for_delivery_unpaid",
    "delivered",
    "waiting_for_pickup",
    "waiting_for_pickup_unpaid",
    "completed",
    "closed",
    "refund_pending",
    "refunded",
    "refund_failed",
    "drawing",
)

# Statuses whose payment counts as spend.
PAYABLE_STATUSES: tuple[str, ...] = ("paid", "delivered", "completed")

# Statuses that mean the order went into a refund.
REFUND_STATUSES: tuple[str, ...] = ("refund_pending", "refunded", "refund_failed")


@dataclass(frozen=True)
class ProfileOptions:
    """Knobs of the profile build.

    payable_statuses: raw statuses whose payment is summed into ``total_payment``.
    status_buckets:   the counters kept on each profile.
    promoter_join:    ``"inner"`` counts only orders with a known promoter in the
                      status roll-up (the shop's behaviour); ``"left"`` counts all.
    detail_order_key: column of ``order_detail`` that holds the order id.
    drop_null_tags:   drop the NULL element that unmatched lines put in tag lists.
    """

    payable_statuses: tuple[str, ...] = PAYABLE_STATUSES
    status_buckets: tuple[str, ...] = STATUS_BUCKETS
    promoter_join: str = "inner"
    detail_order_key: str = "id"
    drop_null_tags: bool = False

    def __post_init__(self) -> None:
        if self.promoter_join not in ("inner", "left"):
            raise ValueError("promoter_join must be 'inner' or 'left'")
