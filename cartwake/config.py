"""Business rules and output labels for a recovery campaign."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Intent tiers, highest first. Alphabetical order matches rank, so an ascending sort or `min` picks the highest tier.
TIER_A, TIER_B, TIER_C = TIERS = ("Tier A", "Tier B", "Tier C")

# Message type for each customer value class.
MESSAGE_TYPES = {
    "vip": "vip_care",
    "key": "vip_care",
    "active": "new_arrivals",
    "regular": "product_picks",
    "prospect": "first_order",
}

# Format of a signed-in member's ID in the analytics export.
MEMBER_ID_PATTERN = "[0-9a-f]{24}"


@dataclass(frozen=True)
class Wording:
    """Display text overrides for staff-facing files. Unmapped names keep the library defaults."""

    # Keyed by column name.
    headers: Mapping[str, str] = field(default_factory=dict, hash=False)
    # Both keyed by value class.
    value_labels: Mapping[str, str] = field(default_factory=dict, hash=False)
    messages: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if any(
            len(set(mapping.values())) < len(mapping)
            for mapping in (self.headers, self.value_labels)
        ):
            raise ValueError(
                "headers and class labels must be distinct, or the files could not be read back"
            )


@dataclass(frozen=True)
class Rules:
    """Thresholds and time windows shared by all jobs. Derive variants with `dataclasses.replace`."""

    # Filters that select the shop's member rows from the export.
    stream_token: str = "demoshop"
    member_id_pattern: str = MEMBER_ID_PATTERN

    # Minimum event count for each intent tier. Tier A also requires a key event.
    tier_a_events: int = 40
    tier_b_events: int = 20
    tier_c_events: int = 5

    # Minimum lifetime spend for each value class.
    vip_spend: int = 100_000
    key_spend: int = 50_000
    active_spend: int = 10_000

    # A phone number is suppressed on the send date and for this many days after it.
    cooldown_days: int = 10
    # Orders are attributed to a send if placed on the send date or up to this many days after it.
    attribution_days: int = 3
    # An export aggregates activity over this many days before the export date.
    activity_days: int = 3
    session_gap_minutes: int = 30
    snapshot_max_age_days: int = 7

    paid_statuses: tuple[str, ...] = ("paid", "shipped")
    country_code: str = "852"
    # Spark date pattern for batch labels. Include the year if the ledger spans more than twelve months.
    batch_date_format: str = "ddMMM"
    # Also honour opt-outs written with spaces or a country code. Recommended for production sends.
    repair_opt_outs: bool = False
    # Display text for the review list and ledger CSV files. Does not affect recipient selection.
    wording: Wording = Wording()

    def __post_init__(self) -> None:
        if not self.tier_a_events >= self.tier_b_events >= self.tier_c_events >= 0:
            raise ValueError(
                "tier thresholds must fall from A to C and not be negative"
            )
        if not self.vip_spend >= self.key_spend >= self.active_spend > 0:
            raise ValueError(
                "spend thresholds must fall from vip to active and be positive"
            )
        if (
            min(self.cooldown_days, self.attribution_days, self.snapshot_max_age_days)
            < 0
        ):
            raise ValueError("day counts must not be negative")
        if min(self.activity_days, self.session_gap_minutes) < 1:
            raise ValueError("the activity window and the session gap must be positive")


DEFAULT_RULES = Rules()
