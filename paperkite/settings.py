"""Business settings: rate cards, campaign targets and platform URLs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

# Pairs of (threshold, reward), in any order.
Tiers = Sequence[tuple[float, int]]

PRICE_MODES = ("both", "internal", "external")

# Time zone of form timestamps, fetch timestamps and reports.
LOCAL_TIME_ZONE = "Asia/Shanghai"


@dataclass(frozen=True)
class PayoutRules:
    """Rules for calculating the payout of a post.

    Base rates are tiered by follower count in wan (10,000) and bonuses by like count. Price mode
    "both" pays agency rates to the agency's own creators and outside rates to everyone else;
    "internal" and "external" apply one of the two rate cards to all creators.
    """

    price_mode: str = "both"
    agency: str = "雾桥纸鸢"
    agency_rates: Tiers = ((5, 200), (1, 100), (0.5, 50), (0.1, 30), (0, 20))
    outside_rates: Tiers = ((5, 100), (1, 50), (0.5, 30), (0.1, 20), (0, 10))
    bonuses: Tiers = ((10_000, 300), (1_000, 50))

    def __post_init__(self) -> None:
        if self.price_mode not in PRICE_MODES:
            raise ValueError(
                f"unknown price mode {self.price_mode!r}; use one of {PRICE_MODES}"
            )


@dataclass(frozen=True)
class KpiTargets:
    """Target post counts for a campaign, per like-count bucket and in total."""

    likes_10000: int = 8
    likes_1000: int = 20
    likes_100: int = 80
    posts: int = 400


@dataclass(frozen=True)
class CampaignBrief:
    """Campaign parameters. Keywords are space-separated, and dates use the 'yyyy-MM-dd' format."""

    brand_id: str | None = None
    brand_name: str | None = None
    product_name: str | None = None
    keywords: str | None = None
    publish_start: str | None = None
    publish_end: str | None = None
    invite_content: str | None = None
    contact_info: str | None = None

    def __post_init__(self) -> None:
        for date_str in (self.publish_start, self.publish_end):
            if (
                date_str is not None
                and date.fromisoformat(date_str).isoformat() != date_str
            ):
                raise ValueError(f"the date {date_str!r} is not in the form yyyy-MM-dd")


@dataclass(frozen=True)
class Site:
    """Social platform settings: the name used in form headers, hosts and counter tag prefix."""

    platform: str = "平台"
    host: str = "https://www.example.test"
    market_host: str = "https://market.example.test"
    counter_tag_prefix: str = "og:note_"
