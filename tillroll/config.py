"""Parameters of the summary and segmentation jobs.

The values that decide which rows count and how they are labelled live here,
so a job is fully described by its config plus its input tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime

# Label values the summary rules compare against, as they appear in the data.
NET_SALES_FLAG = "Yes"
NO_DISCOUNT = "No Discount"
LOYALTY_DISCOUNT = "Fare Point"
SENIOR_DISCOUNT = "Seniors Discount"
REGULAR_PRICE = "REG"

# Customer types written into the summary.
MEMBER_TYPE = "FarePoint"
STAFF_TYPE = "Staff"
ANONYMOUS_TYPE = "NA"

# Non-merchandise items: 29084 is the loyalty redemption trigger, 6417 the bottle deposit return.
NON_MERCHANDISE_ITEMS = (29084, 6417)

# The nine clustering features, in the order the segmentation uses them.
FEATURES = (
    "days_since_last_visit",
    "tenure_days",
    "basket_diversity",
    "avg_spend_per_visit",
    "avg_days_between_visits",
    "total_spend",
    "spend_growth_3m",
    "spend_growth_6m",
    "visit_growth_3m",
)

# Time of day of the standard as-of timestamp: runs are pinned to noon.
REPORT_AS_OF = datetime(2025, 4, 1, 12, 0, 0)


@dataclass(frozen=True)
class SummaryConfig:
    """What the customer summary job computes.

    window_start / window_end: sale dates kept, both inclusive.
    excluded_items: item ids that are not merchandise.
    as_of: the clock of the run; periods and day counts are taken from it.
      ``None`` means "now", read once when the job starts.
    integer_division: truncate the mean visit gap and the visit growth
      quotient to whole numbers (the established behaviour).  False gives
      exact quotients.
    diversity: "summed" adds per store-and-level distinct item counts;
      "distinct" counts each item once per summary row.
    main_store_by: "store_level" picks the top store-and-level activity row;
      "store" picks the store with the largest spend over all levels.  The
      customer type always comes from the top store-and-level row.
    collation: ``None`` compares strings case-sensitively after removing
      trailing spaces; a Spark collation name such as "UTF8_LCASE_RTRIM"
      makes flags, labels, ids and store names compare (and group) under it.
    """

    window_start: date = date(2024, 1, 1)
    window_end: date = date(2025, 3, 31)
    excluded_items: tuple[int, ...] = NON_MERCHANDISE_ITEMS
    as_of: datetime | None = REPORT_AS_OF
    integer_division: bool = True
    diversity: str = "summed"
    main_store_by: str = "store_level"
    collation: str | None = None

    def __post_init__(self) -> None:
        if self.window_start > self.window_end:
            raise ValueError("window_start must not be after window_end")
        if self.diversity not in ("summed", "distinct"):
            raise ValueError("diversity must be 'summed' or 'distinct'")
        if self.main_store_by not in ("store_level", "store"):
            raise ValueError("main_store_by must be 'store_level' or 'store'")

    def resolved(self) -> "SummaryConfig":
        """Pin a missing as_of to the current local time."""
        if self.as_of is not None:
            return self
        return replace(self, as_of=datetime.now().replace(microsecond=0))

    def corrected(self) -> "SummaryConfig":
        """The same job with exact quotients, distinct diversity and main store by store total."""
        return replace(self, integer_division=False, diversity="distinct", main_store_by="store")


@dataclass(frozen=True)
class SegmentConfig:
    """What the segmentation job computes.

    k: number of clusters of the final model.
    sweep: the k values of the elbow sweep.
    seed: seed of the deterministic k-means++ start.
    features: the clustering features, in order.
    """

    k: int = 5
    sweep: tuple[int, ...] = tuple(range(1, 11))
    seed: int = 42
    features: tuple[str, ...] = field(default=FEATURES)

    def __post_init__(self) -> None:
        if self.k < 1 or any(k < 1 for k in self.sweep):
            raise ValueError("k must be at least 1")
