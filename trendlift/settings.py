"""Domain constants and default parameters for the study."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Caption phrases that indicate a paid collaboration.
COLLAB_PHRASES = ("sponsor", "commercial partner")

# Follower segments by ascending audience size, and the inclusive upper bounds of the first two.
FOLLOWER_SEGMENTS = ("MAINSTREAM", "TRENDY", "EDGY")
FOLLOWER_BOUNDS = (12_000, 40_000)

# Minimum share of sponsored images for an author to be classified as a collaborator.
COLLAB_SHARE = 0.95

# Sport segments, and the sport image share thresholds at which LOW ends and HIGH begins.
SPORT_SEGMENTS = ("NONE", "LOW", "MEDIUM", "HIGH")
SPORT_BOUNDS = (1 / 3, 2 / 3)

# Author columns for the three standard segmentations, and their possible values.
BASELINE = "baseline_segmentation"
SEGMENT_VALUES = {
    BASELINE: FOLLOWER_SEGMENTS,
    "is_collab": ("0", "1"),
    "is_sport": SPORT_SEGMENTS,
}
SEGMENTATIONS = tuple(SEGMENT_VALUES)

# Label types and taxonomy groups with special handling.
OBJECT_TYPE = "object_detection"
BRAND_TYPES = ("shoe_brand", "bag_brand")
CLOTHING_GROUP = "object_detection_clothing"
SPORT_GROUP = "object_detection_sport"
LUXURY_GROUP = "luxury_brand"

# Composite key for a label, since the same name can occur under several types.
LABEL = ("label_type", "label_name")

# Dimension of a caption embedding.
EMBEDDING_SIZE = 32


@dataclass(frozen=True)
class Season:
    """A named set of calendar months, each represented by its first day."""

    name: str
    months: tuple[date, ...]


@dataclass(frozen=True)
class SeasonComparison:
    """Two seasons and the difference in scaled volume needed for a label to count as a trend."""

    summer: Season
    winter: Season
    threshold: float = 0.3

    @classmethod
    def for_year(cls, year: int, threshold: float = 0.3) -> SeasonComparison:
        """Build a comparison of June-August of ``year`` with the following November-January."""
        summer = (date(year, 6, 1), date(year, 7, 1), date(year, 8, 1))
        winter = (date(year, 11, 1), date(year, 12, 1), date(year + 1, 1, 1))
        short_year = f"{year % 100:02d}"
        return cls(
            Season(f"{short_year}S", summer),
            Season(f"{short_year}W", winter),
            threshold,
        )


STUDY_YEAR = 2023
STUDY_SEASONS = SeasonComparison.for_year(STUDY_YEAR)
