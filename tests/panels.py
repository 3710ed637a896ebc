"""Small golden and edge-case test panels. All accounts, captions and labels are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from trendlift.sources import schemas

NAN, INF = float("nan"), float("inf")

# Small enough to compute every expected result by hand.
GOLDEN_TABLES = {
    schemas.AUTHORS: [
        (1, 12000),
        (2, None),
        (3, 40000),
        (4, 40001),
        (5, None),
        (6, 500),
    ],
    schemas.AUTHOR_SEGMENTATIONS: [(2, "12001"), (3, "99999"), (7, "1")],
    schemas.POSTS: [
        (1, 10, 100, "Sponsored look", 10, 1, "2023-06-05"),
        (1, 10, 101, "Sponsored look", 10, 1, "2023-06-05"),
        (1, 11, 102, None, 40, 4, "2023-07-05"),
        (2, 20, 200, "unsponsored", 10, 2, "2023-08-05"),
        (2, 21, 201, "#ad", 20, None, "2023-11-05"),
        (3, 30, 300, "COMMERCIAL PARTNER", 5, 0, "2023-12-05"),
        (4, 40, 400, "hello", None, 3, "2024-01-05"),
        (4, 41, 401, "sponsor", 8, 5, "2024-01-07"),
        (5, 50, 500, "hello", 7, 7, "2024-01-06"),
    ],
    schemas.LABELS: [
        (100, "pattern", "linen"),
        (100, "object_detection", "dress"),
        (101, "object_detection", "dog"),
        (102, "pattern", "linen"),
        (200, "pattern", "linen"),
        (201, "pattern", "fur"),
        (300, "pattern", "fur"),
        (300, "object_detection", "skis"),
        (400, "pattern", "fur"),
        (400, "shoe_brand", "stride"),
        (400, "shoe_brand", ""),
        (500, "pattern", "fur"),
        (500, "shoe_brand", "velo"),
        (999, "pattern", "zebra"),
    ],
    schemas.TAXONOMY: [
        ("object_detection_clothing", ["dress"]),
        ("object_detection_sport", ["skis"]),
    ],
}

EDGE_CASE_NAMES = [
    "042",
    "_hid",
    "a/b",
    "k=v",
    "100% felt",
    "crêpe",
    "Crêpe",
    "end ",
    " ",
    "🧵",
    "ｚ",
]

_CAPTIONS = [
    *(
        "plain day",
        "sunny beach walk",
        "snow coat walk",
        "",
        "  ",
        "#ad",
        "line\nSPONSORED",
    ),
    *(
        "ſponſor",
        "Commercİal Partner",
        "commercial  partner",
        "spónsor",
        "ｓｐｏｎｓｏｒ",
    ),
    "word " * 5000 + "sponsor",
]
_FOLLOWER_TEXTS = [
    "530",
    " 12000 ",
    "1.2001e4",
    "+40001.",
    ".5",
    "",
    "NaN",
    "1,250",
    "1e999",
    "7d",
    "9\n",
]
_DATE_TEXTS = [
    *(
        "2023-03-12 02:30:00",
        "2024-02-29",
        " 2023-11-05T01:30:00.25 ",
        "0001-01-01",
        "1582-10-10",
    ),
    *(
        "",
        " ",
        "2023-02-30",
        "2023-06-01 24:00:00",
        "2023-06-01T10:00:00Z",
        "yesterday",
        "2023-06",
    ),
]
_VOCABULARY = {
    "pattern": ["", "linen", "fur", "tweed", *EDGE_CASE_NAMES[:7]],
    "shoe": ["sandal", "boot", "clog", "mule"],
    "shoe_brand": ["", "regalo", *EDGE_CASE_NAMES],
    "bag_brand": ["regalo", "fasto", "sacco"],
    "object_detection": ["dress", "coat", "skis", "dog", "Dress", ""],
    "Pattern": ["linen"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, unusual strings and hot keys (a third of rows)."""
    rng = random.Random(seed)

    def choose_or_null(values):
        return None if rng.random() < 0.05 else rng.choice(values)

    def make_skewed_key(upper_bound: int):
        return 2**40 if rng.random() < 1 / 3 else choose_or_null(range(-2, upper_bound))

    def make_timestamp(start: datetime, days: int, step_hours: int):
        return choose_or_null(
            [start + timedelta(hours=h) for h in range(0, 24 * days, step_hours)]
        )

    def make_table(num_rows: int, row_factory) -> list[tuple]:
        rows = [row_factory(index) for index in range(num_rows)]
        return rng.sample(rows + rows[: num_rows // 10], num_rows + num_rows // 10)

    def make_follower_count():
        return choose_or_null(
            [
                NAN,
                INF,
                -1.0,
                0.0,
                500.0,
                12000.0,
                12001.0,
                25000.0,
                40000.0,
                40001.0,
                9e4,
            ]
        )

    def make_load_time():
        return make_timestamp(datetime(2023, 12, 20), 100, 84)

    def make_post(published_at):
        engagement_counts = (choose_or_null(range(-1, 30)), choose_or_null(range(4)))
        return (
            make_skewed_key(60),
            make_skewed_key(200),
            make_skewed_key(250),
            choose_or_null(_CAPTIONS),
            *engagement_counts,
            published_at,
        )

    def make_label(_):
        label_type = rng.choice(
            [*_VOCABULARY, "pattern", "object_detection", "object_detection"]
        )
        image_id = make_skewed_key(260)
        names = _VOCABULARY[label_type][: 2 if image_id == 2**40 else None]
        return (
            image_id,
            choose_or_null([label_type]),
            choose_or_null(names),
            make_load_time(),
        )

    centroids = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(4)]
    invalid_embeddings = [
        None,
        [],
        [1.0] * 31,
        [0.0] * 32,
        [NAN] * 32,
        [INF] * 32,
        [None] + [1.0] * 31,
    ]

    def make_embedding():
        if rng.random() < 1 / 3:
            return centroids[0]
        return [x + rng.gauss(0, 0.5) for x in rng.choice(centroids)]

    def make_publication_time():
        return make_timestamp(datetime(2022, 6, 1), 640, 24 * 5)

    return {
        schemas.AUTHORS: make_table(
            70,
            lambda _: (
                make_skewed_key(55),
                make_follower_count(),
                choose_or_null(["US", "us", " US ", "", "fr", "ß"]),
            ),
        ),
        schemas.AUTHOR_SEGMENTATIONS: make_table(
            50, lambda _: (make_skewed_key(65), choose_or_null(_FOLLOWER_TEXTS))
        ),
        schemas.POSTS: make_table(
            600, lambda _: (*make_post(make_publication_time()), make_load_time())
        ),
        schemas.LABELS: make_table(1000, make_label),
        schemas.TAXONOMY: [
            ("object_detection_clothing", ["dress", "coat", "coat", None, ""]),
            ("object_detection_sport", ["skis", None]),
            ("luxury_brand", ["regalo", "fasto", "042"]),
            ("pattern", ["linen", "never seen", 'quo"te\\', *EDGE_CASE_NAMES[:3]]),
            ("empty group", []),
        ],
        schemas.POST_UPDATES: make_table(
            120, lambda index: (index, *make_post(choose_or_null(_DATE_TEXTS)))
        ),
        schemas.FOLLOWER_UPDATES: make_table(
            400,
            lambda index: (
                index,
                make_skewed_key(70),
                make_follower_count(),
                make_publication_time(),
            ),
        ),
        schemas.CAPTION_EMBEDDINGS: [
            *enumerate(invalid_embeddings),
            *(
                (post_id, make_embedding())
                for post_id in [*range(len(invalid_embeddings), 190), 2**40]
            ),
        ],
        schemas.THEME_ANCHORS: [
            *((f"theme {index}", centroid) for index, centroid in enumerate(centroids)),
            ("theme 1 again", centroids[1]),
            ("void", [0.0] * 32),
        ],
        schemas.EXPERT_TAGS: make_table(
            45,
            lambda _: (
                make_skewed_key(70),
                choose_or_null(["luxury", "sportswear", "Other", ""]),
            ),
        ),
    }
