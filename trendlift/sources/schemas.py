"""Input table names, schemas and required column validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

AUTHORS = "mart_authors"
AUTHOR_SEGMENTATIONS = "mart_authors_segmentations"
POSTS = "mart_images_of_posts"
LABELS = "mart_images_labels"
TAXONOMY = "label_taxonomy"
POST_UPDATES = "post_image_updates"
FOLLOWER_UPDATES = "follower_updates"
CAPTION_EMBEDDINGS = "caption_embeddings"
THEME_ANCHORS = "theme_anchors"
EXPERT_TAGS = "expert_author_tags"

WAREHOUSE_TABLES = (AUTHORS, AUTHOR_SEGMENTATIONS, POSTS, LABELS)

_POST_COLUMN_TYPES = {
    "authorid": "bigint",
    "post_id": "bigint",
    "image_id": "bigint",
    "post_caption": "string",
    "nb_likes": "bigint",
    "comment_count": "bigint",
    "post_publication_date": "timestamp_ntz",
}
POST_COLUMNS = tuple(_POST_COLUMN_TYPES)

TABLE_SCHEMAS = {
    AUTHORS: {"authorid": "bigint", "nb_followers": "double", "country": "string"},
    AUTHOR_SEGMENTATIONS: {"authorid": "bigint", "nb_followers": "string"},
    POSTS: {**_POST_COLUMN_TYPES, "loaded_at": "timestamp_ntz"},
    LABELS: {
        "image_id": "bigint",
        "label_type": "string",
        "label_name": "string",
        "loaded_at": "timestamp_ntz",
    },
    TAXONOMY: {"label_group": "string", "label_names": "array<string>"},
    POST_UPDATES: {
        "update_id": "bigint",
        **_POST_COLUMN_TYPES,
        "post_publication_date": "string",
    },
    FOLLOWER_UPDATES: {
        "update_id": "bigint",
        "authorid": "bigint",
        "nb_followers": "double",
        "observed_at": "timestamp_ntz",
    },
    CAPTION_EMBEDDINGS: {"post_id": "bigint", "embedding": "array<float>"},
    THEME_ANCHORS: {"theme": "string", "embedding": "array<float>"},
    EXPERT_TAGS: {"authorid": "bigint", "category": "string"},
}

# Columns used only by some jobs; the core study does not require them.
_OPTIONAL_COLUMNS = ("country", "loaded_at")

# Maps warehouse column names to the library's canonical names, per table.
_COLUMN_ALIASES = {LABELS: {"type": "label_type"}}


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def get_schema_ddl(table_name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table_name].items()
    )


def require_columns(
    frame: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``frame`` unchanged, or raise `MissingColumnError` listing the missing columns."""
    present = {name.lower() for name in frame.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(frame.columns)}"
        )
    return frame


def conform_to_schema(frame: DataFrame, table_name: str) -> DataFrame:
    """Normalise column names and validate required columns. Extra columns are kept."""
    aliases = _COLUMN_ALIASES.get(table_name, {})
    lowercased = [name.lower() for name in frame.columns]
    names = [
        name if aliases.get(name, name) in lowercased else aliases[name]
        for name in lowercased
    ]
    renamed = frame if names == frame.columns else frame.toDF(*names)
    return require_columns(
        renamed,
        (c for c in TABLE_SCHEMAS[table_name] if c not in _OPTIONAL_COLUMNS),
        table_name,
    )
