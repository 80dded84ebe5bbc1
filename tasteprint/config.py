"""Constants and switches shared by the jobs.

The defaults reproduce the production behaviour of the daily jobs; the
options let a caller turn individual quirks off without forking code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Tag relevance labels that count as describing an item (exact, case-sensitive).
RELEVANT_LEVELS = ("Extremely Relevant", "Highly Relevant", "Relevant")

# Topic types used as vocabularies.
TAG_TOPIC_TYPE = "L2-tag"
PERSON_TOPIC_TYPES = ("Actor", "Director")

# Model labels written to the output table.
MODEL_TFIDF = "TF-IDF"
MODEL_RECENCY = "Recency TF-IDF"
MODEL_ALS = "ALS"
OUTPUT_VERSION = "v1"

# Column order of the published topic table.
OUTPUT_COLUMNS = (
    "tag_id",
    "user_id",
    "tag_name",
    "tag_score",
    "type",
    "category",
    "parent_id",
    "model",
    "version",
)

# Default run day of the bundled daily jobs.
DEFAULT_AS_OF = "2026-12-31"


@dataclass(frozen=True)
class ProfileConfig:
    """Knobs of the three profile models.  Defaults match the daily jobs."""

    long_days: int = 90
    recent_days: int = 15
    people_per_role: int = 5
    min_published: int = 10  # a tag must be used by strictly more collections
    tag_picks: int = 8
    recent_picks: int = 3
    backfill_picks: int = 5
    people_picks: int = 2
    max_picks: int = 10
    min_qualifying_items: int = 2
    min_active_items: int = 3
    score_decimals: int = 4
    relevant_levels: tuple[str, ...] = RELEVANT_LEVELS
    # Each default keeps the production behaviour; the alternative is named.
    # "bridge": a tag counts once per (entry, allowed person) of the item;
    # "items": a tag or person counts once per distinct watched item.
    tf_mode: str = "bridge"
    # An item needs an allowed tag and an allowed person to contribute anything.
    require_both: bool = True
    # Recency profiles only for users with a qualifying item in the recent window.
    require_recent: bool = True
    # Enrichment keeps every topic row with the pick's name (an actor who also
    # directs gives two rows); True keeps the one matching the slot.
    one_row_per_topic: bool = False
    # The factor model keeps one topic per exact summed score.
    collapse_ties: bool = True


@dataclass(frozen=True)
class AlsConfig:
    """Implicit-feedback ALS settings (Hu, Koren and Volinsky, ICDM 2008)."""

    rank: int = 40
    max_iter: int = 10
    reg_param: float = 0.08
    alpha: float = 20.0
    nonnegative: bool = True
    seed: int = 20240601
    checkpoint_interval: int = 2
    # None: derive from the cluster's default parallelism (capped at 200 / 50).
    user_blocks: int | None = None
    item_blocks: int | None = None
    recommendations: int = 100
    # "dense": collision-free 0..n-1 indexes; "hash": 32-bit hashes of the ids,
    # where colliding ids share one model row.
    id_method: str = "dense"
    extra: dict = field(default_factory=dict)


DEFAULT_PROFILE = ProfileConfig()
DEFAULT_ALS = AlsConfig()
