"""Defaults shared by the jobs.

The training settings and list sizes mirror the behaviour the recommender was
specified with: rank-10 explicit ALS, 10 iterations, regularisation 0.01 and
seed 42; a 5% sample split 80/20; ten unseen movies per user in batch, six per
served request.  Every operator takes these as parameters, so callers can
override them.
"""

from __future__ import annotations

from dataclasses import dataclass

SEED = 42

# Largest and smallest 32-bit ids that the factor model accepts.
MAX_ID = 2147483647
MIN_INT = -2147483648

# Rating scale: half stars from 0.5 to 5.0.
RATING_MIN = 0.5
RATING_MAX = 5.0
RATING_STEP = 0.5

# Hash buckets: 10,000 buckets; 500 of them form the 5% sample and the first
# 8,000 of the split buckets form the 80% training side.
BUCKETS = 10000
SAMPLE_BUCKETS = 500
TRAIN_BUCKETS = 8000
SAMPLE_SALT = "sample"
SPLIT_SALT = "split"

UNSEEN_LIST_SIZE = 10
PAGE_LIST_SIZE = 6


@dataclass(frozen=True)
class AlsConfig:
    """Settings of the explicit-feedback ALS fit.

    The learned factors depend on the block counts.  By default they follow
    the cluster (the larger of 10 and the default parallelism), which keeps
    every core busy at scale and is stable for a given cluster; set them to
    pin results across clusters.
    """

    rank: int = 10
    max_iter: int = 10
    # "alternating": DataFrame solves over weighted pairs, whose sums combine
    # map-side so no task holds a hot key; "mllib": Spark ML's ALS, whose blocks
    # hold all ratings of a user (or a movie) in one task.
    method: str = "alternating"
    reg_param: float = 0.01
    seed: int = SEED
    num_user_blocks: int | None = None
    num_item_blocks: int | None = None
    checkpoint_interval: int = 5


# Display texts of the enrichment step (display language is Spanish).
# Placeholder poster, poster URL prefix, and the fallbacks for a missing vote
# and for missing or null synopses.
PLACEHOLDER_POSTER = "https://via.placeholder.com/500x750?text=Sin+Imagen"
POSTER_PREFIX = "https://image.tmdb.org/t/p/w500"
NO_VOTE = "N/A"
VOTE_PREFIX = "⭐ "
NULL_VOTE = "None"
NO_SYNOPSIS = "Sin descripción disponible."
MISSING_SYNOPSIS = "Sin descripción."
SYNOPSIS_CHARS = 120
ELLIPSIS = "..."
