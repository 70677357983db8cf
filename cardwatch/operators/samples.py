"""Reusable samples for hot-key detection."""

from functools import cache

from pyspark.sql import DataFrame

from cardwatch.operators.groups import SAMPLE_SEED, Sampler
from cardwatch.sources.scratch import materialize


def shared_sampler(rows: DataFrame) -> Sampler:
    """Return a sampler that materializes each sample on first use, so callers share one scan."""
    return cache(lambda fraction: materialize(rows.sample(fraction, SAMPLE_SEED)))
