"""Quality rules whose limits adapt to each language and source.

Long words are common in German and symbols on programming forums, so fixed thresholds either miss
low-quality text or drop entire sources. Instead, each signal is sketched per peer group (language
and source) and must lie within that group's interquartile range (IQR) fences. Unlike a percentile
cutoff, IQR fences drop nothing from a source that has no outliers.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    max_by,
    struct,
    when,
)

from cardwatch.llm.batches import unused_name
from cardwatch.llm.signals import safe_ratio, with_text_counts
from cardwatch.llm.sketches import merge_sketches, estimate_quantiles, build_sketches
from cardwatch.operators.joins import lookup
from cardwatch.sources.scratch import materialize


class Signal(NamedTuple):
    """A ratio of two counts, flagged when too high or, if ``two_sided``, also when too low.

    ``least_spread`` is a lower bound on the IQR. Without it, a single symbol would be an outlier
    in a peer group that has none.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.03),
    Signal("capitals", "n_capitals", "n_letters", 0.05),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.12),
    Signal("top_word", "n_top_word", "n_words", 0.05),
)


@dataclass(frozen=True)
class IqrFences:
    """Settings for outlier limits placed ``width`` interquartile ranges beyond the quartiles.

    A source with fewer than ``min_peers`` documents in a language falls back to language-wide
    limits. A language below that size falls back to corpus-wide limits.
    """

    signals: tuple[Signal, ...] = SIGNALS
    width: float = 3.0
    min_peers: int = 100


def _fails_base_rules() -> Column:
    return expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def _peer_group_key() -> Column:
    # A struct join key makes the comparison of language and source null-safe.
    return struct(col("lang").alias("lang"), col("source").alias("source"))


def build_signal_sketches(
    counts: DataFrame, fences: IqrFences = IqrFences()
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal``.

    Only rows that pass the base rules are included. Sketches of different corpus shards can be
    appended to the same table.
    """
    values = [
        struct(
            lit(signal.name).alias("signal"),
            safe_ratio(signal.part, signal.whole).alias("value"),
        )
        for signal in fences.signals
    ]
    signals = counts.where(~_fails_base_rules()).select(
        "lang", "source", inline(array(*values))
    )
    return build_sketches(signals, ["lang", "source", "signal"], "value")


def compute_adaptive_limits(
    sketches: DataFrame, fences: IqrFences = IqrFences()
) -> DataFrame:
    """Compute ``limits`` per ``lang`` and ``source``, mapping signals to ``lower`` and ``upper``."""

    def build_scope(depth: int) -> Column:
        indexed_keys = enumerate(["lang", "source"])
        keys = [when(lit(i < depth), col(key)).alias(key) for i, key in indexed_keys]
        return struct(lit(depth).alias("depth"), *keys)

    scoped = sketches.withColumn(
        "scope", explode(array(build_scope(0), build_scope(1), build_scope(2)))
    )
    keys = ["scope", "signal"]
    quartiles = estimate_quantiles(
        merge_sketches(scoped, keys), keys, {"low": 0.25, "high": 0.75}
    )
    is_usable = (col("count") >= fences.min_peers) | (col("scope.depth") == 0)
    candidate_scopes = scoped.select("lang", "source", *keys).distinct()
    resolved_quartiles = (
        lookup(candidate_scopes, materialize(quartiles.where(is_usable)), keys, "inner")
        .groupBy("lang", "source", "signal")
        .agg(*(max_by(name, "scope.depth").alias(name) for name in ("low", "high")))
    )
    min_iqrs = create_map(
        *(lit(x) for s in fences.signals for x in (s.name, s.least_spread))
    )
    margin = fences.width * greatest(col("high") - col("low"), min_iqrs[col("signal")])
    limits = struct(
        (col("low") - margin).alias("lower"), (col("high") + margin).alias("upper")
    )
    limits_by_signal = map_from_entries(collect_list(struct("signal", limits)))
    return resolved_quartiles.groupBy("lang", "source").agg(
        limits_by_signal.alias("limits")
    )


def apply_limits(
    counts: DataFrame, limits: DataFrame, fences: IqrFences = IqrFences()
) -> DataFrame:
    """Add ``base_failed``, the ``out_of_range`` signal names, and ``kept`` (all checks passed).

    The base rules require at least 50 words, at most half of them repeated. Limits are inclusive,
    and all values are in range for a language and source that have no limits.
    """
    key_col = unused_name(counts, "peers")
    limits_col = unused_name(counts, "limits")

    def is_out_of_range(signal: Signal) -> Column:
        value = safe_ratio(signal.part, signal.whole)
        bounds = col(limits_col)[signal.name]
        too_low = lit(signal.two_sided) & (value < bounds["lower"])
        return (value > bounds["upper"]) | too_low

    violations = [
        coalesce(is_out_of_range(signal), lit(False)) for signal in fences.signals
    ]
    failed_signals = [
        when(violated, signal.name)
        for violated, signal in zip(violations, fences.signals, strict=True)
    ]
    keyed_limits = limits.select(
        _peer_group_key().alias(key_col), col("limits").alias(limits_col)
    )
    result_columns = {
        "base_failed": _fails_base_rules(),
        "kept": ~reduce(
            lambda acc, violated: acc | violated, violations, _fails_base_rules()
        ),
        "out_of_range": array_compact(array(*failed_signals)),
    }
    joined = lookup(
        counts.withColumn(key_col, _peer_group_key()), keyed_limits, key_col
    )
    return joined.withColumns(result_columns).drop(key_col, limits_col)


def judge(documents: DataFrame, fences: IqrFences = IqrFences()) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, text counts and quality check results.

    Limits are computed from the input's peer groups. Texts are read once and never shuffled. A null
    language or source forms its own peer group; a null or empty text fails the base rules.
    """
    with_counts = with_text_counts(documents.select("doc_id", "lang", "source", "text"))
    counts = materialize(with_counts.drop("text"))
    limits = compute_adaptive_limits(
        materialize(build_signal_sketches(counts, fences)), fences
    )
    return apply_limits(counts, materialize(limits), fences)
