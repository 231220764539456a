"""Mix sources to target weights by upsampling and downsampling their documents.

Each source's sampling rate is derived from its total word count. A document is emitted ``floor(rate)``
times, plus once more with probability equal to the fractional part of the rate. The random draw is
a hash of the document, so results are deterministic across reruns and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.errors import InvalidInputError
from sponsorscope.llm.columns import (
    WORD_PATTERN,
    with_lookup,
    empty_if_null,
    unique_column_name,
)
from sponsorscope.operators.ranking import add_row_numbers
from sponsorscope.storage.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. If it is a sequence, the weights
    are assigned round-robin to the sources in code point order, nulls last. The total word budget is
    ``volume`` times the corpus word count, with each source capped at ``max_rate`` times its own word count.
    Any budget above a source's cap is redistributed to the other sources by weight.
    """

    weights: dict[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, dict) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_rate) < 0:
            raise InvalidInputError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def word_count() -> Column:
    """Return a document's word count, which is 0 for null or blank text."""
    return F.regexp_count(empty_if_null("text"), F.lit(WORD_PATTERN)).cast("long")


def source_rates(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``source_size``, ``weight``, ``target`` and sampling ``rate`` of each ``source``.

    Null is treated as its own source. A source with no words has a target and a rate of 0.
    """
    sizes_df = materialize(
        docs_df.groupBy("source").agg(F.sum(word_count()).alias("source_size"))
    )
    weighted_df = materialize(_with_weights(sizes_df, config.weights))
    max_words = F.col("source_size") * float(config.max_rate)
    target = F.least(
        max_words,
        F.col("weight")
        * _solve_words_per_weight(weighted_df, max_words, config.volume),
    )
    return weighted_df.withColumns(
        {
            "target": target,
            "rate": F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        }
    )


def with_copies(docs_df: DataFrame, output_col: str, config: MixConfig) -> DataFrame:
    """Add ``output_col``, a struct of each document's ``copies`` and its source's ``source_size``, ``target`` and ``rate``.

    Rows with the same id and text, including nulls, get the same random draw.
    """
    rates_df = source_rates(docs_df, config).select(
        "source", F.struct("source_size", "target", "rate")
    )
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 11
    ) / float(2**53)
    rate = F.col(output_col)["rate"]
    copies = F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("long")
    return with_lookup(docs_df, F.col("source"), rates_df, output_col).withColumn(
        output_col, F.col(output_col).withField("copies", copies)
    )


def mix_sources(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Resample documents to the configured mix, emitting each row unchanged zero or more times."""
    sampling_col = unique_column_name(docs_df, "share")
    copy_col = unique_column_name(docs_df, "copy")
    repeats = F.array_repeat(F.lit(0), F.col(sampling_col)["copies"].cast("int"))
    return (
        with_copies(docs_df, sampling_col, config)
        .withColumn(copy_col, F.explode(repeats))
        .drop(sampling_col, copy_col)
    )


def _with_weights(
    sizes_df: DataFrame, weights: dict[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, dict):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sizes_df.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return with_lookup(sizes_df, F.col("source"), weights_df, "weight").fillna(
            0.0, "weight"
        )
    ranked_df = add_row_numbers(sizes_df, [], [F.asc_nulls_last("source")], "rank")
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        "source",
        "source_size",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _solve_words_per_weight(
    sources_df: DataFrame, max_words: Column, volume: float
) -> float:
    """Solve for words per unit of weight by water-filling, iterating until no additional source reaches its cap."""
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * float(volume) - F.sum(
            F.when(is_capped, max_words).otherwise(0.0)
        )
        next_estimate = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
