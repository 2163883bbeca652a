"""Mix sources to target weights by entropy balancing (Hainmueller, "Entropy Balancing for Causal Effects", 2012).

Among sampling rates that meet each source's target word count, those with the lowest relative entropy to a uniform
rate of 1 are `min(max_copies, exp(tilt * size))`, with one Lagrange multiplier `tilt` per source, solved by Newton's
method. As a result, downsampling never repeats a document, upsampling never drops one, and the rates of long documents
change most. Rates are rounded up or down by Pareto sampling (Rosén, 1997), stopping once the target is met.

A fitted mixture is one small row per source, enough to compute each document's copy count. Text is never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.aggregates import total
from creaseline.llm.sampling import uniform
from creaseline.llm.text import word_count
from creaseline.operators.joins import attach, salted_left_join
from creaseline.operators.ranking import add_row_numbers
from creaseline.sources.workspace import LoopTable, work_table

Weights = Mapping[str | None, float] | Sequence[float]

MAX_BROADCAST_SOURCES = 100_000
SOURCES_PER_FILE = 100_000
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 60
# When the next document exceeds the remaining word budget, try about TOP_UP_TRIED subsequent candidates instead
# and select at most TOP_UP_TAKEN of them.
TOP_UP_TRIED, TOP_UP_TAKEN = 256, 32


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize a table of `doc_id`, `source` and `size` (word count). Null text has size 0."""
    return work_table(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture that determines how many times each document is sampled.

    A null source is treated as a regular source. Documents without words are never sampled. Rows with the same id,
    source and size, such as duplicates, are counted separately and rounded the same way.
    """

    sources: DataFrame
    source_count: int
    max_copies: int
    seed: int
    broadcast_limit: int

    def assign(self, sizes: DataFrame) -> DataFrame:
        """Add `source_size`, the source's `target`, `rate` and `copies` to the output of `document_sizes`."""
        priority = F.col("priority")
        is_rounded_up = (priority < F.col("cut")) | F.array_contains("top_up", priority)
        copies = F.floor("rate") + F.when(is_rounded_up, 1).otherwise(0)
        return self._prioritized(sizes).select(
            *sizes.columns, "source_size", "target", "rate", copies.alias("copies")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample `docs`, emitting each row once per assigned copy and preserving all columns."""
        sizes = docs.select(
            F.struct("*").alias("document"),
            "doc_id",
            "source",
            word_count().alias("size"),
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return self.assign(sizes).select("document", repeats).select("document.*")

    def _rated(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Join the per-source columns to `df` and add the sampling `rate`. Requires `source` and `size`."""
        if self.source_count <= self.broadcast_limit:
            joined = attach(df, F.broadcast(self.sources), ["source"], "left")
        else:
            joined = salted_left_join(df, self.sources, ["source"], [salt_column])
        capped_rate = F.least(
            F.exp(F.col("tilt") * F.col("size")), F.lit(float(self.max_copies))
        )
        return joined.withColumn(
            "rate",
            F.when((F.col("size") > 0) & (F.col("target") > 0), capped_rate).otherwise(
                0.0
            ),
        )

    def _prioritized(self, sizes: DataFrame) -> DataFrame:
        """Add the Pareto sampling `priority`: the log odds of a uniform draw minus those of the rate's fractional part.

        Fractional rates are rounded up in ascending priority order. A source's n priorities are bucketed into `band`s
        of up to about 4 * sqrt(n) documents."""
        fraction = F.col("rate") - F.floor("rate")
        random_log_odds = _log_odds(uniform("doc_id", "size", F.lit(self.seed)))
        priority = F.when(
            fraction > 0,
            random_log_odds - _log_odds(F.greatest(fraction, F.lit(1e-12))),
        )
        prioritized = self._rated(sizes, "doc_id").withColumn("priority", priority)
        return prioritized.withColumn(
            "band", F.floor(F.col("priority") * F.sqrt("documents") / 16)
        )

    def _with_sources(self, sources: DataFrame, table: LoopTable) -> "Mixture":
        return replace(
            self,
            sources=table.write(
                sources.repartition(1 + self.source_count // SOURCES_PER_FILE)
            ),
        )

    def _balanced(self, histogram: DataFrame) -> "Mixture":
        """Solve the dual problem. Sources are disjoint, so the Hessian is diagonal and each step is one aggregation."""
        words = F.col("size") * F.col("count")
        rate = F.col("rate")
        target = F.col("target")
        mixture, table = self, LoopTable("tilts")
        for _ in range(MAX_NEWTON_STEPS):
            per_source = mixture._rated(histogram, "size").groupBy(
                *self.sources.columns
            )
            moments = per_source.agg(
                F.sum(rate * words).alias("expected"),
                F.sum(
                    F.when(rate < self.max_copies, rate * words * F.col("size"))
                ).alias("curvature"),
            )
            moments = moments.withColumn(
                "settled", F.abs(F.col("expected") - target) <= TOLERANCE * target
            )
            mixture = self._with_sources(
                _newton_step(moments).select(*self.sources.columns, "settled"), table
            )
            if mixture.sources.filter(~F.col("settled")).isEmpty():
                return replace(
                    mixture, sources=mixture.sources.drop("low", "high", "settled")
                )
        raise RuntimeError(f"The tilts have not settled after {MAX_NEWTON_STEPS} steps")

    def _rounded(self, sizes: DataFrame) -> "Mixture":
        """Find each source's cutoff for rounding up: locate the band from band totals, then the document within it."""
        table = LoopTable("cuts")
        window = Window.partitionBy("source")
        per_band = self._prioritized(sizes).groupBy(*self.sources.columns, "band")
        bands = per_band.agg(
            F.sum(F.floor("rate") * F.col("size")).alias("certain"),
            total(F.when(F.col("band").isNotNull(), F.col("size"))).alias("optional"),
        )
        allocated = (
            F.sum("certain").over(window)
            + F.sum("optional").over(window.orderBy("band"))
            - F.col("optional")
        )
        bands = bands.withColumn("missing", F.col("target") - allocated)
        exceeds_budget = F.col("optional") > F.greatest("missing", F.lit(0.0))
        cutoff_bands = bands.groupBy(*self.sources.columns).agg(
            F.min(F.when(exceeds_budget, F.col("band"))).alias("edge"),
            F.max(F.when(exceeds_budget, F.col("missing"))).alias("missing"),
        )
        mixture = self._with_sources(cutoff_bands, table)

        lookahead = F.ceil(TOP_UP_TRIED / (4 * F.sqrt("documents")))
        candidates = mixture._prioritized(sizes).filter(
            F.col("band").between(F.col("edge"), F.col("edge") + lookahead)
        )
        per_priority = candidates.groupBy("source", "missing", "priority").agg(
            F.sum("size").alias("words")
        )
        queue = F.sort_array(F.collect_list(F.struct("priority", "words")))
        cutoffs = per_priority.groupBy("source", "missing").agg(
            _greedy_fill(queue, F.col("missing")).alias("filled")
        )
        sources = attach(
            mixture.sources, cutoffs.select("source", "filled.*"), ["source"], "left"
        )
        return self._with_sources(
            sources.drop("edge", "missing").fillna({"cut": math.inf}), table
        )


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def _newton_step(moments: DataFrame) -> DataFrame:
    """Update each unconverged tilt with a Newton step on the log of the constraint, which is nearly linear. Fall back
    to geometric bisection if the step would leave the interval from `low` to `high` that brackets the solution.
    """
    tilt, expected, target, low, high = map(
        F.col, ["tilt", "expected", "target", "low", "high"]
    )
    narrowed = moments.withColumns(
        {
            "low": F.when(expected < target, tilt).otherwise(low),
            "high": F.when(expected > target, tilt).otherwise(high),
        }
    )
    newton = tilt + F.try_divide(
        (F.log(target) - F.log(expected)) * expected, "curvature"
    )
    midpoint = F.signum(tilt) * F.sqrt(low * high)
    return narrowed.withColumn(
        "tilt",
        F.when(F.col("settled"), tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise(midpoint),
    )


def _greedy_fill(queue: Column, remaining_words: Column) -> Column:
    """Greedily fill the remaining word budget in priority order.

    The shortest skipped document is then added if that gets closer to the target. Returns a struct of `cut`, the
    priority of the first skipped document, and `top_up`, the priorities selected from that point on.
    """

    def merge(state: Column, item: Column) -> Column:
        selected = state.withField("missing", state["missing"] - item["words"])
        skipped = state.withField(
            "cut", F.coalesce(state["cut"], item["priority"])
        ).withField(
            "spare",
            F.least(
                state["spare"],
                F.struct(
                    item["words"].alias("words"), item["priority"].alias("priority")
                ),
            ),
        )
        return (
            F.when(
                (item["words"] > state["missing"])
                | (F.size(state["top_up"]) >= TOP_UP_TAKEN),
                skipped,
            )
            .when(state["cut"].isNull(), selected)
            .otherwise(
                selected.withField(
                    "top_up", F.array_append(state["top_up"], item["priority"])
                )
            )
        )

    def finish(state: Column) -> Column:
        shortest, top_up = state["spare"], state["top_up"]
        extended = F.when(
            shortest["words"] < 2 * state["missing"],
            F.array_append(top_up, shortest["priority"]),
        )
        return F.struct(
            state["cut"].alias("cut"), extended.otherwise(top_up).alias("top_up")
        )

    initial_state = F.struct(
        remaining_words.alias("missing"),
        F.lit(None).cast("double").alias("cut"),
        F.array().cast("array<double>").alias("top_up"),
        F.lit(None).cast("struct<words: bigint, priority: double>").alias("spare"),
    )
    return F.aggregate(queue, initial_state, merge, finish)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        literals = [F.lit(weight).cast("double") for weight in weights.values()]
        matches = [
            F.when(F.col("source").eqNullSafe(source), weight)
            for source, weight in zip(weights, literals)
        ]
        return sources.withColumn("weight", F.coalesce(*matches, F.lit(0.0)))
    numbered = add_row_numbers(sources, [], [F.asc_nulls_last("source")])
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[(F.col("place") - 1) % len(weights)]
    ).drop("place")


def _allocate_target_words(
    sources: DataFrame, word_budget: float, max_copies: int
) -> Column:
    """Allocate words by weight, capping each source at `max_copies` times its size and redistributing the excess."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        allocated, active_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not active_weight
            or (next_scale := (word_budget - (allocated or 0)) / active_weight) <= scale
        ):
            return F.least(weight * scale, cap)
        scale = next_scale


def _initialize_tilts(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add an initial `tilt` and its bounds, `low` and `high`, for each source.

    The solution lies between the tilts at which the source's shortest and longest documents get the mean rate.
    """
    log_rate = F.zeroifnull(F.log("target") - F.log("source_size"))
    bounds = [
        F.zeroifnull(F.try_divide(log_rate, size)) for size in ("shortest", "longest")
    ]
    tilt = F.when(
        F.col("target") >= F.col("source_size") * max_copies, F.lit(float(max_copies))
    ).otherwise(log_rate * F.col("source_size") / F.col("squares"))
    initialized = sources.withColumns(
        {"tilt": tilt, "low": F.least(*bounds), "high": F.greatest(*bounds)}
    )
    return initialized.drop("weight", "squares", "shortest", "longest")


def fit_mixture(
    sizes: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    broadcast_limit: int = MAX_BROADCAST_SOURCES,
) -> Mixture:
    """Fit a mixture to `document_sizes` output, allocating `budget` times the total word count to sources by weight.

    `weights` is either a mapping from source to weight, where omitted sources get zero, or a sequence cycled over the
    sources in code point order, nulls last. No document is sampled more than `max_copies` times. The sources table is
    broadcast up to `broadcast_limit` rows; larger tables use a salted join. Empty input produces an empty mixture.
    """
    values = weights.values() if isinstance(weights, Mapping) else weights
    if min(values, default=-1) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "A mixture needs weights and a budget of zero or more, and at least one copy"
        )
    size, count = F.col("size"), F.col("count")
    histogram = work_table(sizes.groupBy("source", "size").count(), "size-counts")
    sources = histogram.groupBy("source").agg(
        F.sum(count).alias("documents"),
        F.sum(size * count).alias("source_size"),
        F.sum(size.cast("double") * size * count).alias("squares"),
        F.min(F.nullifzero(size)).alias("shortest"),
        F.max(size).alias("longest"),
    )
    sources = work_table(_with_weights(sources, weights), "sources")
    source_count, total_words = sources.agg(
        F.count("*"), total(F.col("source_size"))
    ).first()
    sources = sources.withColumn(
        "target", _allocate_target_words(sources, budget * total_words, max_copies)
    )
    initial_mixture = Mixture(
        _initialize_tilts(sources, max_copies),
        source_count,
        max_copies,
        seed,
        broadcast_limit,
    )
    return initial_mixture._balanced(histogram)._rounded(sizes)
