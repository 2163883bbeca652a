"""Build multiple leaderboards in a single pass over a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.operators.ranking import top_n_per_group, add_row_numbers
from creaseline.operators.reshape import explode_rows


@dataclass(frozen=True)
class LeaderboardSpec:
    """A leaderboard's sort scores (from `descending_score` and `ascending_score`), eligibility filter and row limit."""

    scores: Sequence[Column]
    qualifies: Column | bool = True
    length: int | None = None


def build_leaderboards(
    df: DataFrame,
    entity_col: str,
    specs: Mapping[str, LeaderboardSpec],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each row once per leaderboard it is on, with `board` and `place`. Break ties by `entity_col` ascending."""
    entries = explode_rows(
        {
            "board": name,
            "_scores": F.array(*spec.scores),
            "_qualifies": spec.qualifies,
            "_length": spec.length,
        }
        for name, spec in specs.items()
    )
    candidates = df.select("*", entries).filter("_qualifies")
    group_cols = [*within, "board"]
    order_by = [F.desc("_scores"), entity_col]
    limits = [spec.length for spec in specs.values()]
    if None in limits:
        if finite_limits := [limit for limit in limits if limit is not None]:
            top_rows = top_n_per_group(
                candidates.filter(F.isnotnull("_length")),
                group_cols,
                order_by,
                max(finite_limits),
            ).drop("place")
            candidates = candidates.filter(F.isnull("_length")).union(top_rows)
        ranked = add_row_numbers(candidates, group_cols, order_by)
    else:
        ranked = top_n_per_group(candidates, group_cols, order_by, max(limits))
    is_within_limit = F.col("_length").isNull() | (F.col("place") <= F.col("_length"))
    return ranked.filter(is_within_limit).select("board", "place", *df.columns)


def build_single_leaderboard(
    df: DataFrame, entity_col: str, spec: LeaderboardSpec, output_cols: Sequence[str]
) -> DataFrame:
    """Return one leaderboard in rank order, with `place`, `entity_col` and `output_cols`."""
    if spec.length is None:
        return (
            build_leaderboards(df, entity_col, {"board": spec})
            .select("place", entity_col, *output_cols)
            .orderBy("place")
        )
    order_by = [F.array(*spec.scores).desc(), entity_col]
    top_rows = df.filter(F.lit(spec.qualifies)).orderBy(*order_by).limit(spec.length)
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return top_rows.select(rank.alias("place"), entity_col, *output_cols).orderBy(
        "place"
    )
