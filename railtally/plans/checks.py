"""Data quality checks. Checks report violations and never drop rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.config import ARRIVAL, DEFAULT, DEPARTURE, Config
from railtally.operators.joins import find_orphan_rows
from railtally.operators.merge import union_evolving
from railtally.operators.summaries import summarize
from railtally.schemas import DAY
from railtally.sources.lake import DAILY_SUMMARY, PASSAGES, TRAINS


@dataclass(frozen=True)
class ColumnCheck:
    """A not-null check on a model's column, or an accepted-values check if ``accepted`` is set."""

    model: str
    column: str
    accepted: tuple[str, ...] | None = None

    @property
    def kind(self) -> str:
        return "not_null" if self.accepted is None else "accepted_values"

    def fails(self) -> Column:
        """Return a predicate that matches violating rows. Nulls pass an accepted-values check."""
        value = F.col(self.column)
        return value.isNull() if self.accepted is None else ~value.isin(*self.accepted)

    def offending_rows(self, models: Mapping[str, DataFrame]) -> DataFrame:
        return models[self.model].filter(self.fails())


NOT_NULL_CHECKS = (
    ColumnCheck(PASSAGES, "train_ident"),
    ColumnCheck(PASSAGES, "location_signature"),
    ColumnCheck(PASSAGES, "advertised_time"),
    ColumnCheck(TRAINS, "train_ident"),
    ColumnCheck(TRAINS, "train_type"),
    ColumnCheck(DAILY_SUMMARY, DAY),
)

# Warning only: a train observed solely at passing points has no type.
TRAIN_TYPE_CHECK = ColumnCheck(PASSAGES, "train_type")


def build_accepted_value_checks(config: Config = DEFAULT) -> tuple[ColumnCheck, ...]:
    """Build the fact table's checks for configured stations and known activities and directions."""
    return (
        ColumnCheck(PASSAGES, "location_signature", config.stations),
        ColumnCheck(PASSAGES, "activity_type", (DEPARTURE, ARRIVAL)),
        ColumnCheck(
            PASSAGES,
            "direction",
            tuple(direction.label for direction in config.directions),
        ),
    )


def count_violations(
    models: Mapping[str, DataFrame], checks: Sequence[ColumnCheck]
) -> DataFrame:
    """Return total and violating row counts for each check, scanning each model once."""

    def build_result(check: ColumnCheck) -> Column:
        return F.struct(
            F.lit(check.kind).alias("check_name"),
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(check.fails()).alias("n_offending"),
        )

    def check_model(model: str) -> DataFrame:
        results = F.array(
            *(build_result(check) for check in checks if check.model == model)
        )
        return models[model].agg(results.alias("outcomes")).select(F.inline("outcomes"))

    return union_evolving(
        *map(check_model, dict.fromkeys(check.model for check in checks))
    )


def find_invalid_values(model: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Return each value that fails one of a model's checks, with its row count."""
    results = [
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.col(check.column).cast("string").alias("bad_value"),
            check.fails().alias("fails"),
        )
        for check in checks
    ]
    violations = model.select(F.inline(F.array(*results))).filter("fails")
    return summarize(violations, ["column_name", "bad_value"], n_rows=F.count("*"))


def get_referenced_signatures(fact: DataFrame) -> DataFrame:
    """Return the distinct station, origin and destination codes of all passages in one scan."""
    codes = F.array("location_signature", "from_signature", "to_signature")
    return fact.select(F.explode(codes).alias("signature")).dropna().distinct()


def find_unknown_stations(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Return referenced codes with no active station, which suggest an incomplete station load."""
    known_codes = stations.select(F.col("location_signature").alias("signature"))
    return find_orphan_rows(get_referenced_signatures(fact), known_codes, "signature")


def check_marts(
    marts: Mapping[str, DataFrame], stations: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Return the violation count and pass/fail status for each of a build's ten checks."""
    column_results = count_violations(
        marts, [*NOT_NULL_CHECKS, *build_accepted_value_checks(config)]
    ).drop("n_rows")
    coverage = summarize(
        find_unknown_stations(marts[PASSAGES], stations),
        [],
        check_name=F.lit("station_coverage"),
        model=F.lit(PASSAGES),
        column_name=F.lit("signature"),
        n_offending=F.count("*"),
    )
    return column_results.unionByName(coverage).withColumn(
        "passed", F.col("n_offending") == 0
    )


def child_table_health(
    parents: DataFrame, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Report how each child table deviates from exactly one row, at index 0, per parent.

    Staging reads only index 0 and ignores orphans, so these metrics show what it omits. All tables
    are unioned and grouped by parent id, which takes one shuffle and no join.
    """
    unioned = union_evolving(
        parents.select(F.col("row_id").alias("parent_id")),
        *(
            df.select("parent_id", F.col("list_idx").alias(name))
            for name, df in children.items()
        ),
    )
    is_parent_row = F.coalesce(*children).isNull()
    child_counts = summarize(
        unioned,
        ["parent_id"],
        has_parent=F.bool_or(is_parent_row),
        **{f"rows_{name}": F.count(name) for name in children},
        **{f"firsts_{name}": F.count_if(F.col(name) == 0) for name in children},
    )

    def build_metrics(name: str) -> Column:
        has_parent = F.col("has_parent")
        n_rows = F.col(f"rows_{name}")
        n_first = F.col(f"firsts_{name}")
        return F.struct(
            F.lit(name).alias("list_name"),
            F.zeroifnull(F.sum(n_rows)).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(~has_parent, n_rows))).alias("n_orphans"),
            F.count_if(has_parent & (n_rows == 0)).alias("n_childless"),
            F.count_if(has_parent & (n_rows > 0) & (n_first == 0)).alias(
                "n_without_first"
            ),
            F.count_if(has_parent & (n_rows > 1)).alias("n_with_several"),
        )

    return child_counts.agg(
        F.array(*map(build_metrics, children)).alias("lists")
    ).select(F.inline("lists"))
