"""Predict whether a region will burn next month from its own fire history and that of its neighbourhood."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, floor, lag, sqrt

from embergrid.models.logistic import LogisticModel
from embergrid.plans.observations import assign_grid_cells
from embergrid.schemas import CELL_KEYS

NEIGHBOURHOOD_CELLS = 5
FEATURES = (
    "same_month_rate",
    "season_rate",
    "overall_rate",
    "burned_last_month",
    "surroundings_season_rate",
    "surroundings_last_month",
)


def build_cell_month_examples(
    fires: DataFrame, last_year: int, cells_per_degree: int = 1
) -> DataFrame:
    """Build one example per cell and month, from the year after the cell's first fire through `last_year`.

    `burned` is the label, and `FEATURES` use only earlier months. Each cell's history is aggregated to the
    set of months with a fire, so the table scales with the number of cells and months, not the number of fires.
    """
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy("period")
    prior_months = cell_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_years = (
        Window.partitionBy(*CELL_KEYS, "month")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    neighbourhood = Window.partitionBy(
        *(floor(col(axis) / NEIGHBOURHOOD_CELLS) for axis in CELL_KEYS), "period"
    )
    burned = col("burned").cast("double")
    return (
        assign_grid_cells(fires.filter(col("acq_year") <= last_year), cells_per_degree)
        .groupBy(*CELL_KEYS)
        .agg(
            expr("collect_set(12 * acq_year + month(acq_date) - 1) AS periods"),
            F.min("acq_year").alias("since"),
        )
        .withColumn(
            "period", expr(f"explode(sequence(12 * since, {12 * last_year + 11}))")
        )
        .selectExpr(
            *CELL_KEYS,
            "since",
            "period",
            "period DIV 12 AS year",
            "int(period % 12) + 1 AS month",
            "array_contains(periods, period) AS burned",
        )
        .withColumns(
            {
                "around": avg(burned).over(cell_window.rowsBetween(-1, 1)),
                "overall_rate": avg(burned).over(prior_months),
                "burned_last_month": lag(burned).over(cell_window),
            }
        )
        .withColumns(
            {
                "same_month_rate": avg(burned).over(prior_years),
                "season_rate": avg("around").over(prior_years),
            }
        )
        .filter("year > since")
        .withColumns(
            {
                "surroundings_season_rate": avg("season_rate").over(neighbourhood),
                "surroundings_last_month": avg("burned_last_month").over(neighbourhood),
            }
        )
        .select(*CELL_KEYS, "year", "month", "burned", *FEATURES)
    )


class RiskModel(LogisticModel):
    """Predicts the fire probability (`risk`) for each row from `build_cell_month_examples`."""

    outcome = "burned"

    @staticmethod
    def features() -> list[Column]:
        """Return the features with a square-root transform, which spreads out the many rates near zero."""
        return [sqrt(name) for name in FEATURES]
