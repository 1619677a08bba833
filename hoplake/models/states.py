"""Predict country and state from coordinates, training on geocoded records that have both.

The model is a multi-resolution grid in which each cell predicts the most frequent state among its
sites. Each point uses the finest cell that has a prediction, so borders are precise where sites
are dense and empty regions fall back to coarser cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.logic import all_non_empty
from hoplake.geo.sites import sites
from hoplake.models.folds import out_of_fold_counts, assign_fold
from hoplake.operators.joins import skew_join
from hoplake.sources.scratch import materialize

# The finest cells are about 7 km high. A cell at level n spans 2 ** n of them per side, so one
# cell at the last level covers the whole world.
_CELLS_PER_DEGREE = 16
_GRID_LEVELS = (0, 2, 3, 4, 6, 8, 13)


def predict_states(records: DataFrame) -> DataFrame:
    """Return each geocoded id's known country and state, and those predicted from its coordinates.

    Predictions are out-of-fold: an id's rows are excluded from the model that scores it.
    """
    label = F.when(all_non_empty(["country", "state"]), F.struct("country", "state"))
    gridded_sites = materialize(
        sites(records, F.min(label).alias("known")).select(
            "id",
            "known",
            assign_fold("id").alias("fold"),
            F.floor((F.col("latitude") + 90) * _CELLS_PER_DEGREE).alias("row"),
            F.floor((F.col("longitude") + 180) * _CELLS_PER_DEGREE).alias("column"),
        )
    )
    # The intermediate tables below are bounded by the number of cells, not the number of sites.
    base_keys = ["row", "column", "fold"]
    examples = (
        gridded_sites.filter(F.isnotnull("known")).groupBy(*base_keys, "known").count()
    )
    cell_keys = ["level", "cell_row", "cell_column"]
    cell_labels = (
        out_of_fold_counts(_explode_grid_levels(examples), [*cell_keys, "known"])
        .groupBy(*cell_keys, "fold")
        .agg(F.max(F.struct("count", "known")).alias("winner"))
    )
    predictions = (
        skew_join(
            _explode_grid_levels(gridded_sites.select(*base_keys).distinct()),
            cell_labels,
            [*cell_keys, "fold"],
        )
        .groupBy(*base_keys)
        .agg(F.min_by("winner.known", "level").alias("predicted"))
    )
    return skew_join(gridded_sites, predictions, base_keys, "left").select(
        "id",
        *(
            F.col(f"{source}.{field}").alias(f"{source}_{field}")
            for source in ("known", "predicted")
            for field in ("country", "state")
        ),
    )


def _explode_grid_levels(base_cells: DataFrame) -> DataFrame:
    cell_width = F.pow(2, "level")
    return base_cells.withColumn(
        "level", F.explode(F.lit(list(_GRID_LEVELS)))
    ).withColumns(
        {
            f"cell_{axis}": F.floor(F.col(axis) / cell_width)
            for axis in ("row", "column")
        }
    )
