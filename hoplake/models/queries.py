"""Train and apply models using the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoplake.geo.sites import sites
from hoplake.models import brewery_type, failure_risk, run_duration, states, territories
from hoplake.sources.scratch import materialize, scratch_folder
from hoplake.sources.tables import load

# Forecast cutoff (UTC): earlier runs are used for training, and runs at or after it are scored.
TRAINING_END = datetime(2025, 2, 8)


def brewery_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's type, to impute missing types and flag likely mislabeled ones."""
    return brewery_type.predict_types(load(spark, data_dir, "brewery_records"))


def state_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each geocoded listing's country and state from its coordinates alone."""
    return states.predict_states(load(spark, data_dir, "brewery_records"))


def map_territory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all geocoded breweries into 25 compact territories, ignoring borders."""
    brewery_sites = materialize(sites(load(spark, data_dir, "brewery_records")))
    return territories.assign_territories(brewery_sites)


def run_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Train on runs before `cutoff` and predict the failure probability of runs at or after it."""
    features = materialize(
        failure_risk.build_run_features(load(spark, data_dir, "dag_run"))
    )
    model_path = f"{scratch_folder(spark, 'model')}/failure_risk"
    failure_risk.train(features, cutoff, model_path)
    return failure_risk.score(features, cutoff, model_path)


def run_duration_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Forecast the duration of each run at or after `cutoff`, to help identify slow runs."""
    runs = load(spark, data_dir, "dag_run")
    model_path = f"{scratch_folder(spark, 'model')}/run_duration"
    run_duration.train(runs, cutoff, model_path)
    return run_duration.score(runs, cutoff, model_path)
