"""Input helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.cleaning import clean_trips
from tripmart.operators.facts import conform_facts
from tripmart.operators.tip_model import ForestSettings
from tripmart.plans.tip_training import ModelFolder, fit_on_split
from tripmart.sources.exchange_rates import Quote, get_current_quote, read_snapshots
from tripmart.sources.tables import scan_trips
from tripmart.workspace import make_unique_path


def clean_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the trips in ``data_dir``."""
    return clean_trips(scan_trips(spark, data_dir))


def read_conformed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trips in ``data_dir`` and conform them to the fact schema on read."""
    return conform_facts(clean_of(spark, data_dir))


def read_current_quote(spark: SparkSession, data_dir: str) -> Quote:
    """Read the current USD/MXN quote from the snapshots in ``data_dir``."""
    return get_current_quote(read_snapshots(spark, data_dir))


def train_and_save_model(
    spark: SparkSession, data_dir: str, forest_settings: ForestSettings
) -> ModelFolder:
    """Fit a tip model on the training split of the clean trips and save it to a new directory."""
    model, _ = fit_on_split(clean_of(spark, data_dir), forest_settings)
    model_folder = ModelFolder(spark, make_unique_path(spark, "model"))
    model_folder.save(model)
    return model_folder
