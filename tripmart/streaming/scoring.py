"""Score incoming card-paid trips with a fitted tip model to monitor model drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.cleaning import DEFAULT_RULES, TripRules, clean_trips
from tripmart.operators.tip_model import (
    LABEL,
    PREDICTION,
    TipModel,
    error_metrics,
    predict,
    training_population,
)
from tripmart.sources.files import read_or_empty
from tripmart.streaming.sinks import append_stream


def score_tips(
    trip_stream: DataFrame,
    model: TipModel,
    output_dir: str,
    rules: TripRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score valid card-paid trips with plausible tips, and append them with their predictions to ``scored_trips``."""
    scored_df = predict(model, training_population(clean_trips(trip_stream, rules)))
    return append_stream(scored_df, output_dir, "scored_trips", trigger_interval)


def read_errors_by_file(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute the model's error metrics per monthly file across all committed batches."""
    schema = {"file_month": "string", LABEL: "double", PREDICTION: "double"}
    return error_metrics(
        read_or_empty(spark, f"{output_dir}/scored_trips", schema).groupBy("file_month")
    )
