"""Streaming jobs. Each replays a stored table in micro-batches and runs until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.facts import cast_measures_to_double
from tripmart.operators.outliers import fare_baseline, outlier_details
from tripmart.operators.tip_model import SMALL_FOREST, ForestSettings
from tripmart.queries.inputs import read_conformed_facts, train_and_save_model
from tripmart.schemas import DELIVERY_TYPES
from tripmart.sources.catalogues import read_zones
from tripmart.sources.tables import table_path
from tripmart.streaming import facts, profiles, revenue, scoring
from tripmart.streaming.arrivals import replay_table
from tripmart.workspace import make_unique_path


def stream_ingest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each file's profile and sample, and return a summary of the final state."""
    output_dir = make_unique_path(spark, "stream-profiles")
    profiles.track_file_profiles(
        replay_table(spark, table_path(data_dir, "raw_trips")), output_dir
    ).awaitTermination()
    return profiles.read_overview(spark, output_dir)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid streamed trips to the fact table exactly once, and return the stored facts."""
    output_dir = make_unique_path(spark, "stream-facts")
    facts.load_facts(
        replay_table(spark, table_path(data_dir, "raw_trips")), output_dir
    ).awaitTermination()
    keys = (
        "file_month",
        "pickup_datetime",
        "pu_location_id",
        "do_location_id",
        "payment_type_id",
    )
    measures = ("duration_min", "trip_distance", "fare_amount", "tip_amount")
    return cast_measures_to_double(
        facts.read_facts(spark, output_dir).selectExpr(
            *keys, *measures, "year", "month"
        )
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate monthly revenue per borough, including late data, and return the final totals."""
    output_dir = make_unique_path(spark, "stream-revenue")
    trip_stream = replay_table(spark, table_path(data_dir, "raw_trips"))
    revenue.track_revenue(
        trip_stream, read_zones(spark, data_dir), output_dir
    ).awaitTermination()
    return revenue.read_revenue(spark, output_dir)


def stream_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fare outliers in the incoming trips against a baseline computed from historical facts."""
    output_dir = make_unique_path(spark, "stream-outliers")
    trip_stream = replay_table(
        spark, table_path(data_dir, "incoming_trips"), DELIVERY_TYPES
    )
    facts.detect_fare_outliers(
        trip_stream, fare_baseline(read_conformed_facts(spark, data_dir)), output_dir
    ).awaitTermination()
    return outlier_details(facts.read_outliers(spark, output_dir), "file_month")


def stream_tip_scoring(
    spark: SparkSession, data_dir: str, forest: ForestSettings = SMALL_FOREST
) -> DataFrame:
    """Score the incoming trip stream with a saved model, and return the prediction error per file."""
    output_dir = make_unique_path(spark, "stream-scores")
    trip_stream = replay_table(
        spark, table_path(data_dir, "incoming_trips"), DELIVERY_TYPES
    )
    scoring.score_tips(
        trip_stream, train_and_save_model(spark, data_dir, forest).load(), output_dir
    ).awaitTermination()
    return scoring.read_errors_by_file(spark, output_dir).select(
        "file_month", "trips", "avg_tip", "avg_predicted", "rmse"
    )
