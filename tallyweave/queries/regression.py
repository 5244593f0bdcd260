"""Linear regression queries on rows with ten features.

By default, training runs 1,001 gradient descent steps with a learning rate of 0.01, initializes the coefficients to
zero, and skips rows with non-finite values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, concat, lit, when

from tallyweave.jobs import regression
from tallyweave.operators.moments import summarize_positions
from tallyweave.operators.ordering import number_rows, train_size
from tallyweave.operators.regression.fitting import GradientDescent, least_squares
from tallyweave.operators.regression.model import (
    LinearModel,
    compare_models,
    filter_valid_rows,
)
from tallyweave.operators.regression.summary import summarize
from tallyweave.operators.regression.validation import cross_validate, grid_search
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.plans.workspace import generate_folder_path
from tallyweave.sources.tables import read_table, table_path

WIDTH = 10


def feature_target_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join the feature and target files by line position and save the result as a table."""
    return regression.pair_files(
        spark, *_files(folder), generate_folder_path(spark, "pairs"), WIDTH
    )


def linreg_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the first 80% of the feature and target files and return holdout predictions and overall error."""
    output_path = generate_folder_path(spark, "holdout")
    return regression.train_with_holdout(
        spark, *_files(folder), output_path, strict=False, width=WIDTH
    )


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Number observations in `row_id` order and assign the first 80% to train and the rest to test."""
    ids_df = read_table(spark, folder, "observations").select("row_id")
    split = when(col("row_no") < train_size(ids_df.count(), 0.8), "train").otherwise(
        "test"
    )
    return number_rows(ids_df, ["row_id"]).withColumn("split", split)


def feature_column_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moments of the label (column 0) and each feature, to compare scales before choosing a learning rate."""
    observations_df = read_table(spark, folder, "observations").where(
        array_size("features") == WIDTH
    )
    values_df = observations_df.select(
        concat(array("label"), "features").alias("columns")
    )
    return summarize_positions(values_df, "columns", WIDTH + 1).withColumnRenamed(
        "position", "column_no"
    )


def linreg_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model with gradient descent and return its bias (term 0) and weights."""
    return _coefficients_to_dataframe(
        spark,
        GradientDescent().fit_rows(_read_valid_observations(spark, folder), WIDTH),
    )


def linreg_fit_shrink(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model like `linreg_fit`, but divide the weights by the row count at every step."""
    return _coefficients_to_dataframe(
        spark,
        GradientDescent(shrink=True).fit_rows(
            _read_valid_observations(spark, folder), WIDTH
        ),
    )


def linreg_fit_to_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the least-squares bias (term 0) and weights, with the training RMSE."""
    summary = summarize(_read_valid_observations(spark, folder), WIDTH)
    model = summary and least_squares(summary)
    return _coefficients_to_dataframe(spark, model).withColumn(
        "rmse", lit(summary and summary.rmse(model)).cast("double")
    )


def linreg_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a separate model for each site."""
    return GradientDescent().fit_groups(
        _read_valid_observations(spark, folder), WIDTH, ["site_id"]
    )


def linreg_rate_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search three learning rates and two step counts, reporting train and holdout error and the best setting."""
    return grid_search(
        _read_valid_observations(spark, folder),
        WIDTH,
        "row_id",
        rates=(0.001, 0.01, 0.1),
        steps=(101, 1001),
    )


def linreg_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate on five contiguous folds and return the error for each fold."""
    return cross_validate(
        _read_valid_observations(spark, folder), WIDTH, "row_id", GradientDescent()
    )


def linreg_resumed_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train for 500 steps, resume from the saved checkpoint, and return the loss curve."""
    observations_path = table_path(folder, "observations")
    checkpoint_path = generate_folder_path(spark, "training")
    regression.train_resumably(
        spark, observations_path, checkpoint_path, WIDTH, steps=500
    )
    return regression.train_resumably(spark, observations_path, checkpoint_path, WIDTH)


def linreg_batch_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score every observation with the latest valid saved model and also write the predictions as CSV."""
    observations_path = table_path(folder, "observations")
    models_path = table_path(folder, "linear_models")
    return regression.predict_table(
        spark,
        observations_path,
        models_path,
        generate_folder_path(spark, "predictions"),
        WIDTH,
    )


def linreg_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model, publish it to a copy of the models table, then reload it and score every observation."""
    observations_path = table_path(folder, "observations")
    models_path = generate_folder_path(spark, "models")
    read_table(spark, folder, "linear_models").write.parquet(models_path)
    if regression.publish_model(spark, observations_path, models_path, WIDTH).isEmpty():
        return create_small_dataframe(
            spark, [], "row_id bigint, model_id bigint, prediction double"
        )
    return regression.predict_table(
        spark,
        observations_path,
        models_path,
        generate_folder_path(spark, "predictions"),
        WIDTH,
    )


def linreg_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE of each valid saved model, per site and overall."""
    observations_df = read_table(spark, folder, "observations")
    models_df = read_table(spark, folder, "linear_models")
    return compare_models(observations_df, models_df, WIDTH, "site_id").selectExpr(
        "model_id", "if(overall, 'all', 'site') AS scope", "site_id", "n", "rmse"
    )


def _read_valid_observations(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_rows(read_table(spark, folder, "observations"), WIDTH)


def _files(folder: str) -> tuple[str, str]:
    return table_path(folder, "target_lines"), table_path(folder, "feature_lines")


def _coefficients_to_dataframe(
    spark: SparkSession, model: LinearModel | None
) -> DataFrame:
    return create_small_dataframe(
        spark,
        enumerate(model.coefficients if model else []),
        "term int, coefficient double",
    )
