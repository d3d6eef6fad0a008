"""Training-set preparation and the theft model: split, balance, scale, fit, score, evaluate."""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import augment, metrics, model, readings, scaling, smote, split
from meterflow.plans.consumption import load_consumers, load_labels
from meterflow.schemas import CONSUMER_ID, LABEL, VARIANT
from meterflow.session import materialize, run_dir, shared_dir, table_path
from meterflow.sources.consumption import (day_columns, quote, read_wide_csv, write_wide_csv)

log = logging.getLogger(__name__)


def consumer_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """``cons_no, flag, features`` (gaps as 0) and the day names, from the export."""
    consumers = load_consumers(spark, data_dir)
    return readings.assemble_features(consumers), day_columns(consumers)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test assignment per consumer, class shares kept, seed 42."""
    return split.stratified_split(readings.with_label(load_labels(spark, data_dir)))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day standardised with the training consumers' mean and population deviation."""
    vectors, _ = consumer_vectors(spark, data_dir)
    vectors = materialize(vectors, "standard_scale/vectors")
    assignment = split.stratified_split(vectors.select(CONSUMER_ID, LABEL))
    cells = scaling.vector_cells(vectors)
    train = cells.join(assignment.filter(F.col("split") == "train").select(CONSUMER_ID),
                       CONSUMER_ID, "left_semi")
    return scaling.apply_standard(cells, scaling.fit_standard(train))


def smote_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k nearest theft consumers of every theft consumer."""
    vectors, _ = consumer_vectors(spark, data_dir)
    m = vectors.filter(F.col(LABEL) == 1).count()
    return smote.minority_neighbors(vectors, 1, smote.neighbor_count(m))


def _vector_columns(days: list[str]) -> list[str]:
    return [f"features[{i}] AS {quote(d)}" for i, d in enumerate(days)]


def smote_balancing_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balance the export by SMOTE; write the balanced table and class counts before and after."""
    out = out_dir or run_dir(spark, "smote_balancing")
    vectors, days = consumer_vectors(spark, data_dir)
    vectors = materialize(vectors, "smote_balancing/vectors")
    balanced = materialize(smote.smote_balance(vectors), "smote_balancing/balanced")
    write_wide_csv(balanced.selectExpr(CONSUMER_ID, LABEL, "synthetic", *_vector_columns(days)),
                   f"{out}/balanced_csv")
    before = vectors.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("before"))
    after = balanced.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("after"))
    before.unionByName(after).write.mode("errorifexists").parquet(f"{out}/class_distribution")
    return balanced


def prepare_training(vectors: DataFrame, assignment: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(scaled balanced training rows, scaled test rows, fitted scaler)."""
    tagged = vectors.join(assignment.select(CONSUMER_ID, "split"), CONSUMER_ID)
    train = tagged.filter(F.col("split") == "train").drop("split")
    test = tagged.filter(F.col("split") == "test").drop("split")
    balanced = materialize(smote.smote_balance(train), "training/balanced")
    cells = balanced.select(F.posexplode("features").alias("day_idx", "value")).withColumn(
        "day_idx", F.col("day_idx").cast("int"))
    scaler = materialize(scaling.fit_standard(cells), "training/scaler")
    return (scaling.standardize_vectors(balanced.drop("synthetic"), scaler),
            scaling.standardize_vectors(test, scaler), scaler)


def theft_model_training_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             num_trees: int = model.N_TREES, max_depth: int = model.MAX_DEPTH,
                             seed: int = model.SEED, publish: bool = True) -> DataFrame:
    """Split 80/20 by class, balance the training part, scale, fit the forest, report quality.

    Writes the model directory (forest, scaler, day order) to ``out_dir/model``,
    the train/test assignment, the per-split metrics and an overfitting check,
    and returns rows ``train`` (balanced) and ``test`` with confusion counts,
    accuracy, FPR and FNR in percent. With ``publish`` (and the default
    parameters), the model also becomes the stored model of this export
    version when none is stored yet, for the scoring and evaluation jobs.
    """
    out = out_dir or run_dir(spark, "theft_model_training")
    vectors, days = consumer_vectors(spark, data_dir)
    vectors = materialize(vectors, "training/vectors")
    assignment = split.stratified_split(vectors.select(CONSUMER_ID, LABEL))
    assignment.write.mode("errorifexists").parquet(f"{out}/assignment")
    assignment = spark.read.parquet(f"{out}/assignment")
    train, test, scaler = prepare_training(vectors, assignment)
    forest = model.fit_forest(train, num_trees, max_depth, seed)
    model.save_model(f"{out}/model", forest, scaler, days, spark)
    scored = (model.predict(forest, train).withColumn("split", F.lit("train"))
              .unionByName(model.predict(forest, test).withColumn("split", F.lit("test"))))
    rates = metrics.detection_rates(metrics.confusion_counts(scored, "split"))
    rates.write.mode("errorifexists").parquet(f"{out}/metrics")
    rates = spark.read.parquet(f"{out}/metrics")
    check = metrics.overfit_check(rates)
    check.write.mode("errorifexists").parquet(f"{out}/overfit_check")
    row = spark.read.parquet(f"{out}/overfit_check").first()
    if row and row["overfit_warning"]:
        log.warning("train accuracy %.2f exceeds test accuracy %.2f by more than %.0f points",
                    row["train_accuracy"], row["test_accuracy"], metrics.OVERFIT_GAP)
    defaults = (num_trees, max_depth, seed) == (model.N_TREES, model.MAX_DEPTH, model.SEED)
    if publish and defaults:
        _publish(spark, data_dir, out)
    return rates.select("split", "rows", "tn", "fp", "fn", "tp", "accuracy", "fpr", "fnr")


def _publish(spark: SparkSession, data_dir: str, trained: str) -> None:
    """Store a trained run as this export's model unless one is stored already."""
    path = stored_model_dir(spark, data_dir)
    if model.model_exists(spark, f"{path}/model"):
        return
    forest, scaler, days = model.load_model(spark, f"{trained}/model")
    spark.read.parquet(f"{trained}/assignment").write.mode("overwrite").parquet(f"{path}/assignment")
    model.save_model(f"{path}/model", forest, scaler, days, spark)


def _data_version(spark: SparkSession, data_dir: str) -> str:
    """A digest of the export's files (paths, sizes, times), naming its stored model.

    Taken from the file-metadata column, so only file listings and footers are read.
    """
    files = (spark.read.parquet(table_path(data_dir, "daily_consumption"))
             .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
             .distinct().collect())
    parts = sorted(f"{r[0]}:{r[1]}:{r[2]}" for r in files)
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def stored_model_dir(spark: SparkSession, data_dir: str) -> str:
    """The shared folder that holds the model trained on this version of the export."""
    return f"{shared_dir(spark)}/meterflow/models/theft_forest-{_data_version(spark, data_dir)}"


def ensure_trained(spark: SparkSession, data_dir: str) -> str:
    """Train and store the model for this export unless it is already stored; return its folder."""
    path = stored_model_dir(spark, data_dir)
    if not model.model_exists(spark, f"{path}/model"):
        theft_model_training_job(spark, data_dir, out_dir=f"{path}/runs/{uuid.uuid4().hex}")
    return path


def theft_model_scoring(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score every consumer with a stored model; a missing model or scaler is an error."""
    forest, scaler, days = model.load_model(spark, model_dir)
    vectors, table_days = consumer_vectors(spark, data_dir)
    if table_days != days:
        raise ValueError("the export's day columns differ from the model's day order")
    return model.score(forest, scaler, vectors)


def theft_model_scoring_job(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Reload the stored forest and scaler and score every consumer.

    Writes the predictions and their confusion counts and rates. Without
    ``model_dir`` the model stored for this export is used, trained first if
    it is not stored yet.
    """
    mdir = model_dir or f"{ensure_trained(spark, data_dir)}/model"
    out = out_dir or run_dir(spark, "theft_model_scoring")
    scored = theft_model_scoring(spark, data_dir, mdir)
    scored.write.mode("errorifexists").parquet(f"{out}/predictions")
    scored = spark.read.parquet(f"{out}/predictions")
    (metrics.detection_rates(metrics.confusion_counts(scored))
     .write.mode("errorifexists").parquet(f"{out}/rates"))
    return scored


def theft_model_evaluation_job(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """One row of confusion counts and rates for the stored model on a labelled export.

    Also writes the classification report.
    """
    mdir = model_dir or f"{ensure_trained(spark, data_dir)}/model"
    out = out_dir or run_dir(spark, "theft_model_evaluation")
    scored = materialize(theft_model_scoring(spark, data_dir, mdir), "evaluation/scored")
    metrics.classification_report(scored).write.mode("errorifexists").parquet(f"{out}/report")
    return metrics.detection_rates(metrics.confusion_counts(scored))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the stored forest on its test part."""
    path = ensure_trained(spark, data_dir)
    test = spark.read.parquet(f"{path}/assignment").filter(F.col("split") == "test")
    scored = theft_model_scoring(spark, data_dir, f"{path}/model")
    return metrics.classification_report(scored.join(test.select(CONSUMER_ID), CONSUMER_ID, "left_semi"))


def sequence_preparation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Min-max scale each day over all consumers; write (days, 1) sequences and the bounds.

    Gaps stay NULL. Writes ``sequences``, ``bounds`` (per day lo and hi) and
    ``range`` (overall min and max after scaling), and returns the sequences.
    """
    out = out_dir or run_dir(spark, "sequence_preparation")
    consumers = load_consumers(spark, data_dir)
    days = day_columns(consumers)
    series = consumers.select(CONSUMER_ID, readings.theft_label(LABEL).alias(LABEL),
                              readings.day_values(days).alias("values"))
    series = materialize(series, "sequence_preparation/series")
    bounds = scaling.fit_minmax(scaling.vector_cells(series, "values"))
    bounds.write.mode("errorifexists").parquet(f"{out}/bounds")
    bounds = spark.read.parquet(f"{out}/bounds")
    scaled = scaling.minmax_vectors(series, bounds, "values")
    seq = scaled.select(CONSUMER_ID, LABEL,
                        F.transform("values", lambda x: F.array(x)).alias("sequence"))
    seq.write.mode("errorifexists").parquet(f"{out}/sequences")
    seq = spark.read.parquet(f"{out}/sequences")
    flat = seq.select(F.explode("sequence").alias("s")).select(F.col("s")[0].alias("v"))
    flat.agg(F.min("v").alias("min"), F.max("v").alias("max")).write.mode("errorifexists") \
        .parquet(f"{out}/range")
    return seq


def _copy(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    return augment.theft_copy(load_consumers(spark, data_dir), variant)


def partial_bypass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial-bypass copy of every series, factors in [0.5, 0.8)."""
    return _copy(spark, data_dir, "Partial_Bypass")


def total_bypass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total-bypass copy of every series, factors in [0, 0.2)."""
    return _copy(spark, data_dir, "Total_Bypass")


def price_shifting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-shifting copy of every series, factors in [0.7, 1.2)."""
    return _copy(spark, data_dir, "Price_Shifting")


def variant_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the fourfold augmented set by theft variant and by label."""
    return augment.variant_distribution(augment.variant_labels(load_labels(spark, data_dir)))


def theft_augmentation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each consumer plus three theft copies; writes the wide table and the variant counts.

    Returns the long form (one row per consumer, variant and day) of exactly
    the rows written.
    """
    out = out_dir or run_dir(spark, "theft_augmentation")
    consumers = load_consumers(spark, data_dir)
    days = day_columns(consumers)
    series = materialize(augment.variant_series(consumers), "theft_augmentation/series")
    write_wide_csv(augment.variant_wide(series, days), f"{out}/augmented_csv")
    augment.variant_distribution(series).write.mode("errorifexists").parquet(f"{out}/distribution")
    return augment.variant_readings(series, days).select(
        CONSUMER_ID, VARIANT, "day_idx", "day", LABEL, "kwh")


def theft_variant_detection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the forest on theft copies, too, and report how much of each theft variant it catches.

    A fifth of the consumers are held out, each with all its copies, so that no copy of a
    series helps to recognise another. Writes the augmented ``training_set`` (``theft_type``, the label
    that copies get, and ``split``), the ``model`` with its scaler, and returns ``theft_type, flag, rows,
    flagged, rate`` for the rows held out.
    """
    out = out_dir or run_dir(spark, "theft_variant_detection")
    consumers = materialize(load_consumers(spark, data_dir), "variant_detection/consumers")
    sides = split.stratified_split(consumers.select(CONSUMER_ID, readings.theft_label(LABEL).alias(LABEL)))
    (augment.variant_series(consumers, relabel=True).join(sides.select(CONSUMER_ID, "split"), CONSUMER_ID)
     .write.mode("errorifexists").parquet(f"{out}/training_set"))
    rows = spark.read.parquet(f"{out}/training_set")
    # Copies are rows of their own from here on, so each gets its own number.
    row_id = F.concat_ws("/", CONSUMER_ID, VARIANT)
    vectors = rows.select(row_id.alias(CONSUMER_ID), LABEL, VARIANT, "split",
                          F.transform("kwh", lambda x: F.coalesce(x, F.lit(0.0))).alias("features"))
    train, held_out, scaler = prepare_training(vectors.drop("split"), vectors)
    forest = model.fit_forest(train)
    model.save_model(f"{out}/model", forest, scaler, day_columns(consumers), spark)
    return (model.predict(forest, held_out).groupBy(VARIANT, LABEL)
            .agg(F.count("*").alias("rows"), F.sum("prediction").alias("flagged"))
            .withColumn("rate", 100 * F.col("flagged") / F.col("rows")))


def wide_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned series as a headed wide CSV, read it back and return it.

    The result has the id, the label and one DOUBLE column per day, gaps as
    NULL; it equals the series written.
    """
    out = out_dir or run_dir(spark, "wide_roundtrip")
    consumers = load_consumers(spark, data_dir)
    days = day_columns(consumers)
    series = consumers.select(CONSUMER_ID, readings.theft_label(LABEL).alias(LABEL),
                              readings.day_values(days).alias("features"))
    write_wide_csv(series.selectExpr(CONSUMER_ID, LABEL, *_vector_columns(days)), f"{out}/series_csv")
    back = read_wide_csv(spark, f"{out}/series_csv")
    cols = [f"CAST({quote(d)} AS DOUBLE) AS {quote(d)}" for d in days]
    return back.selectExpr(CONSUMER_ID, f"CAST({LABEL} AS INT) AS {LABEL}", *cols)
