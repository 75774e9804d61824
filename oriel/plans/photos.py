"""Image classification inputs: fixed-shape tensors, mean images, splits and batches.

Photos are validated and decoded once into 3x32x32 tensors; the mean image,
centring, seeded splits and mini-batch numbering are Spark aggregations and
joins around that single Python step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oriel.functions.images import edge_map
from oriel.operators.images import (align_to_manifest, channel_means as reduce_channels, grayscale,
                                    invalid_photos, is_valid, mean_image, seeded_positions, subtract_channel_means,
                                    subtract_mean_image, tensors)
from oriel.operators import cnn
from oriel.session import materialise, new_work_path
from oriel.sources.sinks import write_table
from oriel.sources.tables import Tables

SPLIT_SEED = 31
BATCH_SEED = 37
VALIDATION = 0.3
BATCH_SIZE = 100
# The second training pass: a tenth of the first one's rate, for longer.
SECOND_PASS = cnn.Schedule(max_iter=1003, base_lr=0.0001)


def build_photo_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training photos as (image_id, label, 3,072-float tensor); broken files excluded."""
    photos = Tables(spark, data_dir).photos
    train = photos.where((F.col("split") == "train") & F.col("label").isNotNull())
    return tensors(train).select("image_id", "label", "pixels")


def photo_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photos whose byte count does not match their shape."""
    return invalid_photos(Tables(spark, data_dir).photos)


def run_build_photo_training_set(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The full job: write the quarantined photos and the training set as Parquet tables."""
    write_table(photo_quarantine(spark, data_dir), f"{out_dir}/quarantine")
    write_table(build_photo_training_set(spark, data_dir), f"{out_dir}/training_set")


def mean_photo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position mean of the training tensors."""
    return mean_image(build_photo_training_set(spark, data_dir))


def channel_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean per colour channel (0 blue, 1 green, 2 red) of the mean image."""
    return reduce_channels(mean_photo(spark, data_dir))


def normalize_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid test photos as tensors centred on the per-channel training means."""
    photos = Tables(spark, data_dir).photos
    test = tensors(photos.where(F.col("split") == "test")).select("image_id", "pixels")
    return subtract_channel_means(test, channel_means(spark, data_dir))


def normalize_training_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tensors centred on the per-position mean image."""
    train = build_photo_training_set(spark, data_dir)
    return subtract_mean_image(train, mean_image(train))


def photos_to_grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grayscale of every valid photo at its own size."""
    return grayscale(Tables(spark, data_dir).photos)


def photo_edge_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sobel edge magnitude of every valid photo's grayscale."""
    gray = grayscale(Tables(spark, data_dir).photos)
    return gray.withColumn("pixels", edge_map("pixels", "height", "width"))


def _parts(train: DataFrame) -> DataFrame:
    """Seeded exact split: photos ranked by a seeded hash of image_id; the first 30% validate.

    The rank comes from bucketed numbering, so the split is the same under
    any partitioning and its size is exact rather than approximate.
    """
    n = train.select(F.count(F.lit(1))).scalar()
    ranked = seeded_positions(train, "image_id", SPLIT_SEED)
    cut = F.round(n * F.lit(VALIDATION))
    return ranked.withColumn("part", F.when(F.col("position") < cut, F.lit("validation")).otherwise(F.lit("fit"))
                             ).drop("position")


def photo_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set rows with a seeded 'fit' / 'validation' part."""
    return _parts(build_photo_training_set(spark, data_dir))


def holdout_split_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 fit/validation assignment of the training photos by image_id."""
    train = Tables(spark, data_dir).photos.where((F.col("split") == "train") & F.col("label").isNotNull())
    return _parts(train.where(is_valid(train)).select("image_id")).select("image_id", "part")


def photo_minibatches(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Fitting photos shuffled once by a seeded hash and cut into batches of ``size``."""
    fit = holdout_split_photos(spark, data_dir).where(F.col("part") == "fit").select("image_id")
    numbered = seeded_positions(fit, "image_id", BATCH_SEED)
    return numbered.select("image_id", (F.col("position") / size).cast("long").alias("batch"))


def align_photo_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest lines matched to test photo files by their first five characters."""
    t = Tables(spark, data_dir)
    candidates = t.photos.where(F.col("split") == "test").select("image_id")
    return align_to_manifest(t.photo_manifest, candidates)


def _fit_and_validation(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    centred = normalize_training_photos(spark, data_dir)
    parts = holdout_split_photos(spark, data_dir)
    # Tensors take far more room than their files suggest, so Spark would send many of them to every executor.
    both = centred.join(parts.hint("merge"), "image_id")
    return both.where(F.col("part") == "fit"), both.where(F.col("part") == "validation")


def train_photo_network(spark: SparkSession, data_dir: str, snapshot_path: str | None = None,
                        schedule: cnn.Schedule = cnn.Schedule()) -> DataFrame:
    """Train the network on the fitting photos; per validation interval: iteration,
    training loss, validation loss and accuracy. Weight snapshots go to ``snapshot_path``."""
    fit, validation = _fit_and_validation(spark, data_dir)
    path = snapshot_path or new_work_path(spark, "photo_network_snapshots")
    return cnn.train(spark, fit, validation, path, schedule=schedule)


def classify_photos(spark: SparkSession, data_dir: str, snapshot_path: str | None = None,
                    schedule: cnn.Schedule = cnn.Schedule()) -> DataFrame:
    """Class probabilities of the test photos in manifest order, from the snapshot of best
    validation accuracy (earliest on ties)."""
    path = snapshot_path or new_work_path(spark, "photo_network_snapshots")
    history = train_photo_network(spark, data_dir, path, schedule)
    params = cnn.load_weights(cnn.snapshot(spark, path, cnn.best_iteration(history)))
    scored = cnn.predict(spark, normalize_photos(spark, data_dir), params)
    aligned = align_photo_manifest(spark, data_dir)
    return aligned.join(scored, "image_id").select("line_no", "image_id", "label", "probabilities")


def finetune_photo_network(spark: SparkSession, data_dir: str, snapshot_path: str | None = None,
                           first: cnn.Schedule = cnn.Schedule(), second: cnn.Schedule = SECOND_PASS) -> DataFrame:
    """Two training passes, the second from the first one's best snapshot at a lower rate.

    Per pass and validation interval: n validation photos, accuracy and loss (null without
    photos). Iteration 0 of pass 2 stands for its starting weights.
    """
    fit, validation = (materialise(part, "photo-part") for part in _fit_and_validation(spark, data_dir))
    path = snapshot_path or new_work_path(spark, "photo_network_snapshots")

    def one_pass(number: int, schedule: cnn.Schedule, init: dict | None = None) -> DataFrame:
        history = cnn.train(spark, fit, validation, f"{path}/pass-{number}", schedule=schedule, init=init)
        return history.where(F.col("iteration") % schedule.interval == 0).withColumn("training_pass", F.lit(number))

    opening = one_pass(1, first)
    best = cnn.best_iteration(opening)
    start = opening.where(F.col("iteration") == best).withColumns({"iteration": F.lit(0), "training_pass": F.lit(2)})
    tuned = one_pass(2, second, cnn.load_weights(cnn.snapshot(spark, f"{path}/pass-1", best)))
    n = validation.count()
    return opening.unionByName(start).unionByName(tuned).select(
        "training_pass", "iteration", F.lit(n).cast("long").alias("n"),
        *[F.when(F.lit(n > 0), F.col(c)).alias(name) for c, name in (("val_accuracy", "accuracy"), ("val_loss", "loss"))])


def resume_photo_training(spark: SparkSession, data_dir: str, snapshot_path: str | None = None,
                          schedule: cnn.Schedule = cnn.Schedule(), stopped: int = 531) -> DataFrame:
    """Train once from start to end and once on from what the first run saved at iteration ``stopped``.

    Per run and validation interval: n validation photos, accuracy and loss (null without
    photos). The two runs agree where both have a row.
    """
    fit, validation = (materialise(part, "photo-part") for part in _fit_and_validation(spark, data_dir))
    path = snapshot_path or new_work_path(spark, "photo_network_snapshots")
    unbroken = cnn.train(spark, fit, validation, f"{path}/unbroken", schedule=schedule)
    saved = cnn.snapshot(spark, f"{path}/unbroken", stopped)
    loss, accuracy = cnn.validate(spark, validation, cnn.load_weights(saved))
    restart = spark.createDataFrame([(stopped, None, loss, accuracy)], unbroken.schema)
    resumed = cnn.train(spark, fit, validation, f"{path}/resumed", schedule=schedule, resume_from=saved, done=stopped)
    n = validation.count()
    runs = unbroken.withColumn("run", F.lit("unbroken")).unionByName(restart.unionByName(resumed).withColumn("run", F.lit("resumed")))
    return runs.where(F.col("iteration") % schedule.interval == 0).select(
        "run", "iteration", F.lit(n).cast("long").alias("n"),
        *[F.when(F.lit(n > 0), F.col(c)).alias(name) for c, name in (("val_accuracy", "accuracy"), ("val_loss", "loss"))])


def save_photo_model(spark: SparkSession, data_dir: str, model_path: str,
                     schedule: cnn.Schedule = cnn.Schedule()) -> None:
    """Train the network; save its best weights and the mean image of the training photos together."""
    snapshots = new_work_path(spark, "photo_network_snapshots")
    history = train_photo_network(spark, data_dir, snapshots, schedule)
    write_table(cnn.snapshot(spark, snapshots, cnn.best_iteration(history)), f"{model_path}/weights")
    write_table(mean_photo(spark, data_dir), f"{model_path}/mean_image")


def score_photos(spark: SparkSession, photos: DataFrame, model_path: str) -> DataFrame:
    """(image_id, probabilities, label) of valid photos from a saved model alone."""
    means = reduce_channels(spark.read.parquet(f"{model_path}/mean_image"))
    centred = subtract_channel_means(tensors(photos).select("image_id", "pixels"), means)
    return cnn.predict(spark, centred, cnn.load_weights(spark.read.parquet(f"{model_path}/weights")))


def score_heldout_photos(spark: SparkSession, data_dir: str, model_path: str | None = None,
                         schedule: cnn.Schedule = cnn.Schedule()) -> DataFrame:
    """Label, prediction and class probabilities of held-out photos, by a model saved before."""
    path = model_path or new_work_path(spark, "photo-model")
    save_photo_model(spark, data_dir, path, schedule)
    heldout = Tables(spark, data_dir).heldout_photos
    scored = score_photos(spark, heldout, path).withColumnRenamed("label", "predicted")
    return scored.join(heldout.select("image_id", "label"), "image_id").select(
        "image_id", "label", "predicted", "probabilities")


def run_score_heldout_photos(spark: SparkSession, data_dir: str, out_dir: str,
                             schedule: cnn.Schedule = cnn.Schedule()) -> None:
    """The full job: write the model, the scored photos and those set aside as broken."""
    write_table(score_heldout_photos(spark, data_dir, f"{out_dir}/model", schedule), f"{out_dir}/scored")
    heldout = Tables(spark, data_dir).heldout_photos.withColumn("split", F.lit("heldout"))
    write_table(invalid_photos(heldout), f"{out_dir}/quarantine")


def run_classify_photos(spark: SparkSession, data_dir: str, out_dir: str,
                        schedule: cnn.Schedule = cnn.Schedule()) -> None:
    """The full job: train with snapshots, then write 'image_id label' lines in manifest order."""
    from oriel.sources.sinks import write_prediction_lines
    preds = classify_photos(spark, data_dir, f"{out_dir}/snapshots", schedule)
    write_prediction_lines(preds, ["line_no"], ["image_id", "label"], f"{out_dir}/predictions")


ALIGN_PHOTO_MANIFEST_SQL = """
WITH firsts AS (
  SELECT left(image_id, 5) AS k, min(image_id) AS image_id FROM photos WHERE split = 'test' GROUP BY 1
)
SELECT m.line_no, m.line, f.image_id FROM photo_manifest m JOIN firsts f ON f.k = left(rtrim(m.line), 5)
"""
PHOTO_QUARANTINE_SQL = """
SELECT image_id, split, height, width, channels, octet_length(pixels)::INT AS n_bytes
FROM photos WHERE octet_length(pixels) <> height * width * channels
"""
