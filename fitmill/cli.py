"""Run a job from the command line. Every job writes below ``--out`` and shows its main result."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from fitmill.learning.boosting import FULL_REGULARISATION, BoostingSettings
from fitmill.learning.xray_models import XrayModel
from fitmill.operators.labels import LIST_NAMES
from fitmill.operators.splits import random_sample
from fitmill.plans.digits import generator
from fitmill.plans.fleet import classifier as fleet_classifier
from fitmill.plans.fleet.dataset import load_fleet_files, read_cars
from fitmill.plans.runs.logs import load_metric_files
from fitmill.plans.signs import classifier as sign_classifier
from fitmill.plans.signs.dataset import SOURCE_SETS, ingest_images, read_sign_archives
from fitmill.plans.xray import dataset as xray_dataset
from fitmill.plans.xray import scoring, training
from fitmill.plans.xray.download import unpack_download
from fitmill.plans.xray.inputs import (
    SCORING_FOLDER,
    XrayInputs,
    read_stored_images,
    read_training_images,
)
from fitmill.session import build_session
from fitmill.sinks.picture_store import join_labels
from fitmill.sinks.run_folder import RunFolder
from fitmill.sources import files
from fitmill.sources.folders import read_folder
from fitmill.sources.tables import FLEET_FIELDS, SCHEMAS, read_table
from fitmill.streaming import outputs, tracker, xray
from fitmill.streaming.feeds import read_parquet_stream, replay_table

Options = argparse.Namespace
# For each streaming job, the table whose rows arrive in its inbox.
STREAM_INPUTS = {
    "epoch-metrics": "step_outputs",
    "hourly-scoring": "step_outputs",
    "latest-readings": "scalar_reports",
    "series-overview": "scalar_reports",
    "early-stops": "metric_log",
    "xray-labels": "xray_entries",
    "xray-scores": "xray_files",
}


def fleet_load(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Check a folder of delivered fleet CSV files and load them into a typed table."""
    table = load_fleet_files(read_folder(spark, options.folder), f"{run.path}/cars")
    return table.all_rows().groupBy("status").count()


def fleet_train(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Profile the fleet, then train, judge and save the breakdown classifier."""
    settings = FULL_REGULARISATION if options.regularised else BoostingSettings()
    fleet_classifier.run_breakdown_job(
        _load_cars(spark, options), run, _apply_overrides(settings, options)
    )
    return run.table("classification_report").read()


def fleet_score(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Predict each car's breakdown with a saved classifier."""
    return fleet_classifier.score_cars(_load_cars(spark, options), options.model, run)


def signs_train(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Train the hand-sign network, stopping early on validation accuracy or AUC."""
    if options.archives:
        pictures = ingest_images(
            read_folder(spark, options.archives), run / "delivered"
        )
    elif options.csv:
        pictures = files.read_sign_csv(spark, dict(zip(SOURCE_SETS, options.csv)))
    else:
        pictures = read_table(spark, options.tables, "sign_images")
    settings = (
        sign_classifier.AUC_MONITOR_SETTINGS
        if options.stop_on == "auc"
        else sign_classifier.ACCURACY_MONITOR_SETTINGS
    )
    epochs = sign_classifier.train_sign_network(
        pictures, run, _apply_overrides(settings, options), options.test
    )
    return epochs.orderBy("epoch")


def signs_all(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Load zipped hand-sign deliveries, train on them, and classify their test pictures."""
    archives = (
        read_folder(spark, options.archives)
        if options.archives
        else read_sign_archives(spark, options.tables)
    )
    return sign_classifier.run_all_stages(
        archives,
        run,
        _apply_overrides(sign_classifier.ACCURACY_MONITOR_SETTINGS, options),
    )


def digits_load(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Load a folder of IDX picture and label files into a table of digits."""
    return generator.load_idx_folder(options.idx, run).groupBy("source_set").count()


def digits_train(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Train the digit generator against its discriminator."""
    if options.idx:
        digits = generator.load_idx_folder(options.idx, run / "loaded")
    else:
        digits = read_table(spark, options.tables, "digit_images")
    settings = _apply_overrides(generator.GAN_TRAINING, options)
    return generator.train_digit_generator(
        digits, run, settings, options.width, options.samples_every
    )


def xray_metadata(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Load X-ray metadata CSV files into a typed table, finding each column by its heading."""
    return xray_dataset.load_metadata(options.csv, run)


def xray_unpack(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Unpack the downloaded picture archives into a store, and label the pictures from the metadata."""
    archives, metadata_csv, *lists = options.download
    manifest = unpack_download(
        archives,
        metadata_csv,
        files.read_key_lists(spark, dict(zip(LIST_NAMES, lists))),
        run,
    )
    return manifest.groupBy("list_name", "target").count()


def xray_prepare(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Build the labelled X-ray tables, split them, and measure class weight and pixel statistics."""
    inputs = _load_xray_inputs(spark, options)
    xray_dataset.build_dataset(inputs, run)
    train_val = xray_dataset.read_prepared(run, "train_val")
    return xray_dataset.set_up_training(
        train_val, inputs.images(), run, size=options.size
    )


def xray_train(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Train an X-ray head on the frozen backbone, or fine-tune the backbone with it."""
    settings = _apply_overrides(
        training.FINE_TUNING if options.fine_tune else training.HEAD_TRAINING, options
    )
    if options.prepared:
        store, prepared_csv = options.prepared
        train_val = xray_dataset.read_prepared_csv(spark, prepared_csv)
        images = read_stored_images(spark, store)
    else:
        inputs = _load_xray_inputs(spark, options)
        train_val = inputs.train_val()
        images = inputs.images()
    if options.sample:
        train_val = run.write(
            "sample",
            random_sample(
                train_val, "image_index", options.sample, settings.seed, "target"
            ),
        )
        images = join_labels(images, train_val.select("image_index"))
    train = training.fine_tune if options.fine_tune else training.train_head
    if options.transformer:
        weights = spark.read.schema(SCHEMAS["backbone_weights"]).parquet(
            options.transformer
        )
        return train(
            train_val, images, XrayModel.transformer_from_table(weights), run, settings
        )
    return train(train_val, images, _load_xray_model(spark, options), run, settings)


def xray_predict(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Score every picture in a folder and write the results as CSV."""
    store = (
        read_folder(spark, options.pictures)
        if options.pictures
        else read_table(spark, options.tables, "xray_files")
    )
    scoring.write_predictions(
        store,
        _load_xray_model(spark, options),
        run,
        "" if options.pictures else SCORING_FOLDER,
    )
    run.table("examples").read().orderBy("outcome", "place").show(truncate=False)
    return run.table("summary").read()


def xray_inspect(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Decode and score every file below a folder, with its size and mean level or the reason why it fails."""
    found = read_folder(spark, options.pictures).select("file_path", "file_bytes")
    return scoring.write_inspection(found, _load_xray_model(spark, options), run)


def xray_all(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Build the X-ray tables, train, and score with the best model; a restart skips finished stages."""
    settings = _apply_overrides(training.HEAD_TRAINING, options)
    return training.run_all_stages(
        _load_xray_inputs(spark, options),
        _load_xray_model(spark, options),
        run,
        settings,
    )


def metrics_load(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Gather the metric CSV files of many runs into one typed table."""
    table = load_metric_files(
        files.read_metric_files(spark, options.files), f"{run.path}/metric_log"
    )
    return table.all_rows().groupBy("status").count()


def stream(spark: SparkSession, options: Options, run: RunFolder) -> DataFrame:
    """Keep a table current from the Parquet files that arrive in an inbox, or build it from a stored table."""
    if options.backfill:
        arriving = replay_table(
            spark,
            options.backfill,
            STREAM_INPUTS[options.name],
            staging=f"{run.path}/replay",
        )
    else:
        arriving = read_parquet_stream(
            spark,
            options.inbox,
            STREAM_INPUTS[options.name],
            options.files_per_delivery,
        )
    jobs = {
        "epoch-metrics": outputs.track_epoch_metrics,
        "hourly-scoring": outputs.track_hourly_scoring,
        "latest-readings": tracker.track_latest_readings,
        "series-overview": tracker.track_series,
        "early-stops": tracker.track_early_stops,
        "xray-labels": lambda rows, out: xray.track_labels(
            rows, read_training_images(spark, _get_tables_path(options)), out
        ),
        "xray-scores": lambda rows, out: xray.score_image_stream(
            rows, _load_xray_model(spark, options), out
        ),
    }
    table = jobs[options.name](arriving, run.path)
    if options.follow:
        table.start().awaitTermination()
    return table.catch_up()


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, each with its sources and options."""
    parser = argparse.ArgumentParser("fitmill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="report every epoch and boosting round"
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(
        job: Callable, *option_sets: Callable, **sources: dict
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job)
        own.add_argument("--out", required=True, help="the output folder")
        one_source = own.add_mutually_exclusive_group(required=True)
        for name, details in sources.items():
            one_source.add_argument(f"--{name}", **details)
        for add_options in option_sets:
            add_options(own)
        return own

    tables = {"help": "a folder of input tables"}
    fleet_csv = {"help": "fleet CSV files"}
    beside_pictures = ("METADATA_CSV", "TRAIN_VAL_LIST", "TEST_LIST")
    xray_sources = {
        "tables": tables,
        "files": {"nargs": 4, "metavar": ("STORE", *beside_pictures)},
        "unpacked": {"help": "the output folder of xray-unpack"},
    }

    command(fleet_load, folder={"help": "the delivered files"})
    fleet = command(fleet_train, _schema_option, tables=tables, csv=fleet_csv)
    fleet.add_argument("--rounds", type=int, help="the most trees to add")
    fleet.add_argument("--bins", type=int)
    fleet.add_argument("--min-leaf-rows", type=int)
    fleet.add_argument(
        "--random-strength",
        type=float,
        help="the deviation of the noise on split scores",
    )
    fleet.add_argument(
        "--regularised",
        action="store_true",
        help="large leaves, noisy scores and fewer columns",
    )
    score = command(fleet_score, _schema_option, tables=tables, csv=fleet_csv)
    score.add_argument("--model", required=True, help="a saved classifier")

    sign_csv = {"nargs": 2, "metavar": ("TRAIN", "TEST")}
    archives = {"help": "a folder of zipped CSV files"}
    signs = command(
        signs_train, _training_options, tables=tables, csv=sign_csv, archives=archives
    )
    signs.add_argument("--stop-on", choices=["accuracy", "auc"], default="accuracy")
    signs.add_argument(
        "--test", action="store_true", help="classify the test set with the best model"
    )
    command(signs_all, _training_options, tables=tables, archives=archives)

    idx = {"help": "a folder of IDX files, gzipped or plain"}
    command(digits_load, idx=idx)
    digits = command(digits_train, _training_options, tables=tables, idx=idx)
    digits.add_argument(
        "--width",
        type=int,
        default=generator.WIDTH,
        help="channels of the first convolution",
    )
    digits.add_argument(
        "--samples-every",
        type=int,
        default=1,
        help="epochs between two sets of samples",
    )

    command(xray_metadata, csv={"help": "a metadata file, or a folder of them"})
    command(
        xray_unpack, download={"nargs": 4, "metavar": ("ARCHIVES", *beside_pictures)}
    )
    command(xray_prepare, **xray_sources).add_argument("--size", type=int, default=224)
    prepared = {"nargs": 2, "metavar": ("STORE", "TRAIN_VAL_CSV")}
    train = command(
        xray_train, _training_options, _model_options, **xray_sources, prepared=prepared
    )
    train.add_argument(
        "--transformer",
        help="start from the vision transformer in this Parquet table of tensors",
    )
    train.add_argument(
        "--fine-tune", action="store_true", help="let the backbone learn too"
    )
    train.add_argument(
        "--sample", type=int, help="train on a stratified sample of this many images"
    )
    command(
        xray_predict,
        _model_options,
        tables=tables,
        pictures={"help": "a folder of pictures"},
    )
    command(
        xray_inspect, _model_options, pictures={"help": "a folder of files"}
    ).set_defaults(tables=None)
    command(xray_all, _training_options, _model_options, **xray_sources)

    command(metrics_load, files={"help": "a pattern like 'logs/version_*/metrics.csv'"})
    inbox = {"help": "the folder in which deliveries arrive"}
    backfill = {"help": "a folder of tables to replay"}
    live = command(stream, _model_options, inbox=inbox, backfill=backfill)
    live.add_argument("name", choices=STREAM_INPUTS)
    live.add_argument("--tables", **tables)
    live.add_argument("--files-per-delivery", type=int)
    live.add_argument(
        "--follow",
        action="store_true",
        help="keep running instead of stopping once caught up",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name, in the active Spark session or a new one."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fitmill").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    spark = SparkSession.getActiveSession() or build_session(options.master)
    options.job(spark, options, RunFolder(spark, options.out)).show(50, truncate=40)


def _training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--epochs", type=int, dest="max_epochs", help="the most epochs to run"
    )
    parser.add_argument("--batch-size", type=int)
    parser.add_argument("--shards", type=int, help="tasks that train side by side")
    parser.add_argument(
        "--local-steps",
        type=int,
        help="batches that a shard learns between two averagings",
    )
    parser.add_argument("--learning-rate", type=float)
    parser.add_argument("--valid-share", type=float)
    parser.add_argument("--seed", type=int)
    parser.add_argument(
        "--trial-run",
        action="store_true",
        help="try one batch first, and stop if that fails",
    )


def _schema_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--schema",
        default=FLEET_FIELDS,
        help="the columns of --csv, like 'car_id string, ...'",
    )


def _model_options(parser: argparse.ArgumentParser) -> None:
    model = parser.add_mutually_exclusive_group()
    model.add_argument(
        "--model",
        help="a model that training saved; by default the network in --tables",
    )
    model.add_argument("--weights", help="a Parquet table of tensors")


def _apply_overrides[Settings](settings: Settings, options: Options) -> Settings:
    given = {
        field.name: getattr(options, field.name, None) for field in fields(settings)
    }
    return replace(
        settings, **{name: value for name, value in given.items() if value is not None}
    )


def _get_tables_path(options: Options) -> str:
    if not options.tables:
        raise SystemExit(
            "this job needs --tables, or a network from --model or --weights"
        )
    return options.tables


def _load_cars(spark: SparkSession, options: Options) -> DataFrame:
    return (
        files.read_fleet_csv(spark, options.csv, options.schema)
        if options.csv
        else read_cars(spark, options.tables)
    )


def _load_xray_inputs(spark: SparkSession, options: Options) -> XrayInputs:
    if options.unpacked:
        return XrayInputs.from_unpacked(RunFolder(spark, options.unpacked))
    if options.files:
        return XrayInputs.from_files(spark, *options.files)
    return XrayInputs.from_tables(spark, options.tables)


def _load_xray_model(spark: SparkSession, options: Options) -> XrayModel:
    if options.model:
        return XrayModel.load(spark, options.model)
    if options.weights:
        return XrayModel.from_table(
            spark.read.schema(SCHEMAS["model_weights"]).parquet(options.weights)
        )
    return scoring.read_stored_model(spark, _get_tables_path(options))
