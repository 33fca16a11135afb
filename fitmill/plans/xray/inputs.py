"""Readers for the X-ray job inputs (images, metadata and split lists), from tables or plain files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions import paths
from fitmill.operators import labels
from fitmill.sinks.picture_store import ImageStore
from fitmill.sinks.run_folder import RunFolder
from fitmill.sources.files import read_key_lists
from fitmill.sources.folders import read_folder
from fitmill.sources.tables import read_table
from fitmill.sources.xray_metadata import read_xray_entries_csv
from fitmill.storage import Location

# The two folders of the image store.
TRAINING_FOLDER = "images"
SCORING_FOLDER = "test_png"
DATASET_COLUMNS = ("image_index", "finding_label", "target")


def select_images_in_folder(files: DataFrame, folder: str) -> DataFrame:
    """Select the files directly under ``folder`` that have an image extension."""
    return files.where(
        paths.is_direct_child("file_path", folder)
        & paths.has_image_extension("file_path")
    )


def read_training_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training images from the ``xray_files`` table in ``folder``."""
    return labels.select_training_images(
        read_table(spark, folder, "xray_files"), TRAINING_FOLDER
    )


def read_stored_images(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the training images from a filesystem folder that contains ``images/``."""
    images = labels.select_training_images(
        read_folder(spark, store_path), TRAINING_FOLDER
    )
    return images.select("image_index", "file_path", "file_bytes")


@dataclass(frozen=True)
class XrayInputs:
    """The image store, the metadata entries and the two split lists. Loading fails fast if any is missing."""

    files: DataFrame
    entries: DataFrame
    lists: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "XrayInputs":
        """Read the inputs from the three X-ray tables in ``folder``."""
        return cls(
            *(
                read_table(spark, folder, name)
                for name in ("xray_files", "xray_entries", "xray_lists")
            )
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        store_path: str,
        metadata_csv: str,
        train_val_list: str,
        test_list: str,
    ) -> "XrayInputs":
        """Read the inputs from plain files. ``store_path`` contains ``images/`` and, for scoring, ``test_png/``."""
        if not Location(spark, f"{store_path}/{TRAINING_FOLDER}").exists():
            raise FileNotFoundError(f"{store_path} has no folder {TRAINING_FOLDER}")
        return cls(
            read_folder(spark, store_path),
            read_xray_entries_csv(spark, metadata_csv),
            read_key_lists(spark, {"train_val": train_val_list, "test": test_list}),
        )

    @classmethod
    def from_unpacked(cls, run: RunFolder) -> "XrayInputs":
        """Read the inputs that ``unpack_download`` wrote to a run folder."""
        stored_files = ImageStore(run.spark, f"{run.path}/store").read()
        return cls(stored_files, run.table("entries").read(), run.table("lists").read())

    def images(self) -> DataFrame:
        """Return ``image_index``, ``file_path`` and ``file_bytes`` for the training images."""
        return labels.select_training_images(self.files, TRAINING_FOLDER).select(
            "image_index", "file_path", "file_bytes"
        )

    def labelled(self) -> DataFrame:
        """Return every training image with its finding and target, whether or not it is in a split list."""
        return labels.label_images(self.images(), self.entries)

    def dataset(self) -> DataFrame:
        """Return one labelled row per image and split list (``list_name``) that contains it."""
        return labels.split_by_lists(
            self.labelled().select(*DATASET_COLUMNS), self.lists
        )

    def train_val(self) -> DataFrame:
        """Return the labelled images in the train/validation list."""
        return self.dataset().where(F.col("list_name") == "train_val").drop("list_name")
