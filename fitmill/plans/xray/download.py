"""Ingestion of the raw download (image archives and one metadata CSV) into an image store and labelled tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.paths import extension
from fitmill.plans.xray.dataset import build_dataset
from fitmill.plans.xray.inputs import XrayInputs
from fitmill.sinks.picture_store import ImageStore
from fitmill.sinks.run_folder import RunFolder
from fitmill.sources.folders import read_files
from fitmill.sources.xray_metadata import read_xray_entries_csv
from fitmill.sources.zip_members import read_members


def unpack_download(
    archive_dir: str, metadata_csv: str, split_lists: DataFrame, run: RunFolder
) -> DataFrame:
    """Extract the zip files in ``archive_dir`` into ``store`` and build the labelled tables from it.

    Returns each labelled image with its extracted file's size and SHA-256, for verification against the publisher's.
    Archives and metadata may be of any size. An error in either fails the job before any label is written.
    Use ``XrayInputs.from_unpacked`` to read the output for training.
    """
    archives = read_files(run.spark, archive_dir).where(extension("file_path") == "zip")
    if archives.isEmpty():
        raise FileNotFoundError(f"there is no zip file in {archive_dir}")
    entries = read_xray_entries_csv(run.spark, metadata_csv)
    stored_files = ImageStore(run.spark, f"{run.path}/store").replace(
        read_members(archives)
    )
    inputs = XrayInputs(
        stored_files, run.write("entries", entries), run.write("lists", split_lists)
    )

    dataset = build_dataset(inputs, run)
    size = F.length("file_bytes").cast("long").alias("size_bytes")
    checksum = F.sha2("file_bytes", 256).alias("sha256")
    manifest = (
        inputs.images()
        .select("image_index", size, checksum)
        .join(dataset, "image_index")
    )
    return run.write(
        "manifest", manifest.select(*dataset.columns, "size_bytes", "sha256")
    )
