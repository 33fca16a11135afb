"""Build a labelled table from a file listing, metadata entries and split lists.

Entries and split lists are deduplicated by image name before any join, so heavily repeated
join keys do not cause skew. File contents are never read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions import paths
from fitmill.functions.text import strip, text_or_default

# The label for a healthy image; any other value is the positive class.
NO_FINDING = "No Finding"
LIST_NAMES = ("train_val", "test")


def select_training_images(files: DataFrame, folder: str = "images") -> DataFrame:
    """Select the ``.png`` files directly in ``folder`` and add the file name as ``image_index``."""
    png_files = files.where(
        paths.is_direct_child("file_path", folder) & F.col("file_path").endswith(".png")
    )
    return png_files.withColumn("image_index", paths.file_name("file_path"))


def parse_split_lists(
    split_lists: DataFrame, list_names: Sequence[str] | None = LIST_NAMES
) -> DataFrame:
    """Return ``list_name`` and ``image_index`` for each trimmed, non-empty line of the named lists (all if None)."""
    lines = (
        split_lists
        if list_names is None
        else split_lists.where(F.col("list_name").isin(*list_names))
    )
    return lines.select("list_name", strip("line_text").alias("image_index")).where(
        F.col("image_index") != ""
    )


def count_split_keys(split_lists: DataFrame) -> DataFrame:
    """Return one row per ``image_index`` with its number of occurrences in each split list."""
    counts = [
        F.count_if(F.col("list_name") == name).alias(f"{name}_lines")
        for name in LIST_NAMES
    ]
    return parse_split_lists(split_lists).groupBy("image_index").agg(*counts)


def get_first_findings(entries: DataFrame) -> DataFrame:
    """Return ``line_no`` and ``finding_labels`` from the first entry for each image."""
    return entries.groupBy("image_index").agg(
        F.min("line_no").alias("line_no"),
        F.min_by("finding_labels", "line_no").alias("finding_labels"),
    )


def count_entry_conflicts(entries: DataFrame) -> DataFrame:
    """Return each image's first entry, its entry count and the number of entries with conflicting findings."""
    per_finding = entries.groupBy("image_index", "finding_labels").agg(
        F.min("line_no").alias("line_no"),
        F.min_by("patient_id", "line_no").alias("patient_id"),
        F.count("*").alias("agreeing"),
    )
    first_entry = F.min_by(
        F.struct("line_no", "finding_labels", "patient_id", "agreeing"), "line_no"
    )
    per_image = per_finding.groupBy("image_index").agg(
        first_entry.alias("first"), F.sum("agreeing").alias("entries")
    )
    flattened = per_image.select("image_index", "first.*", "entries")
    return flattened.withColumn(
        "disagreeing", F.col("entries") - F.col("agreeing")
    ).drop("agreeing")


def with_target(findings: DataFrame) -> DataFrame:
    """Replace ``finding_labels`` with ``finding_label`` (``NO_FINDING`` if missing) and a binary ``target``."""
    finding = text_or_default("finding_labels", NO_FINDING)
    labelled = findings.withColumns(
        {"finding_label": finding, "target": (finding != NO_FINDING).cast("int")}
    )
    return labelled.drop("finding_labels")


def label_images(images: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per image with ``line_no``, ``finding_label`` and ``target`` from its first entry, if any."""
    return with_target(
        images.select("image_index").join(
            get_first_findings(entries), "image_index", "left"
        )
    )


def split_by_lists(
    labelled: DataFrame,
    split_lists: DataFrame,
    list_names: Sequence[str] | None = LIST_NAMES,
) -> DataFrame:
    """Assign images to splits, returning one row per image and ``list_name``. Unlisted images are dropped."""
    return labelled.join(
        parse_split_lists(split_lists, list_names).distinct(), "image_index"
    ).select("list_name", *labelled.columns)


def class_counts(condition: Column | None = None) -> list[Column]:
    """Build ``negatives`` and ``positives`` count aggregates over ``target``, optionally filtered by ``condition``."""
    target = (
        F.col("target") if condition is None else F.when(condition, F.col("target"))
    )
    return [
        F.count_if(target == 0).alias("negatives"),
        F.count_if(target == 1).alias("positives"),
    ]


def positive_weight() -> Column:
    """Return the positive-class loss weight that balances the two classes; null if there are no positives."""
    return F.try_divide("negatives", "positives")


def compute_class_balance(labelled: DataFrame, split_lists: DataFrame) -> DataFrame:
    """Compute the class balance for each split list and for 'all' images. Always returns three rows."""
    filters = {name: F.col(f"{name}_lines") > 0 for name in LIST_NAMES} | {"all": None}
    balances = [
        F.struct(F.lit(name).alias("list_name"), *class_counts(condition))
        for name, condition in filters.items()
    ]
    counts = labelled.join(count_split_keys(split_lists), "image_index", "left").agg(
        F.array(balances).alias("balances")
    )
    pos_share = F.try_divide("positives", F.col("positives") + F.col("negatives"))
    return counts.select(F.inline("balances")).withColumns(
        {"pos_share": pos_share, "pos_weight": positive_weight()}
    )


def reconcile_sources(
    images: DataFrame, entries: DataFrame, split_lists: DataFrame
) -> DataFrame:
    """Count image names by which of the four sources contain them, with the smallest name as an example."""
    flags = {"has_file": "file", "has_entry": "entry"} | {
        f"in_{name}": name for name in LIST_NAMES
    }
    occurrences = (
        images.select("image_index", F.lit("file").alias("source"))
        .union(entries.select("image_index", F.lit("entry")))
        .union(parse_split_lists(split_lists).select("image_index", "list_name"))
    )
    per_image = (
        occurrences.where(F.col("image_index") != "")
        .groupBy("image_index")
        .agg(
            *(
                F.bool_or(F.col("source") == source).alias(flag)
                for flag, source in flags.items()
            )
        )
    )
    return per_image.groupBy(*flags).agg(
        F.count("*").alias("name_count"), F.min("image_index").alias("first_name")
    )
