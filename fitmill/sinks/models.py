"""Model persistence: named arrays plus metadata, stored as one ``.npz`` file per version."""

import io
import json
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from fitmill.arrays import Tensors
from fitmill.storage import Location

_DESCRIPTION_KEY = "description"


class SavedModel(NamedTuple):
    """Model tensors and the metadata (``description``) needed for scoring, such as class names and input scaling."""

    tensors: Tensors
    description: dict


def save_model(
    spark: SparkSession, path: str, tensors: Tensors, metadata: dict
) -> None:
    """Save a new model version under ``path``, superseding earlier versions."""
    model_dir = Location(spark, path)
    buffer = io.BytesIO()
    np.savez(buffer, **tensors, **{_DESCRIPTION_KEY: json.dumps(metadata)})
    (model_dir / f"{_get_latest_version(model_dir) + 1:06d}.npz").write_bytes(
        buffer.getvalue()
    )


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a saved model exists under ``path``."""
    return _get_latest_version(Location(spark, path)) > 0


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load the latest model version under ``path``."""
    model_dir = Location(spark, path)
    version = _get_latest_version(model_dir)
    if not version:
        raise FileNotFoundError(f"no saved model in {path}")
    tensors = dict(
        np.load(
            io.BytesIO((model_dir / f"{version:06d}.npz").read_bytes()),
            allow_pickle=False,
        )
    )
    metadata = json.loads(str(tensors.pop(_DESCRIPTION_KEY)))
    return SavedModel(tensors, metadata)


def _get_latest_version(model_dir: Location) -> int:
    model_files = [
        name for name in model_dir.children() if re.fullmatch(r"[0-9]+\.npz", name)
    ]
    return max((int(name.removesuffix(".npz")) for name in model_files), default=0)
