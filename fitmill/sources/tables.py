"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The metric columns of the wide epoch log, in file order.
METRIC_COLUMNS = tuple(
    f"{phase}_{metric}"
    for phase in ("train", "valid")
    for metric in ("acc", "auc", "f1", "loss", "recall", "spec")
)
METRIC_FIELDS = ", ".join(f"{name} double" for name in METRIC_COLUMNS)

FLEET_FIELDS = (
    "car_id string, model string, car_type string, fuel_type string, car_rating double, year_to_work int, "
    "riders bigint, distance_km double, speed_max double, hard_brakes int, idle_share double, service_visits int, "
    "driver_count int, depot_no int, target_reg double, target_class string"
)
XRAY_ENTRY_FIELDS = (
    "image_index string, finding_labels string, patient_id bigint, follow_up int, patient_age int, "
    "view_position string, entered_at timestamp"
)

SCHEMAS = {
    "fleet_cars": f"row_no bigint, {FLEET_FIELDS}",
    "delivered_files": "file_path string, received_at timestamp, file_bytes binary",
    "sign_images": "image_id bigint, source_set string, label int, pixels array<smallint>",
    "digit_images": "image_id bigint, source_set string, label int, pixel_bytes binary",
    "xray_files": "file_path string, modified_at timestamp, file_bytes binary",
    "xray_entries": f"line_no bigint, {XRAY_ENTRY_FIELDS}",
    "xray_lists": "list_name string, line_text string",
    "model_weights": "tensor_name string, shape array<int>, weights array<float>",
    "backbone_weights": "tensor_name string, shape array<int>, weights array<float>",
    "training_runs": (
        "run_id bigint, experiment string, started_at timestamp, elapsed string, monitor string, "
        "monitor_mode string, patience int, pos_weight double, params array<struct<param: string, setting: string>>, "
        "eval_curves array<struct<metric: string, points: array<double>>>, metrics_csv string"
    ),
    "metric_log": f"run_id bigint, line_no bigint, epoch int, step bigint, {METRIC_FIELDS}, logged_at timestamp",
    "scalar_reports": (
        "report_id bigint, run_id bigint, title string, series string, iteration bigint, reading double, "
        "reported_at timestamp, received_at timestamp"
    ),
    "step_outputs": (
        "output_id bigint, run_id bigint, task string, epoch int, phase string, batch_idx int, sample_id bigint, "
        "label int, score float, logits array<float>, logged_at timestamp"
    ),
}


def read_table(
    spark: SparkSession, folder: str, name: str, keep_extra: bool = False
) -> DataFrame:
    """Read the file or directory ``<folder>/<name>.parquet``, raising immediately if it is missing.

    With ``keep_extra``, also read columns that are not in the declared schema, preserving the stored column order.
    """
    path = f"{folder}/{name}.parquet"
    schema = SCHEMAS[name]
    if keep_extra:
        fields = [*spark.read.parquet(path).schema, *StructType.fromDDL(schema)]
        schema = StructType(list({field.name: field for field in fields}.values()))
    return spark.read.schema(schema).parquet(path)
