"""Parse a record's string cells into typed columns, with a rejection reason if parsing fails."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from fitmill.functions.numbers import parse_number


def with_typed_cells(
    records: DataFrame,
    schema: StructType,
    cells: Sequence[Column],
    record_error: Column,
    parse: Callable[[Column, DataType], Column] = parse_number,
) -> DataFrame:
    """Parse ``cells`` into the fields of ``schema`` and add a rejection ``reason``. Empty cells become null.

    The reason is ``record_error`` if non-null, and otherwise names the first cell that fails to parse.
    Rejected records have null in all schema fields; only they keep their original text in ``raw``.
    """
    values, type_errors = {}, []
    for field, cell in zip(schema, cells, strict=True):
        if isinstance(field.dataType, StringType):
            values[field.name] = F.when(cell != "", cell)
        else:
            values[field.name] = parse(cell, field.dataType)
            parse_failed = (cell != "") & F.col(field.name).isNull()
            type_errors.append(
                F.when(
                    parse_failed, f"{field.name} is no {field.dataType.simpleString()}"
                )
            )
    parsed = records.withColumns(values).withColumn(
        "reason", F.coalesce(record_error, *type_errors)
    )
    ok = F.col("reason").isNull()
    return parsed.withColumns(
        {name: F.when(ok, F.col(name)) for name in values}
        | {"raw": F.when(~ok, F.col("raw"))}
    )
