"""Conform DataFrames to a target schema by column name."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


@dataclass(frozen=True)
class SchemaChange:
    """The names of the columns that differ between two schemas. Falsy if there are none."""

    added: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()
    retyped: tuple[str, ...] = ()

    @classmethod
    def between(cls, old: StructType, new: StructType) -> "SchemaChange":
        """Compare two schemas by column name, ignoring case, column order and nullability."""
        old_fields = _fields_by_name(old.toNullable())
        new_fields = _fields_by_name(new.toNullable())
        return cls(
            added=tuple(
                field.name for key, field in new_fields.items() if key not in old_fields
            ),
            removed=tuple(
                field.name for key, field in old_fields.items() if key not in new_fields
            ),
            retyped=tuple(
                field.name
                for key, field in new_fields.items()
                if key in old_fields and old_fields[key].dataType != field.dataType
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def conform(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Conform ``df`` to ``target_schema`` and add a ``converts`` flag.

    Columns match by case-insensitive name. Extra columns are dropped and missing ones are null.
    A value that cannot be cast becomes null and sets ``converts`` to false for its row.
    """
    source_fields = _fields_by_name(df.schema)
    columns, is_convertible = [], F.lit(True)
    for field in target_schema:
        source_field = source_fields.get(field.name.lower())
        if source_field is None:
            value = F.lit(None).cast(field.dataType)
        elif source_field.dataType == field.dataType:
            value = F.col(source_field.name)
        else:
            value = _cast_column(source_field, field.dataType)
            is_convertible &= F.isnull(source_field.name) | value.isNotNull()
        columns.append(value.alias(field.name))
    return df.select(*columns, is_convertible.alias("converts"))


def conform_strictly(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Apply :func:`conform`, but fail the job if any value cannot be cast."""
    assertion = F.assert_true(
        "converts", F.lit("A stored value does not fit its column's new type")
    )
    return conform(df, target_schema).filter(assertion.isNull()).drop("converts")


def find_conversion_failures(
    df: DataFrame, target_schema: StructType, *context_columns: str
) -> DataFrame:
    """Return one row per value that :func:`conform` cannot cast, to explain rows a load skips.

    The output has ``column_name``, ``bad_value`` and the unmodified ``context_columns``.
    """
    source_fields = _fields_by_name(df.schema)
    failures = [F.lit(None).cast("struct<column_name: string, bad_value: string>")]
    for name in SchemaChange.between(df.schema, target_schema).retyped:
        source_field = source_fields[name.lower()]
        cast_failed = (
            F.isnotnull(source_field.name)
            & _cast_column(source_field, target_schema[name].dataType).isNull()
        )
        bad_value = F.col(source_field.name).cast("string").alias("bad_value")
        failures.append(
            F.when(cast_failed, F.struct(F.lit(name).alias("column_name"), bad_value))
        )
    return df.select(F.inline(F.array(*failures)), *context_columns).filter(
        F.isnotnull("column_name")
    )


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    name_counts = Counter(name.lower() for name in schema.names)
    if ambiguous := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"Columns differ only in case: {', '.join(ambiguous)}")
    return {field.name.lower(): field for field in schema}


def _cast_column(source_field: StructField, target_type: DataType) -> Column:
    value = F.col(source_field.name)
    if isinstance(source_field.dataType, StringType) and isinstance(
        target_type, IntegralType
    ):
        # A cast alone would also strip tabs, line breaks and other control characters.
        value = F.when(value.rlike(_INTEGER_PATTERN), value)
    return value.try_cast(target_type)
