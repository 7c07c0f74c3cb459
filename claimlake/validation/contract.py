"""Data contracts: the schema and constraints that a table must satisfy."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True, eq=False)
class RowRule:
    """A row-level validation rule, with the value to report when it is violated."""

    column: str
    name: str
    broken: Column
    value: Column


@dataclass(frozen=True)
class Field:
    """The type and constraints of one contract column. Null and NaN values can only violate ``not_null``.

    With ``coerce``, a column of another type is accepted if all of its values can be cast.
    """

    name: str
    type: str = "string"
    nullable: bool = False
    unique: bool = False
    minimum: float | None = None
    maximum: float | None = None
    allowed: tuple[str, ...] | None = None
    pattern: str | None = None
    coerce: bool = False

    def row_rules(self, actual_type: str | None) -> Iterator[RowRule]:
        """Yield the field's rules, excluding uniqueness. A missing column or type mismatch fails every row."""
        if actual_type is None:
            yield RowRule(self.name, "present", F.lit(True), F.lit(None))
            return
        value = raw_value = F.col(self.name)
        if actual_type != self.type:
            if not self.coerce:
                yield RowRule(self.name, "type", F.lit(True), F.lit(actual_type))
                return
            value = raw_value.try_cast(self.type)
            yield RowRule(
                self.name, "type", raw_value.isNotNull() & value.isNull(), raw_value
            )
        if self.type == "double":
            value = F.nanvl(value, F.lit(None))

        if not self.nullable:
            yield RowRule(self.name, "not_null", value.isNull(), value)
        if self.minimum is not None or self.maximum is not None:
            yield RowRule(
                self.name,
                "range",
                (value < F.lit(self.minimum)) | (value > F.lit(self.maximum)),
                value,
            )
        if self.allowed is not None:
            yield RowRule(self.name, "allowed", ~value.isin(*self.allowed), value)
        if self.pattern is not None:
            yield RowRule(
                self.name, "pattern", ~value.rlike(rf"\A(?:{self.pattern})\z"), value
            )


@dataclass(frozen=True)
class Contract:
    """A table's required columns; extra columns are allowed. The first field is the row key in reports."""

    table: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(f"{field.name} {field.type}" for field in self.fields)
        )

    def row_key(self, df: DataFrame) -> Column:
        """Return the column that identifies a row in reports, or a null literal if it is missing."""
        return F.col(self.columns[0]) if self.columns[0] in df.columns else F.lit(None)

    def row_rules(self, df: DataFrame) -> list[RowRule]:
        """Return all rules for ``df``, excluding uniqueness."""
        dtypes = dict(df.dtypes)
        return [
            rule
            for field in self.fields
            for rule in field.row_rules(dtypes.get(field.name))
        ]

    def unique_columns(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` that have a uniqueness constraint."""
        return [
            field.name
            for field in self.fields
            if field.unique and field.name in df.columns
        ]

    def coercions(self, df: DataFrame) -> dict[str, Column]:
        """Return a cast for each coercible column that does not already have its declared type."""
        dtypes = dict(df.dtypes)
        mistyped = [
            field
            for field in self.fields
            if field.coerce and dtypes.get(field.name, field.type) != field.type
        ]
        return {
            field.name: F.col(field.name).try_cast(field.type) for field in mistyped
        }
