"""Table storage interfaces used by the layer jobs, backed by a file system or a database."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class TableNotFoundError(LookupError):
    """Raised when reading or modifying a table that has never been published."""


@dataclass(frozen=True)
class Draft:
    """Staged data that is fully written and can be validated, but is not yet visible to the table's readers."""

    schema: StructType
    read: Callable[[], DataFrame]
    parts: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def rows(self) -> DataFrame:
        return self.read()

    def named(self, partition: str) -> "Draft":
        """Return a copy of this single-partition draft with its partition renamed."""
        (folder,) = self.parts.values()
        return Draft(self.schema, self.read, {partition: folder})


class Table(Protocol):
    """A table that is replaced in two steps: stage a draft, then publish it."""

    name: str

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def draft(self, df: DataFrame) -> Draft: ...

    def publish(
        self, draft: Draft, built_from: Mapping[str, str] | None = None
    ) -> None:
        """Replace the table's contents with a draft and record its lineage."""

    def built_from(self) -> Mapping[str, str]:
        """Return the lineage recorded for the current version, or an empty mapping if unknown."""

    def revision(self) -> str:
        """Return an identifier that changes whenever the contents may have changed."""


class Warehouse(Protocol):
    """Provides tables by layer and name. A layer is created implicitly with its first table."""

    spark: SparkSession

    def table(self, layer: str, name: str) -> Table: ...
