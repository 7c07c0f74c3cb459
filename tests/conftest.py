from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from claimlake.runtime.session import temporary_settings
from claimlake.sources.parquet import ParquetWarehouse
from tests.messy_extracts import make_messy_extracts
from tests.support import (
    LARGE_SCALE_SETTINGS,
    local_session,
    sample_folder,
    write_extracts,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("messy"), make_messy_extracts())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=[{}, LARGE_SCALE_SETTINGS], ids=["small", "as_if_large"])
def any_size(spark, request) -> Iterator[None]:
    with temporary_settings(spark, request.param):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))
