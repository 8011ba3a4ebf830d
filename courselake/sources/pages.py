"""A streaming source of page numbers whose checkpointed offset is the next page to fetch.

Endpoints do not report a page count, so pages are emitted in exponentially growing batches. Each
batch is as large as all previous ones combined, clamped to a minimum and maximum size. This keeps
the number of batches low while limiting requests past the last page.
"""

from __future__ import annotations

import sys
import threading
from collections.abc import Callable, Iterator, Mapping

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType


class PageSource(DataSource):
    """A source with one row per page range. The options are ``next_page``, ``first_wave`` and ``largest_wave``."""

    @classmethod
    def name(cls) -> str:
        return "page_waves"

    def schema(self) -> str:
        return "first_page long, end_page long"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return PageReader(self.options)


class PageReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        self._page = int(options["next_page"])
        self._first_wave = int(options["first_wave"])
        self._largest_wave = int(options["largest_wave"])
        self._initial_page = self._page

    def initialOffset(self) -> dict:
        return {"page": self._initial_page}

    def latestOffset(self) -> dict:
        self._page += min(max(self._page, self._first_wave), self._largest_wave)
        return {"page": self._page}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # After a restart, Spark first replays the micro-batch that was planned but not committed.
        self._page = max(self._page, end["page"])
        return [InputPartition((start["page"], end["page"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield partition.value


def run_pagination_stream(
    spark: SparkSession,
    checkpoint_dir: str,
    fetch: Callable[[range], bool],
    **options: int,
) -> None:
    """Call ``fetch`` with successive page ranges until it returns False (no more pages) or raises."""
    # Spark runs data sources in separate Python processes, where this library may not be installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PageSource)
    finished, errors = threading.Event(), []

    def process_batch(batch_df: DataFrame, _: int) -> None:
        try:
            if not finished.is_set() and not fetch(range(*batch_df.first())):
                finished.set()
        except Exception as error:
            errors.append(error)
            raise

    page_ranges_df = (
        spark.readStream.format(PageSource.name()).options(**options).load()
    )
    query = (
        page_ranges_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )
    try:
        while query.isActive and not finished.wait(0.1):
            continue
    finally:
        query.stop()
    if not finished.is_set():
        raise next(iter(errors), None) or query.exception() or InterruptedError(
            "The crawl was stopped"
        )
