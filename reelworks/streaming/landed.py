"""Run the pipeline from load to reports for each monthly file that arrives in the landing folder."""

from datetime import date

from pyspark.sql import DataFrame

from reelworks.catalogue import records
from reelworks.plans import load, monthly, publish
from reelworks.sources.landing import LandingFolder
from reelworks.sources.service import FilmService
from reelworks.sources.tables import count_rows_by_month
from reelworks.sources.warehouse import Warehouse
from reelworks.streaming.job import StreamJob


class LandedMonths(StreamJob):
    """Loads and enriches the months in a landing folder's ``arrivals`` stream, then rebuilds the reports.

    The stream only identifies files. Each month is read in full from the folder's current contents, so
    ordering, batching, replays and duplicate deliveries do not affect the result. Without a ``service``,
    months are only loaded. ``as_of`` defaults to each batch's processing date.
    """

    inputs = ("arrivals",)

    def __init__(
        self,
        warehouse: Warehouse,
        landing: LandingFolder,
        service: FilmService | None,
        as_of: date | None = None,
    ) -> None:
        super().__init__(warehouse.spark, warehouse.path("streams/landed_months"))
        self.warehouse = warehouse
        self.landing = landing
        self.service = service
        self.as_of = as_of

    def prepare(self, arrivals_df: DataFrame) -> DataFrame:
        return records.filter_monthly_chunks(arrivals_df).select("partition_month")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        warehouse = self.warehouse
        staged = load.stage_files(
            self.landing.chunks(), sorted(count_rows_by_month(batch_df))
        )
        if self.service is None:
            load.write_staged(warehouse, staged)
        elif monthly.enrich_and_write(warehouse, self.service, staged).done:
            publish.rebuild_reports(
                warehouse, publish.load_catalogue(warehouse, self.as_of or date.today())
            )

    def result(self) -> DataFrame:
        return self.warehouse.films.read()
