"""Bronze records to silver and gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from brewlake.operators.cleaning import clean_location, dedup_first, partition_slugs, project_curated
from brewlake.schema import CURATED_FIELDS, SILVER_COLUMNS

BRONZE_ARRIVAL = ("ingestion_date", "file_name", "line_no")


def silver_transform(records: DataFrame, arrival: Sequence[str] = BRONZE_ARRIVAL, run: str = "run_id",
                     copies: str | None = None) -> DataFrame:
    """Raw records to silver: curated columns, one row per (run, id), cleaned, slugged.

    The first record of each id in ``arrival`` order survives; ids are compared exactly
    and null ids form one group.  Deduplication runs on the 11 curated columns only, so
    the shuffle carries as little as possible, and cleaning runs on the survivors.  With
    ``copies`` each row also carries how many raw records its id had, so a run's raw
    record count is their sum and needs no second pass over the records.
    """
    curated = project_curated(records, keep=[run, *arrival], fields=CURATED_FIELDS)
    first = dedup_first(curated, [run, "id"], list(arrival), count_as=copies)
    silver = partition_slugs(clean_location(first))
    return silver.select(*SILVER_COLUMNS, *([copies] if copies else []))
