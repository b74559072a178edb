"""Jobs that load market analytics into the dashboard's warehouse tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, length, lit
from pyspark.sql.types import StructType

from tickwarden.operators import quality
from tickwarden.operators.analytics import daily_summary
from tickwarden.operators.bronze import enforce_schema
from tickwarden.session import run_concurrently
from tickwarden.settings import REPORT_ONLY
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder
from tickwarden.sources.lake import Lake

MAX_SYMBOL_LENGTH = 16


def load_warehouse(lake: Lake, analytics: DataFrame) -> DataFrame:
    """Stage ``analytics``, upsert it into the target by date and symbol, and return the rejected rows.

    A row is rejected if its date or symbol is null or the symbol is too long; it is reported and stays in staging
    until the next load. Duplicate keys fail the load. The target is rewritten on each load, which keeps all rows for
    a symbol in one file.
    """
    staging = lake["warehouse_staging"]
    target = lake["warehouse_market_analytics"]
    for table in (staging, target):
        table.create(StructType.fromDDL(schemas.to_ddl(schemas.WAREHOUSE_ANALYTICS)))
    staging.replace(
        enforce_schema(analytics, schemas.WAREHOUSE_ANALYTICS).select(
            *schemas.WAREHOUSE_ANALYTICS
        )
    )

    staged = staging.read()
    is_valid = (
        col("dt").isNotNull()
        & col("symbol").isNotNull()
        & (length("symbol") <= MAX_SYMBOL_LENGTH)
    )
    accepted = staged.filter(is_valid)
    rejected = staged.filter(~is_valid)
    duplicate_keys = accepted.groupBy("dt", "symbol").count().filter("count > 1")
    run_concurrently(
        lake.spark,
        lambda: quality.enforce_checks(
            quality.check_no_violations(rejected, "fits_target", "warehouse_staging"),
            REPORT_ONLY,
        ),
        lambda: quality.enforce_checks(
            quality.check_no_violations(
                duplicate_keys, "unique_key", "warehouse_staging"
            )
        ),
    )
    target.replace(_upsert_rows(target.read(), accepted))
    return rejected


def refresh_daily_summary(lake: Lake, analytics: DataFrame) -> DataFrame:
    """Overwrite the daily per-symbol summary table and return its contents."""
    table = lake["warehouse_daily_summary"]
    table.replace(daily_summary(analytics))
    return table.read()


def publish_bucketed(lake: Lake, name: str, buckets: int = 64) -> None:
    """Point the view ``name`` at a bucketed copy of the warehouse table, so queries keyed by symbol avoid a shuffle.

    Each copy is a separate catalog table, so in-flight queries on the previous copy can finish.
    """
    copy_id = uuid.uuid4().hex[:12]
    folder = Folder(lake.spark, f"{lake.root}/warehouse/bucketed/{copy_id}")
    df = lake["warehouse_market_analytics"].read().repartition(buckets, "symbol")
    df.write.bucketBy(buckets, "symbol").sortBy("symbol", "dt").saveAsTable(
        f"{name}_{copy_id}", path=folder.uri()
    )
    lake.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_{copy_id}")


def _upsert_rows(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert ``staged`` into ``existing`` by symbol and date, in the same shuffle that partitions the target."""
    combined = existing.withColumn("is_staged", lit(False)).unionByName(
        staged.withColumn("is_staged", lit(True))
    )
    next_dt = lead("dt").over(Window.partitionBy("symbol").orderBy("dt", "is_staged"))
    return (
        combined.withColumn("next_dt", next_dt)
        .filter("next_dt IS DISTINCT FROM dt")
        .select(*existing.columns)
    )
