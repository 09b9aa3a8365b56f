"""The recent orders report kept current over a stream of status rows.

Order status rows arrive as Parquet files.  A streaming aggregation keeps,
per order id, its latest row (greatest status time, as in
``order_current_status``); in update mode each micro-batch emits only the
orders whose latest row changed.  A ``foreachBatch`` sink then replaces those
orders in the report table: their old report rows are removed, and their new
latest row is added when it passes the report's filters and joins a listed
company.  An order whose later status leaves the window thus drops out, and
a late row with an earlier status changes nothing.

The report table is a numbered snapshot folder (see ``sources.snapshots``),
one snapshot per micro-batch, numbered by batch id.  A batch replayed after a
restart finds its snapshot already committed and skips it, so output is
neither lost nor doubled.  The report table is small (listed clients, 15
days); the per-order state lives in the state store, partitioned by order id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.labels import REPORT_COLUMNS, report_columns
from orderlens.functions.window import status_window
from orderlens.operators.filters import of_companies, of_type
from orderlens.operators.joins import join_dimension
from orderlens.operators.latest import latest_per_key
from orderlens.session import fresh_folder
from orderlens.settings import (
    DEFAULT_CLIENT_IDS,
    DEFAULT_OPERATION_TYPE,
    DEFAULT_WEEKS,
    EXAMPLE_AS_OF,
)
from orderlens.sources.schemas import ORDER_COLUMNS
from orderlens.sources.snapshots import committed_number, read_snapshot, write_snapshot
from orderlens.sources.tables import read_companies, stream_order_facts, table_path

REPORT_SCHEMA = T.StructType([
    T.StructField("order_label", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("company_code", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("reference_no", T.StringType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("status_date", T.DateType()),
])

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fixed_run_date(spark: SparkSession, as_of: date | None) -> date:
    """The run date, taken once when the stream starts."""
    if as_of is not None:
        return as_of
    return spark.range(1).select(F.current_date().alias("d")).first()["d"]


def start_recent_orders_stream(spark: SparkSession, source: str, companies: DataFrame,
                               output: str, checkpoint: str,
                               company_ids: Iterable[int] = DEFAULT_CLIENT_IDS,
                               operation_type: int = DEFAULT_OPERATION_TYPE,
                               weeks: int = DEFAULT_WEEKS,
                               as_of: date | None = None,
                               available_now: bool = False,
                               max_files_per_trigger: int | None = None,
                               rocksdb_state: bool = True) -> StreamingQuery:
    """Start keeping the report at ``output`` current with the order files
    under ``source``.  ``companies`` is a static table.  The window is fixed
    when the query starts; with ``as_of=None`` it ends on that day."""
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    run_date = _fixed_run_date(spark, as_of)
    window = status_window(run_date, weeks)
    ids = sorted({int(i) for i in company_ids})
    comps = of_companies(companies.select("company_id", "company_code"), ids)

    changed = latest_per_key(
        stream_order_facts(spark, source, max_files_per_trigger).select(*ORDER_COLUMNS),
        "order_id", "status_at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        if committed_number(spark, output, number):
            return
        previous = read_snapshot(spark, output, REPORT_SCHEMA, at_most=number - 1)
        if previous is None:
            previous = spark.createDataFrame([], REPORT_SCHEMA)
        # The changed orders are used twice (rows to add, ids to remove), so
        # they are written once and read back instead of recomputing the
        # stateful step.  Writing also cuts the batch's lineage.
        staged = f"{output}/_changes/batch-{number}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(staged)
        changes = spark.read.schema(batch.schema).parquet(staged)
        keep = of_companies(of_type(changes, operation_type), ids).filter(window.contains())
        added = join_dimension(keep, comps, "company_id").select(*report_columns())
        kept = previous.join(changes.select("order_id"), "order_id", "left_anti")
        write_snapshot(kept.select(*REPORT_COLUMNS).unionByName(added), output, number)

    writer = (changed.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_report(spark: SparkSession, output: str) -> DataFrame:
    """The report table as of the last committed micro-batch."""
    table = read_snapshot(spark, output, REPORT_SCHEMA)
    return table if table is not None else spark.createDataFrame([], REPORT_SCHEMA)


def run_recent_orders_stream(spark: SparkSession, tables_dir: str,
                             as_of: date = EXAMPLE_AS_OF) -> DataFrame:
    """Consume all of ``order_facts`` as a stream (companies static) and
    return the report table once the stream is drained."""
    output = fresh_folder(spark, "recent-orders-stream")
    query = start_recent_orders_stream(
        spark, table_path(tables_dir, "order_facts"), read_companies(spark, tables_dir),
        output, f"{output}-checkpoint", as_of=as_of, available_now=True)
    query.awaitTermination()
    return read_stream_report(spark, output)
