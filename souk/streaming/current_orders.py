"""The current state of every order, kept while order records arrive.

The stream's state holds one record per order: the one with the highest row
number, whatever the order of arrival. No watermark is set, so no record is too
late. Records that replace an older one are appended to a table of changes, and
a view over it shows the latest per order. A batch that is run again after a
stop appends records that are there already, which changes nothing in the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from souk.operators.cleaning import parse_date_columns
from souk.operators.orders import latest_records
from souk.streaming.metrics import checkpoint_location


def start_current_orders(orders: DataFrame, view: str, checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``view`` at the current record of every order of the stream ``orders``.

    Changes go to the warehouse table ``<view>_changes``. ``checkpoint``
    defaults to a folder named after the view in the session's checkpoint folder.
    """
    changes = f"{view}_changes"
    current = latest_records(parse_date_columns(orders), "order_id")
    names = ", ".join(f"`{c}`" for c in current.columns)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").format("parquet").saveAsTable(changes)
        # Row numbers come first, so the greatest record is the latest one.
        batch.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT latest.* FROM (SELECT max(struct({names})) AS latest FROM {changes} GROUP BY order_id)")

    writer = (
        current.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint or checkpoint_location(orders.sparkSession, view))
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
