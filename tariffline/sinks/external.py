"""Write keyed rows to an external key-value store through a Spark data source.

The store resolves conflicting writes of one key by write time (last write
wins), as a wide-column database does.  Each micro-batch is first reduced to
its latest row per key by the explicit order columns and then appended in
bulk, so one batch costs one bulk write instead of one round trip per row,
and a key's later rows in a batch never lose to earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tariffline.operators.keyed import latest_by_key

# Data source of the wide-column store the price and rate tables live in.
STORE_FORMAT = "org.apache.spark.sql.cassandra"


def write_store(rows: DataFrame, options: dict[str, str], fmt: str = STORE_FORMAT) -> None:
    """Append ``rows`` to the store table named in ``options`` (for example keyspace and table)."""
    rows.write.format(fmt).options(**options).mode("append").save()


def store_batches(keys: Sequence[str], order_by: Sequence[str], values: Sequence[str],
                  options: dict[str, str], fmt: str = STORE_FORMAT):
    """A ``foreachBatch`` function that upserts each micro-batch's latest rows into the store."""
    def write(batch: DataFrame, batch_id: int) -> None:
        latest = latest_by_key(batch, keys, order_by, values).select(*keys, *values)
        write_store(latest, options, fmt)
    return write
