"""Clean the store orders table and maintain order history from snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopgrade.operators.digest import digest
from shopgrade.operators.history import build_order_state_history
from shopgrade.operators.orders import normalize_dates
from shopgrade.platforms.sales import ORDERS_WITH_IDS
from shopgrade.storage.schemas import ORDER_HISTORY, ORDER_QUARANTINE
from shopgrade.storage.scratch import materialize
from shopgrade.storage.table import KeyedTable, LogTable


def clean_order_dates(orders: DataFrame, quarantine_path: str) -> DataFrame:
    """Normalize order dates, and append orders whose date is present but unparseable to the quarantine."""
    normalized_orders = materialize(normalize_dates(orders))
    quarantine = LogTable(orders.sparkSession, quarantine_path, ORDER_QUARANTINE)
    quarantine.append(normalized_orders.filter(col("date_status") == "unreadable"))
    return normalized_orders.select(
        "order_id", "client_key", "date_status", "order_date", "month"
    )


def store_order_history(objects: DataFrame, history_path: str) -> DataFrame:
    """Upsert the order states from all of a store's order snapshots into the history table and return its rows."""
    history = KeyedTable(objects.sparkSession, history_path, ORDER_HISTORY)
    order_states = build_order_state_history(digest(objects, [ORDERS_WITH_IDS])).select(
        history.schema.names
    )
    history.upsert(materialize(order_states.subtract(history.read())))
    return history.read()
