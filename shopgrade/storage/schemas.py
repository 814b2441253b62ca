"""Specs for the auxiliary tables that jobs write alongside the gold tables."""

from shopgrade.storage.table import Partitioning, TableSpec

_BY_UPLOAD_MONTH = Partitioning("upload_month", "updated_at", monthly=True)
_BODIES_PER_FILE = 50_000

SCORES = TableSpec("client_key string, score bigint", key=("client_key",))

SCORE_LOG = TableSpec(
    "run_at timestamp, customer_id string, score double",
    key=("run_at", "customer_id"),
    partitioning=Partitioning("run_day", "run_at"),
)

REJECTIONS = TableSpec(
    "as_of date, client_key string, status string",
    key=("as_of", "client_key", "status"),
    partitioning=Partitioning("as_of", "as_of"),
)

CURSOR = TableSpec(
    "client_key string, platform string, last_generation string, last_updated timestamp",
    key=("client_key", "platform"),
)

SNAPSHOT_QUARANTINE = TableSpec(
    "client_key string, folder string, generation bigint, updated_at timestamp, platform string, path string, "
    "reason string, body string",
    key=("client_key", "folder", "generation", "updated_at", "path"),
    partitioning=_BY_UPLOAD_MONTH,
    rows_per_file=_BODIES_PER_FILE,
)

SNAPSHOT_ARCHIVE = TableSpec(
    "client_key string, folder string, file_name string, generation bigint, updated_at timestamp, platform string, "
    "path string, run_number bigint, body string, undecodable binary",
    key=("client_key", "folder", "generation", "updated_at"),
    partitioning=_BY_UPLOAD_MONTH,
    rows_per_file=_BODIES_PER_FILE,
)

VERSIONS = TableSpec(
    "client_key string, folder string, generation bigint",
    key=("client_key", "folder", "generation"),
)

ORDER_QUARANTINE = TableSpec(
    "order_id bigint, received_at timestamp, client_key string, created_at string",
    key=("order_id", "received_at"),
    partitioning=Partitioning("received_month", "received_at", monthly=True),
)

ORDER_HISTORY = TableSpec(
    "client_key string, order_id string, from_generation bigint, to_generation bigint, order_date date, "
    "currency string, total double, paid boolean, n_snapshots bigint, still_listed boolean",
    key=("client_key", "order_id", "from_generation"),
)
