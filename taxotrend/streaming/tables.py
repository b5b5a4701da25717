"""Tables maintained by the streaming jobs, stored under ``live/`` in the warehouse."""

from taxotrend.schemas import DAILY_KEY, FACT_COLUMNS, LEVELS
from taxotrend.sources.versioned import VersionedTable
from taxotrend.sources.warehouse import Warehouse

LIVE_TABLE_KEYS = {
    "facts": FACT_COLUMNS,
    "quality": ("hour_start",),
    "frequent_codes": ("house",),
    "corrections": ("id",),
    "transfers": ("filename",),
    "transfer_slots": ("filename", "slot"),
    "daily": DAILY_KEY,
    "alerts": DAILY_KEY,
    "alerts_totals": DAILY_KEY,
    "running_baselines": ("house", "tid"),
    "running_baselines_totals": DAILY_KEY,
    "leading_themes": ("window_end", "house"),
    "leading_themes_totals": DAILY_KEY,
}


def get_live_table(warehouse: Warehouse, table_name: str) -> VersionedTable:
    """Return the named live table. Jobs share no tables, so they start and stop independently."""
    partitions = {"level": LEVELS} if table_name == "daily" else {}
    return warehouse.table(
        f"live/{table_name}", LIVE_TABLE_KEYS[table_name], **partitions
    )
