"""Table schemas, readers, writers and the database connector."""

from stocksmith.sources.schemas import COMMAND_SCHEMAS, DATE_COLUMNS, RAW_SCHEMAS, TABLES
from stocksmith.sources.tables import Inventory, read_commands, read_inventory, read_table, typed

__all__ = [
    "COMMAND_SCHEMAS",
    "DATE_COLUMNS",
    "RAW_SCHEMAS",
    "TABLES",
    "Inventory",
    "read_commands",
    "read_inventory",
    "read_table",
    "typed",
]
