"""Sources and sinks: raw extracts with declared all-string schemas, CSV
delivery, and the table writer with load-date partitions and clustering."""

from coinlake.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_raw, read_raw_csv
from coinlake.sources.tables import TableStore, cluster, write_table

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "TableStore", "cluster", "read_raw", "read_raw_csv", "write_table"]
