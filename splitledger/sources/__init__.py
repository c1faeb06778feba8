"""Sources (declared-schema readers) and sinks (views and stored tables)."""

from splitledger.sources.readers import SourceTables, read_source, source_path
from splitledger.sources.schemas import RAW_SCHEMAS

__all__ = ["SourceTables", "read_source", "source_path", "RAW_SCHEMAS"]
