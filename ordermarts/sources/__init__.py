"""Source tables: declared schemas, readers and the staging renames."""

from ordermarts.sources.reader import SOURCE_SCHEMAS, load_sources, read_source
from ordermarts.sources.staging import Staging, load_staging

__all__ = ["SOURCE_SCHEMAS", "load_sources", "read_source", "Staging", "load_staging"]
