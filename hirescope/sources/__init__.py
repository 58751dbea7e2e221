"""Reading inputs and writing the Bronze, Silver and Gold tables."""

from hirescope.sources.inputs import read_input, scan_pages, scan_pages_json
from hirescope.sources.tables import GoldTable, ParquetTable, high_water_mark

__all__ = ["read_input", "scan_pages", "scan_pages_json", "ParquetTable", "GoldTable",
           "high_water_mark"]
