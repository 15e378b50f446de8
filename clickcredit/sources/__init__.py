"""Declared schemas, table readers and CSV files."""

from clickcredit.sources.csv_files import read_csv, write_csv
from clickcredit.sources.schemas import AD_SPEND, LEAD_CLOSINGS, LEADS, SCHEMAS, SESSIONS
from clickcredit.sources.tables import (
    MarketingTables,
    SchemaMismatch,
    read_parquet_table,
    scan_lead_closings,
    scan_leads,
    scan_sessions,
    scan_vk_ads,
    scan_ya_ads,
)

__all__ = [
    "AD_SPEND",
    "LEADS",
    "LEAD_CLOSINGS",
    "SCHEMAS",
    "SESSIONS",
    "MarketingTables",
    "SchemaMismatch",
    "read_csv",
    "read_parquet_table",
    "scan_lead_closings",
    "scan_leads",
    "scan_sessions",
    "scan_vk_ads",
    "scan_ya_ads",
    "write_csv",
]
