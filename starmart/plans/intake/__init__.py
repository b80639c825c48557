"""Ingestion of delivered files and raw rows into cleaned pay records, with an audit of all excluded data."""
