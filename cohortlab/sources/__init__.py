"""Readers and writers: declared-schema table scans, CSV import/export, stage tables, ingest."""

from cohortlab.sources.tables import SCHEMAS, SchemaMismatch, SourceTables, read_table

__all__ = ["SCHEMAS", "SchemaMismatch", "SourceTables", "read_table"]
