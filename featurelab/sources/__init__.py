"""Data sources and sinks: files, snapshots, tables and topics."""
