"""DuckDB SQL equivalents of the source queries."""

RAW_SNAPSHOT_ARCHIVE_SQL = """
SELECT record_no, fetched_on, time_start, time_end, model, launched, destroyed,
       affected_region, target_main, source
FROM raw_attacks
"""
