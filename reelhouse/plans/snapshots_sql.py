"""DuckDB SQL for the snapshot of the latest readable downloads."""

from reelhouse.layout import LOADED_COLUMNS
from reelhouse.plans.landing_sql import parse_records_by_header, select_latest_downloads

_IS_READABLE = f"""ok AND list_has_all(string_split(replace(header, '"', ''), ';'), {list(LOADED_COLUMNS)})"""

LAST_READABLE_RECORDS = f"""
SELECT file_name, id, title, revenue, budget, release_date, vote_average, vote_count, genres
FROM {parse_records_by_header(select_latest_downloads(_IS_READABLE))}
"""

SNAPSHOT_RECORD_COUNTS = f"SELECT file_name, count(*) AS n_records FROM ({LAST_READABLE_RECORDS}) GROUP BY file_name"
