"""DuckDB SQL for the declared-schema scans, over ``webpage`` and ``page_state`` views."""

SCAN_CRAWL_SQL = "SELECT * FROM webpage"

SCAN_PAGES_SQL = "SELECT * FROM page_state"
