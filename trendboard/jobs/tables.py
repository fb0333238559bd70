"""Names of the tables that jobs maintain in a store."""

TOP_TEN = "top_ten"
TREND = "trend"
LEADERS = "leaders"
RANGES = "ranges"
REPORTS = "reports"
UNUSABLE_ROWS = "unusable_rows"
REJECTED_LINES = "rejected_lines"
FIGURES = "figures"
VERSIONS = "versions"
LOADED_FILES = "loaded_files"
FILE_REPORTS = "file_reports"
LINES = "lines"
QUARANTINE = "quarantine"
SENDER_SUMMARIES = "sender_summaries"
ACTIVE_SPELLS = "active_spells"
ALERTS = "alerts"
FEED_VOLUME = "feed_volume"
