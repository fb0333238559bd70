"""Input schemas and the key columns used throughout the library."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Maps the twelve report columns, in file order, to their CSV header names.
RAW_HEADERS = {
    "date_rep": "dateRep",
    "rep_day": "day",
    "rep_month": "month",
    "rep_year": "year",
    "cases": "cases",
    "deaths": "deaths",
    "country": "country",
    "geo_id": "geoId",
    "country_code": "countryTerritoryCode",
    "pop_data_2019": "popData2019",
    "continent": "continentExp",
    "cumulative_number": "Cumulative_number",
}
RAW_COLUMNS = tuple(RAW_HEADERS)
HEADER_MARKER = RAW_HEADERS["date_rep"]
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])
LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
UPDATE_SCHEMA = (
    "update_id bigint, sent_at timestamp_ntz, change_kind string, "
    "date_rep string, cases string, deaths string, country string, geo_id string"
)

# Series are keyed by country, reports by country and date, and sender reports by sender and date.
COUNTRY_KEYS = ("country",)
REPORT_KEYS = ("country", "date_rep")
SENDER_KEYS = ("country", "geo_id")
SENDER_REPORT_KEYS = ("country", "geo_id", "date_rep")

# Tombstone column that marks a key as deleted in a change set.
DELETED = "deleted"


def validate_raw_schema(raw_df: DataFrame) -> DataFrame:
    """Select the twelve raw columns in file order, raising ``ValueError`` if any is missing or not a string."""
    column_types = dict(raw_df.dtypes)
    invalid_columns = [
        name for name in RAW_COLUMNS if column_types.get(name) != "string"
    ]
    if invalid_columns:
        raise ValueError(
            f"raw reports need these as text columns: {', '.join(invalid_columns)}"
        )
    return raw_df.select(*RAW_COLUMNS)
