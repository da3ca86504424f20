"""The bar schema and its CSV format."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# The header line of a bar file. Fields are mapped by position, so readers ignore these names.
CSV_HEADER = ("Date", "Open", "High", "Low", "Close", "Volume", "Name")
# Exported files escape quotes inside quoted fields by doubling them, per RFC 4180.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
# Marker file in export directories that stops jobs from splitting quoted fields as they do raw vendor lines.
QUOTED_MARKER = "_QUOTED"

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def bar_schema(time: str = "epoch_s") -> StructType:
    """Return the seven-field bar schema in file order; `time` names the first column (epoch seconds or tick)."""
    return StructType(
        [
            StructField(time, LongType()),
            *(StructField(name, DoubleType()) for name in PRICE_COLUMNS),
            StructField("volume", LongType()),
            StructField("symbol", StringType()),
        ]
    )


def bar_columns(time: str = "epoch_s") -> list[str]:
    """Return the seven bar column names in file order."""
    return bar_schema(time).fieldNames()
