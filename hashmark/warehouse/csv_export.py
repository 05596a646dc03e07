"""CSV export for database bulk loaders, such as ``COPY ... WITH (FORMAT CSV, NULL '\\N')``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.conform import conform_to_schema
from hashmark.schemas import Columns, ddl
from hashmark.storage import Location
from hashmark.warehouse.publishing import Publisher

# Quotes are escaped by doubling, backslashes are literal, and whitespace and line breaks are preserved.
CSV_FORMAT = {
    "header": "false",
    "encoding": "UTF-8",
    "nullValue": "\\N",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so file size determines load parallelism.
ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, folder: Location) -> None:
    """Write headerless CSV files in parallel. A previous export is replaced only once the new one is complete."""
    columns = dict(df.dtypes)
    encoded_booleans = {
        name: F.left(F.col(name).cast("string"), F.lit(1))
        for name in _boolean_columns(columns)
    }
    publisher = Publisher(folder)
    publisher.recover()
    change_folder = publisher.new_change()
    writer = conform_to_schema(df, columns).withColumns(encoded_booleans).write
    writer.options(**CSV_FORMAT, maxRecordsPerFile=ROWS_PER_FILE).csv(
        (change_folder / "files").path
    )
    publisher.publish(change_folder, "files", replaces=[""])


def read_csv(folder: Location, columns: Columns) -> DataFrame:
    """Read an export using its declared schema, failing on any malformed record."""
    csv_columns = {**columns, **dict.fromkeys(_boolean_columns(columns), "string")}
    reader = folder.spark.read.schema(ddl(csv_columns)).options(
        **CSV_FORMAT, multiLine=True, mode="FAILFAST"
    )
    return conform_to_schema(reader.csv(folder.path), columns)


def _boolean_columns(columns: Columns) -> list[str]:
    return [name for name, data_type in columns.items() if data_type == "boolean"]
