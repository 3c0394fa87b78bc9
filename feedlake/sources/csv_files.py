"""Read and write CSV datasets with a header row. Reads always use an explicit schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.storage.locations import Location

_STANDARD_DIALECT = {"header": True, "escape": '"', "mode": "FAILFAST"}
_EXPORT_DIALECT = _STANDARD_DIALECT | {
    "nullValue": "%null",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Exported strings are percent-encoded. This keeps each row on one line, so files are splittable,
# and prevents values from colliding with the null marker.
_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00")]


def _replace_in_text(df: DataFrame, replacements: list[tuple[str, str]]) -> DataFrame:
    string_cols = {
        name: F.col(name) for name, data_type in df.dtypes if data_type == "string"
    }
    for old, new in replacements:
        string_cols = {
            name: F.replace(col, F.lit(old), F.lit(new))
            for name, col in string_cols.items()
        }
    return df.withColumns(string_cols)


def export_csv(df: DataFrame, folder: Location) -> None:
    """Write `df` as CSV that round-trips losslessly through `read_export`."""
    _replace_in_text(df, _ESCAPES).write.options(**_EXPORT_DIALECT).csv(folder.path)


def read_export(folder: Location, schema: str) -> DataFrame:
    """Read a dataset written by `export_csv` and decode its string columns."""
    df = folder.spark.read.schema(schema).options(**_EXPORT_DIALECT).csv(folder.path)
    return _replace_in_text(
        df, [(encoded, char) for char, encoded in reversed(_ESCAPES)]
    )


def read_csv(location: Location, schema: str) -> DataFrame:
    """Read standard external CSV, where empty fields are null and quoted fields may span lines."""
    reader = location.spark.read.schema(schema)
    return reader.options(**_STANDARD_DIALECT, multiLine=True).csv(location.path)
