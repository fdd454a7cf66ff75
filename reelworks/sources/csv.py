"""CSV I/O compatible with spreadsheets and pandas: UTF-8, a header row, doubled quotes, untrimmed text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelworks.sources import files
from reelworks.sources.exchange import FolderSwapper

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path``, a directory of part files whose names follow the row order of ``df``.

    Null and '' are both written as an empty field. Raises ``FileExistsError`` if the directory holds unrelated files.
    A failed write leaves the previous export in place; a successful one archives it in the journal next to ``path``.
    """
    existing_names = (
        entry.rpartition("/")[2]
        for entry in files.matching(df.sparkSession, f"{path}/*")
    )
    if unexpected_names := [
        name for name in existing_names if not name.startswith(("part-", "_"))
    ]:
        raise FileExistsError(
            f"{path} is no earlier export: it holds {unexpected_names[0]}"
        )
    parent, _, name = files.to_absolute_uri(df.sparkSession, path).rpartition("/")
    with FolderSwapper(df.sparkSession, parent).begin() as staging_dir:
        df.write.options(**CSV_OPTIONS, emptyValue="").csv(f"{staging_dir}/{name}")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, treating empty fields as null and failing on a header mismatch or malformed value."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
