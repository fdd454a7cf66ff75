"""Landing zone for raw JSON files of film records.

Readers return *chunks*: rows of ``file_name`` and ``content``, a JSON array of records. When file
history is available, chunks also include ``landed_at``. Chunks with the same file name and timestamp
form a *delivery*; a later delivery supersedes earlier versions of the file.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.dates import landing_name
from reelworks.months import LANDING_PREFIX, LANDING_SUFFIX
from reelworks.schemas import Schema
from reelworks.sources import files
from reelworks.sources.exchange import FolderSwapper
from reelworks.sources.tables import empty_dataframe

CHUNK_SCHEMA: Schema = {"content": "string", "file_name": "string"}
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class LandingFolder:
    """Stores each month as ``movies_<first day>_<last day>.json``, so it can be loaded without calling the service.

    Extraction writes a directory of UTF-8 part files with one JSON array per line, which allows parallel reads
    and writes and is directly readable by ``spark.read.json``. Other tools may deliver a plain file with a single
    array instead. Such a file is not splittable, so it is read as one chunk and only suits small months.
    """

    spark: SparkSession
    path: str

    def land(self, chunks_df: DataFrame) -> None:
        """Overwrite the file of each ``partition_month`` with its ``content``. Partial files are never visible."""
        lines_df = chunks_df.select(
            "content", landing_name(F.col("partition_month")).alias("file_name")
        )
        with FolderSwapper(self.spark, self.path).begin() as staging_dir:
            lines_df.write.partitionBy("file_name").text(staging_dir)
            for name in files.list_folder(self.spark, staging_dir):
                files.move(
                    self.spark,
                    f"{staging_dir}/{name}",
                    f"{staging_dir}/{name.removeprefix('file_name=')}",
                )

    def chunks(self) -> DataFrame:
        """Read the current landing files as chunks."""
        chunks_df = empty_dataframe(self.spark, CHUNK_SCHEMA)
        for are_folders in (True, False):
            if paths := files.matching(self.spark, self._pattern, are_folders):
                text_df = self.spark.read.text(paths, wholetext=not are_folders)
                chunks_df = chunks_df.union(
                    text_df.select(
                        "value", _extract_file_name(F.col("_metadata.file_path"))
                    )
                )
        return chunks_df

    def arrivals(self) -> DataFrame:
        """Stream the ``file_name`` of each new plain file, and of each directory whenever it is written."""
        reader = self.spark.readStream.options(
            ignoreMissingFiles="true", **files.UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.load(self._pattern, "binaryFile", BINARY_FILE_SCHEMA).select(
            _extract_file_name(F.col("path"))
        )

    @property
    def _pattern(self) -> str:
        return f"{self.path}/{LANDING_PREFIX}*{LANDING_SUFFIX}"


def _extract_file_name(uri: Column) -> Column:
    """Extract the name of a plain landing file, or of a part file's parent directory."""
    encoded_name = F.regexp_extract(
        uri, rf".*/(\Q{LANDING_PREFIX}\E[^/]*\Q{LANDING_SUFFIX}\E)(/[^/]*)?$", 1
    )
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )
