"""The landing folder for quote CSV files: `<yyyyMMdd>/<number>.csv`, optionally under a collector subfolder."""

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    from_csv,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    trim,
    try_to_date,
    url_encode,
)

from tickerpulse import schemas
from tickerpulse.functions import clock, parsing
from tickerpulse.session import bind_to_session, clone_session
from tickerpulse.sources.files import Location
from tickerpulse.workspace import make_unique_name

# Backslashes are literal; quotation marks inside quoted fields are escaped by doubling.
CSV_OPTIONS = {"escape": '"'}

_FILE_PATH_PATTERN = r"(\d{8})/(\d+)\.csv$"

_SMALL_FILE_SETTINGS = {
    # With the default open cost of 4 MB per file, each task would read and publish only a few kilobytes.
    "spark.sql.files.openCostInBytes": "32k",
    # A file stream tracks file names on the driver. Parallel listing would only send them back there, twice.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
}


def extract_run_date(file_path: Column | str) -> Column:
    """Extract the run date from the name of a quote file's parent folder."""
    return try_to_date(regexp_extract(file_path, _FILE_PATH_PATTERN, 1), "yyyyMMdd")


def extract_file_no(file_path: Column | str) -> Column:
    """Extract the sequence number from a quote file's name."""
    return regexp_extract(file_path, _FILE_PATH_PATTERN, 2).try_cast("int")


def split_lines(content: Column | str) -> Column:
    """Split file content into non-blank lines ending in LF, CRLF or EOF. A lone CR is not a line terminator."""
    return F.filter(split(content, r"\r?\n"), lambda line: trim(line) != "")


class QuoteFolder:
    """A folder of quote CSVs. Reads return the nine fields as strings, by position, and the file path as `origin`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder).qualified().ensure_folder()

    def read(self) -> DataFrame:
        return self._load(self.spark.read, str(self.folder))

    def stream(self) -> DataFrame:
        """Stream each file once, including files in subfolders created later."""
        session = clone_session(self.spark, _SMALL_FILE_SETTINGS)
        return bind_to_session(
            self.spark, self._load(session.readStream, str(self.folder))
        )

    def write(self, df: DataFrame) -> None:
        """Write typed quote rows as one file per `run_date` and `file_no`.

        Tasks write to a hidden staging folder. The files are then renamed into place in ascending order,
        so readers never see a partial file and an interrupted run leaves no gap before its last file.
        """
        staging_dir = self.folder / make_unique_name("_staged")
        date_str = replace(col("run_date").cast("string"), lit("-"))
        (
            df.withColumns(
                {
                    "datetime": clock.clock_text("datetime"),
                    "file": format_string("%s-%09d", date_str, "file_no"),
                }
            )
            .select(*schemas.QUOTE_FIELDS, "file")
            .repartition(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")), "file"
            )
            .sortWithinPartitions("file", "ticker", "datetime", "quote")
            .write.options(**CSV_OPTIONS, header="true", maxRecordsPerFile="0")
            .partitionBy("file")
            .csv(str(staging_dir))
        )
        for staged_file in staging_dir.matching("file=*/*.csv"):
            date_dir_name, file_no = (
                str(staged_file).rsplit("/", 2)[1].removeprefix("file=").split("-")
            )
            staged_file.move_to(self.folder / f"{date_dir_name}/{int(file_no)}.csv")
        staging_dir.remove()

    def marks(self, run_dates: Iterable[dt.date]) -> DataFrame:
        """Return `run_date`, the last `file_no` and the high-water `mark` for each given date that has files.

        The mark is the latest timestamp in the day's last file, so it is always consistent with the files.
        """
        latest_paths = []
        for run_date in run_dates:
            date_dir = self.folder / f"{run_date:%Y%m%d}"
            stems = [name.removesuffix(".csv") for name in date_dir.names()]
            if last_file_no := max(
                (int(stem) for stem in stems if stem.isdigit()), default=0
            ):
                latest_paths.append(f"{date_dir}/{last_file_no}.csv")
        return (
            self._load(self.spark.read, latest_paths)
            .groupBy(
                extract_run_date("origin").alias("run_date"),
                extract_file_no("origin").alias("file_no"),
            )
            .agg(F.max(parsing.parse_market_time(col("datetime"))).alias("mark"))
        )

    def restore(self, archive: DataFrame) -> None:
        """Restore files from archived `file_path` and `content` rows, skipping files that already exist.

        Tasks write each file under a hidden temporary name, then rename it into place.
        """
        root_uri = quote(str(self.folder).replace("s3a:", "s3:", 1), safe=":/@")

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = fs.FileSystem.from_uri(root_uri)
            for batch in batches:
                for path, content in zip(*batch.to_pydict().values()):
                    target_path = f"{base_path}/{path}"
                    if (
                        filesystem.get_file_info(target_path).type
                        == fs.FileType.NotFound
                    ):
                        parent_dir = target_path.rpartition("/")[0]
                        temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
                        filesystem.create_dir(parent_dir)
                        with filesystem.open_output_stream(temp_path) as file:
                            file.write(content.encode())
                        filesystem.move(temp_path, target_path)
            yield from ()

        files = archive.select(_encode_path("file_path").alias("path"), "content")
        files.mapInArrow(write_files, "path string").write.format("noop").mode(
            "append"
        ).save()

    @staticmethod
    def _load(reader, paths: str | list[str]) -> DataFrame:
        """Read each file (one poll) as whole text, because Spark's CSV reader would split lines on a lone CR."""
        files = reader.text(
            paths, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        origin = col("_metadata.file_path").alias("origin")
        lines = files.select(
            origin, posexplode(split_lines("value")).alias("line_no", "line")
        ).filter("line_no > 0")
        fields = from_csv(
            "line", schemas.build_string_schema(schemas.QUOTE_FIELDS), CSV_OPTIONS
        )
        return lines.select(inline(array(fields)), "origin")


def _encode_path(path_col: str) -> Column:
    """Percent-encode a path, including each segment's leading `_` or `.`, to prevent hidden folders and traversal."""
    encoded = replace(url_encode(path_col), lit("%2F"), lit("/"))
    return regexp_replace(
        regexp_replace(encoded, r"(^|/)_", "$1%5F"), r"(^|/)\.", "$1%2E"
    )
