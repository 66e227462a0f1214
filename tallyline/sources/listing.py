"""List input files, including those that Spark silently skips.

Spark's file sources return no rows for zero-byte files and do not list hidden files at all. A
billing run that missed such a delivery would still appear to succeed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.storage import (
    copy_file,
    literal_glob,
    glob_entries,
    create_scratch_folder,
)

# Matches a final path component that Spark treats as hidden, including within glob alternatives.
_HIDDEN = re.compile(r"(^|[/{,])[_.][^/]*$|\._COPYING_$")


@dataclass(frozen=True)
class Listing:
    """The `files` Spark reads at `locations`. `originals` maps scratch copies to source paths."""

    locations: list[str]
    files: DataFrame
    originals: dict[str, str]

    def with_original_paths(self, df: DataFrame) -> DataFrame:
        """Replace the `path` of each scratch copy with the path of the original file."""
        if not self.originals:
            return df
        path_map = F.map_from_arrays(
            F.lit([*self.originals]), F.lit([*self.originals.values()])
        )
        return df.withColumn(
            "path", F.coalesce(F.try_element_at(path_map, "path"), "path")
        )

    def zero_byte_files(self) -> DataFrame:
        """Return the `path` of each zero-byte file, without opening any files."""
        uris = pa.table({"uri": pa.array(self.files.inputFiles(), pa.string())})
        listed = self.files.sparkSession.createDataFrame(uris)
        # The sort-merge join only shuffles paths, and there may be too many to broadcast.
        non_empty = self.files.select(F.col("_metadata.file_path").alias("uri"))
        listed, non_empty = (
            df.select(uri_to_path(F.col("uri"))) for df in (listed, non_empty)
        )
        return self.with_original_paths(
            listed.join(non_empty.hint("merge"), "path", "left_anti")
        )


def list_files(spark: SparkSession, location: str | Sequence[str]) -> Listing:
    """List one or more files, folders or globs. Raises `FileNotFoundError` if any is missing.

    Names starting with a dot or an underscore mark temporary files, which folder listings and
    wildcards skip. A hidden file that is named explicitly is read through a scratch copy.
    """
    locations, originals = [], {}
    for pattern in [location] if isinstance(location, str) else location:
        entries = glob_entries(spark, pattern) if _HIDDEN.search(pattern) else {}
        for entry, is_file in entries.items():
            if is_file and _HIDDEN.search(entry):
                # Keep the extension, which Spark uses to infer the compression codec.
                extension = "".join(re.findall(r"\.[A-Za-z0-9]+$", entry))
                scratch_path = (
                    f"{create_scratch_folder(spark, 'named')}/file{extension}"
                )
                copy_file(spark, entry, scratch_path)
                entry, originals[scratch_path] = scratch_path, entry
            locations.append(literal_glob(entry))
        if not entries:
            locations.append(pattern)
    try:
        files = spark.read.load(locations, "binaryFile", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        missing_path = error.getMessageParameters()["path"]
        raise FileNotFoundError(f"there are no deliveries at {missing_path}") from error
    return Listing(locations, files, originals)


def uri_to_path(uri: Column) -> Column:
    """Decode a file URI into a `path` column."""
    # A plus sign is literal in a URI, so escape it or `url_decode` would turn it into a space.
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, r"^([^:/]+):///", "$1:/").alias("path")
