"""Read Parquet directories with mixed schemas and detect schema drift."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashmark.storage import Location

FOOTER_THREADS = 32


def read_by_schema(folder: Location) -> list[DataFrame]:
    """Return one DataFrame per distinct file schema in ``folder``.

    By default Spark applies one file's schema to all files, and schema merging makes a missing
    column indistinguishable from an all-null one, so this reads every file's footer.
    """
    spark = folder.spark
    df = spark.read.parquet(folder.path)
    files = sorted(map(unquote, df.inputFiles()))
    file_groups = _group_files_by_schema(spark, files) if len(files) > 1 else [files]
    if len(file_groups) == 1:
        return [df]
    return [
        spark.read.option("basePath", folder.path).parquet(*map(_escape_glob, group))
        for group in file_groups
    ]


class LayoutWatch:
    """Detect files in ``folder`` that deviate from ``schema``; a stream would read their missing columns as nulls."""

    def __init__(self, folder: Location, schema: StructType):
        self.folder, self.schema = folder, schema
        self._accepted: set[str] = set()

    def check(self) -> None:
        """Raise ``ValueError`` on schema drift. Only reads the footers of files added since the last check."""
        spark = self.folder.spark
        source_df = (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.path)
        )
        files = set(map(unquote, source_df.inputFiles()))
        for sample_file, *_ in _group_files_by_schema(
            spark, sorted(files - self._accepted)
        ):
            if dict(spark.read.parquet(_escape_glob(sample_file)).dtypes) != {
                name: data_type
                for name, data_type in source_df.dtypes
                if f"/{name}=" not in sample_file
            }:
                raise ValueError(
                    f"{sample_file} has another layout than the stream started with"
                )
        self._accepted = files


def _group_files_by_schema(spark: SparkSession, files: list[str]) -> list[list[str]]:
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = spark._jsc.hadoopConfiguration()
    read_footer = parquet.hadoop.ParquetFileReader.readFooter
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    skip_row_groups = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS

    def read_schema(file: str) -> str:
        return (
            read_footer(hadoop_conf, hadoop_path(file), skip_row_groups)
            .getFileMetaData()
            .getSchema()
            .toString()
        )

    files_by_schema = defaultdict(list)
    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        for file, schema in zip(files, pool.map(read_schema, files)):
            files_by_schema[schema].append(file)
    return list(files_by_schema.values())


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
