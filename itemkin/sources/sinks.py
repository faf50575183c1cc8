"""Writing outputs: headerless text files, tables, and atomically published versions.

Text outputs use the established file format (comma-separated, no header) and
refuse to overwrite an existing folder. Tables that readers depend on are
published as versions: each run writes a new folder and, once the data is
complete, adds a marker naming it; readers take the newest marker, so they
never see a half-written table and a rerun after a failure simply writes a
new version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

POINTER = "_CURRENT"


def write_headerless(df: DataFrame, path: str) -> None:
    """Values joined by commas, exactly as they are and without a header; fails if ``path`` exists."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(",", *fields).alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_with_header(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (df.write.mode(mode).option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def create_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty file ``folder/name`` atomically (write aside, then rename)."""
    fs, tmp, jvm = _jvm_fs(spark, f"{folder}/.{name}.tmp")
    fs.create(tmp, True).close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")):
        raise OSError(f"could not create marker {folder}/{name}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder, and those above it, if it doesn't exist."""
    fs, hpath, _ = _jvm_fs(spark, folder)
    fs.mkdirs(hpath)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath, _ = _jvm_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(hpath)]


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the newest published version of a versioned table, or None."""
    root = table_path.rstrip("/")
    markers = [n for n in list_names(spark, f"{root}/{POINTER}") if not n.startswith(".")]
    if not markers:
        return None
    return f"{root}/{max(markers).split('.', 1)[1]}"


def read_published(spark: SparkSession, table_path: str) -> DataFrame | None:
    folder = current_version(spark, table_path)
    return spark.read.parquet(folder) if folder else None


def publish_version(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as a new version folder, then mark it current.

    The marker is created only after the data is fully written, and its name
    starts with a timestamp, so readers always pick the newest complete
    version; nothing is overwritten or removed, and a failed run leaves only
    an unmarked folder that readers ignore.
    """
    spark = df.sparkSession
    root = table_path.rstrip("/")
    name = f"v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root}/{name}")
    stamp = f"{time.time_ns():020d}"
    create_marker(spark, f"{root}/{POINTER}", f"{stamp}.{name}")
    return f"{root}/{name}"


def committed_units(spark: SparkSession, root: str) -> dict[int, str]:
    """Units (batches or epochs) marked done under ``root/_done`` and their attempt ids."""
    done = {}
    for name in list_names(spark, f"{root}/_done"):
        if name.startswith("."):
            continue
        unit, attempt = name.split(".", 1)
        done[int(unit)] = attempt
    return done


def unit_path(root: str, table: str, unit: int, attempt: str) -> str:
    # Plain names, not key=value, so that Spark does not read them as partitions.
    return f"{root}/{table}/unit-{unit:012d}-{attempt}"


def read_units(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """Union of a table's parts written by committed units (empty when none)."""
    done = committed_units(spark, root)
    paths = [unit_path(root, table, u, a) for u, a in sorted(done.items())]
    columns = [c.strip().split()[0] for c in schema.split(",")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*columns)


def unit_id(unit: int, attempt: str) -> str:
    return f"{unit:012d}-{attempt}"


def write_unit(parts: dict[str, DataFrame], root: str, unit: int,
               partitions: dict[str, list[str]] | None = None) -> bool:
    """Write one unit's tables and mark it done; a unit already marked is skipped.

    Replays of a unit (a restarted batch or stream epoch) therefore add
    nothing, and a unit interrupted before its marker is redone under a new
    attempt id while the unmarked folders are ignored by readers.

    Tables named in ``partitions`` are appended to one shared table
    ``root/<table>`` partitioned by the given columns and by ``unit``, so
    that readers can prune by both (see ``read_shared``).
    """
    if not parts:
        return False
    spark = next(iter(parts.values())).sparkSession
    if unit in committed_units(spark, root):
        return False
    attempt = uuid.uuid4().hex
    for table, df in parts.items():
        if partitions and table in partitions:
            (df.withColumn("unit", F.lit(unit_id(unit, attempt)))
             .write.mode("append").partitionBy(*partitions[table], "unit")
             .parquet(f"{root}/{table}"))
        else:
            df.write.mode("errorifexists").parquet(unit_path(root, table, unit, attempt))
    create_marker(spark, f"{root}/_done", f"{unit}.{attempt}")
    return True


def read_shared(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """Rows of a shared unit table written by committed units only."""
    columns = [c.strip().split()[0] for c in schema.split(",")]
    done = [unit_id(u, a) for u, a in committed_units(spark, root).items()]
    fs, hpath, _ = _jvm_fs(spark, f"{root}/{table}")
    if not done or not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    shared = spark.read.schema(f"{schema}, unit string").parquet(f"{root}/{table}")
    return shared.where(F.col("unit").isin(done)).select(*columns)
