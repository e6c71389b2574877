"""Layer tables addressed by path: read, overwrite with schema enforcement, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..session import scratch_dir

DEFAULT_FORMAT = "parquet"
# These formats replace a table in one commit; folders of plain files are renamed.
ATOMIC_FORMATS = {"delta", "iceberg", "hudi"}
BROADCAST_ROWS = 500_000
_NO_TABLE = {"PATH_NOT_FOUND", "DELTA_TABLE_NOT_FOUND", "DELTA_PATH_DOES_NOT_EXIST"}


class SchemaMismatchError(ValueError):
    """An overwrite would change a table's columns or their types."""

    def __init__(self, path: str, added: list[str], removed: list[str], retyped: list[str], reordered: bool):
        self.path, self.added, self.removed, self.retyped, self.reordered = path, added, removed, retyped, reordered
        parts = []
        if added:
            parts.append("added columns: " + ", ".join(added))
        if removed:
            parts.append("removed columns: " + ", ".join(removed))
        if retyped:
            parts.append("retyped columns: " + ", ".join(retyped))
        if reordered and not parts:
            parts.append("columns reordered")
        super().__init__(f"refusing to overwrite {path}: " + "; ".join(parts))


def check_format(spark: SparkSession, fmt: str) -> None:
    """Raise ValueError if the session cannot store tables as ``fmt``. Nothing is written."""
    try:
        spark.read.format(fmt).load("/no-such-table")
    except Exception as error:
        if "Failed to find data source" in str(error) or "DATA_SOURCE_NOT_FOUND" in str(error):
            raise ValueError(f"this session has no table format named {fmt!r}") from error


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _beside(path: str, role: str) -> str:
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/_{role}_{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    system, place = _files(spark, path)
    return system.exists(place)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    system, place = _files(spark, source)
    goal = _files(spark, target)[1]
    system.mkdirs(goal.getParent())
    if not system.rename(place, goal):
        raise OSError(f"could not rename {source} to {target}")


def _partitions(spark: SparkSession, folder: str) -> list[str]:
    """Relative paths of the innermost ``column=value`` folders under ``folder``."""
    found, level = [], 1
    while True:
        system, places = _files(spark, folder + "/*=*" * level)
        deeper = ["/".join(entry.getPath().toString().split("/")[-level:]) for entry in system.globStatus(places) or ()]
        if not deeper:
            return found
        found, level = deeper, level + 1


def _data_files(spark: SparkSession, folder: str) -> list[str]:
    """Relative paths of the table files in ``folder`` and its partitions."""
    found = []
    for part in _partitions(spark, folder) or [""]:
        system, places = _files(spark, f"{folder}/{part}/[!_.]*".replace("//[", "/["))
        found += [f"{part}/{entry.getPath().getName()}".lstrip("/") for entry in system.globStatus(places) or ()]
    return found


def replace_table(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    partition_by: list[str] | None = None,
    only_given_partitions: bool = False,
    keep_rows: bool = False,
) -> None:
    """Replace a table, or only the partitions that ``df`` has rows for, so that a stop loses nothing.

    With ``keep_rows`` nothing is replaced: the rows are added to those that the table has.

    Rows are written once, to a folder beside the table, so ``df`` may read the table itself. When all are there, folders are
    renamed into place. From then on ``read_table`` returns the new rows, even if the job stops half-way; the next
    replacement finishes that one first. What was replaced stays beside the table until the next replacement.

    A job that reads the table to compute ``df`` calls ``finish_replacement`` before it does so. Where renaming
    copies files, as in object stores, use a format with atomic overwrites, such as ``delta``.
    """
    spark = df.sparkSession
    writer = df.write.format(fmt).mode("overwrite").partitionBy(*partition_by or [])
    if fmt in ATOMIC_FORMATS:
        if keep_rows:
            writer = writer.mode("append")
        (writer.option("partitionOverwriteMode", "dynamic") if only_given_partitions else writer).save(path)
        return
    finish_replacement(spark, path)
    spare = _beside(path, "spare")
    writer.option("partitionOverwriteMode", "static").save(spare)
    _rename(spark, spare, _beside(path, "added" if keep_rows else "parts" if only_given_partitions else "whole"))
    finish_replacement(spark, path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Put the rows of a stopped replacement in place, if there is one. Only a table's writer may call this."""
    whole, parts, old, spare = (_beside(path, role) for role in ("whole", "parts", "old", "spare"))
    if _exists(spark, whole):
        if _exists(spark, path):
            _rename(spark, path, old)
        _rename(spark, whole, path)
    if _exists(spark, old):
        _rename(spark, old, spare)
    if _exists(spark, parts):
        for part in _partitions(spark, parts):
            if _exists(spark, f"{path}/{part}"):
                _rename(spark, f"{path}/{part}", f"{parts}/_old/{part}")
            _rename(spark, f"{parts}/{part}", f"{path}/{part}")
        _rename(spark, parts, spare)
    added = _beside(path, "added")
    if _exists(spark, added):
        # Every write names its files anew, so none of them meets another.
        for file in _data_files(spark, added):
            _rename(spark, f"{added}/{file}", f"{path}/{file}")
        _rename(spark, added, spare)


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Current contents of a layer table. Nothing is written, also where a replacement was stopped half-way."""
    load = spark.read.format(fmt).load
    if fmt in ATOMIC_FORMATS:
        return load(path)
    whole, parts, added = (_beside(path, role) for role in ("whole", "parts", "added"))
    if _exists(spark, whole):
        return load(whole)
    if _exists(spark, added) and _data_files(spark, added):
        # Each added file is either still there or already in the table.
        return load(path).unionByName(load(added)) if _exists(spark, path) and _data_files(spark, path) else load(added)
    waiting = _partitions(spark, parts) if _exists(spark, parts) else []
    if not waiting:
        return load(path)
    new = load(parts)
    if not (_exists(spark, path) and _partitions(spark, path)):
        return new
    current, columns = load(path), [level.partition("=")[0] for level in waiting[0].split("/")]
    replaced = new.select(*[F.col(c).alias(f"_new_{c}") for c in columns]).distinct()
    same = [current[c].eqNullSafe(replaced[f"_new_{c}"]) for c in columns]
    return current.join(replaced, same, "left_anti").unionByName(new)


def existing_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame | None:
    """The table at ``path``, or None when there is no table there yet."""
    try:
        return read_table(spark, path, fmt)
    except AnalysisException as error:
        if error.getCondition() in _NO_TABLE:
            return None
        raise


def table_schema(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> T.StructType | None:
    """Schema of the table at ``path``, or None when there is no table there yet."""
    table = existing_table(spark, path, fmt)
    return None if table is None else table.schema


def schema_differences(old: T.StructType, new: T.StructType) -> tuple[list[str], list[str], list[str], bool]:
    """Added, removed and retyped column names, and whether the order differs; nullability ignored."""
    old_types = {f.name: f.dataType for f in old.fields}
    new_types = {f.name: f.dataType for f in new.fields}
    added = [n for n in new_types if n not in old_types]
    removed = [n for n in old_types if n not in new_types]
    retyped = [n for n in new_types if n in old_types and _strip_nullability(new_types[n]) != _strip_nullability(old_types[n])]
    common_old = [n for n in old_types if n in new_types]
    common_new = [n for n in new_types if n in old_types]
    return added, removed, retyped, common_old != common_new


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def check_schema(df: DataFrame, expected: T.StructType, where: str) -> None:
    """Raise SchemaMismatchError unless ``df`` has exactly ``expected``'s columns and types."""
    added, removed, retyped, reordered = schema_differences(expected, df.schema)
    if added or removed or retyped or reordered:
        raise SchemaMismatchError(where, added, removed, retyped, reordered)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    enforce_schema: bool = True,
    partition_by: list[str] | None = None,
) -> None:
    """Replace the table at ``path`` in full, so a rerun adds no rows.

    With ``enforce_schema`` an existing table keeps its columns: a batch that adds, drops,
    reorders or retypes a column is refused before anything is written, and the old table
    stays readable and unchanged.
    """
    if enforce_schema:
        existing = table_schema(df.sparkSession, path, fmt)
        if existing is not None:
            check_schema(df, existing, path)
    replace_table(df, path, fmt, partition_by)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder once and read it back.

    Later steps and retries then reuse it, and each reads only the columns it needs.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most ``rows``; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= rows else df


def export_parquet(df: DataFrame, path: str) -> None:
    """Write a table as a plain Parquet folder, replacing an earlier export."""
    df.write.mode("overwrite").parquet(path)
