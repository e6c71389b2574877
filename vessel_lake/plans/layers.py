"""Bronze and silver: typed ingest, then required fields, one row per report key, clean labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import digits_to_long, normalize_label, parse_eta, parse_report_time
from ..operators import keep_first_per_key
from ..schemas import (
    BRONZE_SCHEMA,
    LABEL_COLUMNS,
    REPORT_COLUMNS,
    REPORT_KEY,
    REQUIRED_COLUMNS,
    SILVER_COLUMNS,
    SURVIVOR_ORDER,
)


def bronze(raw: DataFrame) -> DataFrame:
    """The 26 declared columns with the report time parsed; every row kept, nothing else changed."""
    cols = []
    for f in BRONZE_SCHEMA.fields:
        if f.name == "timestamp":
            cols.append(parse_report_time(F.col("timestamp")).alias("timestamp"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def align_drifted(v2: DataFrame) -> DataFrame:
    """The changed-format feed in the declared bronze form.

    ``imo`` text made only of digits becomes that number, anything else (``Unknown``,
    empty) NULL; the message type and arrival time are dropped; the time is parsed.
    """
    return bronze(v2.withColumn("imo", digits_to_long(F.col("imo").cast("string"))))


def require(df: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows where every one of ``columns`` is non-NULL; positions are not checked."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def dedup_reports(df: DataFrame) -> DataFrame:
    """One row per report key: the first by the other columns in declared order, NULLs first.

    Most columns of a vessel's reports stay the same for hours. So rows are shuffled by vessel and four-hour watch, each
    vessel's next to each other, where they compress to a fraction of what they take one by one.
    """
    watch = F.floor(F.unix_seconds("timestamp") / 14_400)
    by_vessel = df.withColumn("_watch", watch).sortWithinPartitions("mmsi", "timestamp").repartition("mmsi", "_watch")
    return keep_first_per_key(by_vessel, ["mmsi", "_watch", *[c for c in REPORT_KEY if c != "mmsi"]], SURVIVOR_ORDER).drop("_watch")


def _finished(column: str) -> Column:
    """A silver column from deduplicated bronze."""
    if column == "eta_ts":
        return parse_eta(F.col("eta")).alias(column)
    return normalize_label(F.col(column)).alias(column) if column in LABEL_COLUMNS else F.col(column)


def finish_silver(deduped: DataFrame) -> DataFrame:
    """Normalize the free-text labels and append the parsed ETA."""
    return deduped.select(*map(_finished, SILVER_COLUMNS))


def silver(bronze_df: DataFrame) -> DataFrame:
    """Filter required fields, dedup by report key, normalize labels, parse the ETA."""
    return finish_silver(dedup_reports(require(bronze_df)))


def silver_part(bronze_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some ``columns`` of silver, one row per report key.

    Duplicates are compared column by column in declared order, so those after the last one asked for
    can't change the result. They are neither read nor shuffled.
    """
    asked = [SURVIVOR_ORDER.index("eta" if c == "eta_ts" else c) for c in columns if c not in REPORT_KEY]
    if not asked:
        return silver_keys(bronze_df).select(*columns)
    order = SURVIVOR_ORDER[: max(asked) + 1]
    deduped = keep_first_per_key(require(bronze_df).select(*REPORT_KEY, *order), REPORT_KEY, order)
    return deduped.select(*map(_finished, columns))


def silver_keys(bronze_df: DataFrame) -> DataFrame:
    """The report-key columns of silver.

    Silver holds exactly one row per report key, so its key columns are the distinct keys
    of the required rows: no survivor has to be chosen and only four columns are read.
    """
    return require(bronze_df).select(*REPORT_KEY).distinct()


def silver_from_reports(reports: DataFrame) -> DataFrame:
    """Silver straight from the typed report feed."""
    return silver(bronze(reports))


def combined_silver(reports: DataFrame, v2: DataFrame) -> DataFrame:
    """Both feeds cleaned together, the survivor rule applied over their union."""
    return silver(bronze(reports).unionByName(align_drifted(v2)))


# DuckDB reference SQL over the delivered tables (views named after them). ---------------

_TS_SHAPE_SQL = "'[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_ETA_SHAPE_SQL = "'[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}'"


def _parse_time_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_TS_SHAPE_SQL}) THEN try_strptime({col}, '%d/%m/%Y %H:%M:%S') END"


def bronze_select_sql(source: str, imo: str = "imo") -> str:
    cols = [f"{_parse_time_sql('timestamp')} AS timestamp"] + [
        f"{imo} AS imo" if c == "imo" else c for c in REPORT_COLUMNS[1:]
    ]
    return f"SELECT {', '.join(cols)} FROM {source}"


def silver_select_sql(bronze_name: str) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in SURVIVOR_ORDER)
    keys = ", ".join(REPORT_KEY)
    cols = ", ".join(f"lower(trim({c}, ' ')) AS {c}" if c in LABEL_COLUMNS else c for c in REPORT_COLUMNS)
    eta = f"CASE WHEN regexp_full_match(eta, {_ETA_SHAPE_SQL}) THEN try_strptime(eta, '%d/%m/%Y %H:%M') END AS eta_ts"
    return (
        f"SELECT {cols}, {eta} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _rn "
        f"FROM {bronze_name} WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL) WHERE _rn = 1"
    )


PARSE_REPORT_TIME_SQL = _parse_time_sql
BRONZE_CTE_SQL = f"bronze AS ({bronze_select_sql('position_reports')})"
SILVER_CTE_SQL = f"{BRONZE_CTE_SQL}, silver AS ({silver_select_sql('bronze')})"

BRONZE_SQL = f"WITH {BRONZE_CTE_SQL} SELECT * FROM bronze"
SILVER_SQL = f"WITH {SILVER_CTE_SQL} SELECT * FROM silver"
DRIFTED_BRONZE_SQL = bronze_select_sql(
    "reports_v2", imo="CASE WHEN regexp_full_match(imo, '[0-9]+') THEN TRY_CAST(imo AS BIGINT) END"
)
COMBINED_SILVER_SQL = (
    f"WITH bronze AS ({bronze_select_sql('position_reports')} UNION ALL {DRIFTED_BRONZE_SQL}), "
    f"silver AS ({silver_select_sql('bronze')}) SELECT * FROM silver"
)
