"""Port calls, voyages between them, stated destinations and ETA revisions.

Per-vessel steps are split by hour, so that the default radio id, which mixes many
devices, is spread over many tasks. Steps that are read several times are stored in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import destination_key, haversine_nm, hour_of, valid_position
from ..operators import in_own_cell, in_reached_cells, running_totals, with_last_known, with_previous
from ..sources import broadcast_if_small, stored
from .layers import SILVER_CTE_SQL
from .tracks import _HAVERSINE_SQL, _VALID_POS_SQL

STOPPED_STATUSES = ["moored", "at anchor"]
TRACK_ORDER = ["timestamp", "latitude", "longitude"]
_RUNS_PER_BUCKET = 10_000
_BROADCAST_CELLS = 100_000


def _hours(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def reports_at_ports(silver: DataFrame, ports: DataFrame, max_nm: float = 5.0) -> DataFrame:
    """Each report with a valid position, with the nearest port within ``max_nm`` (else NULL) and whether it is stopped.

    Ports are repeated for the few grid cells they reach; reports stand in one cell each. Equally near
    ports are decided by the smaller ``port_id``.
    """
    here = valid_position(F.col("latitude"), F.col("longitude"))
    stopped = F.coalesce(F.col("navigational_status").isin(STOPPED_STATUSES), F.lit(False))
    rows = silver.where(here).select("mmsi", *TRACK_ORDER, stopped.alias("stopped"))
    places = ports.where(here).select("port_id", F.col("latitude").alias("port_lat"), F.col("longitude").alias("port_lon"))
    # All ports that reach a cell are one row, so each report stays one row and is not shuffled.
    reached = in_reached_cells(places, "port_lat", "port_lon", max_nm).groupBy("band", "cell").agg(
        F.collect_list(F.struct("port_id", "port_lat", "port_lon")).alias("ports")
    )
    reached = broadcast_if_small(stored(reached, "port-cells"), _BROADCAST_CELLS)

    def away(port: Column) -> Column:
        return haversine_nm(port["port_lat"], port["port_lon"], F.col("latitude"), F.col("longitude"))

    found = F.transform("ports", lambda port: F.struct(away(port).alias("away"), port["port_id"].alias("port_id")))
    nearest = F.array_min(F.filter(found, lambda port: port["away"] <= max_nm))
    near = in_own_cell(rows, "latitude", "longitude", max_nm).join(reached, ["band", "cell"], "left")
    return near.select("mmsi", *TRACK_ORDER, "stopped", nearest["port_id"].alias("port_id"))


def port_call_events(silver: DataFrame, ports: DataFrame, max_nm: float = 5.0) -> DataFrame:
    """Arrival, departure and dwell time of every stay of a vessel at a port.

    A call is an unbroken run of reports at one port in which the vessel was moored or at anchor at
    least once; it lasts from the first to the last such report. A vessel whose last report is part of the
    call is still in port, so its departure is NULL.
    """
    rows = stored(reports_at_ports(silver, ports, max_nm), "port-reports")
    hour = hour_of(F.col("timestamp"))
    steps = with_previous(rows, ["mmsi"], TRACK_ORDER, ["port_id"], hour)
    begins = F.col("prev_timestamp").isNull() | ~F.col("port_id").eqNullSafe(F.col("prev_port_id"))
    runs = running_totals(steps, ["mmsi"], TRACK_ORDER, {"run": begins}, hour)
    stop = F.when(F.col("stopped"), F.col("timestamp"))
    runs = stored(
        runs.groupBy("mmsi", "run").agg(
            F.first("port_id").alias("port_id"), F.min(stop).alias("arrived_at"), F.max(stop).alias("last_stop")
        ),
        "port-runs",
    )
    last = broadcast_if_small(stored(runs.groupBy("mmsi").agg(F.max("run").alias("last_run")), "port-last-runs"))
    calls = runs.where("port_id IS NOT NULL AND arrived_at IS NOT NULL")
    numbered = running_totals(calls, ["mmsi"], ["run"], {"call_no": F.lit(1)}, F.floor(F.col("run") / _RUNS_PER_BUCKET))
    left = F.when(F.col("run") != F.col("last_run"), F.col("last_stop"))
    return numbered.join(last, "mmsi").select(
        "mmsi",
        F.col("call_no").cast("int").alias("call_no"),
        "port_id",
        "arrived_at",
        left.alias("departed_at"),
        _hours(left, F.col("arrived_at")).alias("dwell_hours"),
    )


def port_occupancy(calls: DataFrame) -> DataFrame:
    """How many vessels lie in each port, as one row for each period in which the number stays the same.

    A vessel is in port from its call's arrival until just before its departure, or for good while it has not left. Arrivals and
    departures at the same instant are taken together. A port's periods begin with its first arrival and follow each other
    without gaps; the last one has no end.
    """
    stays = calls.where("NOT arrived_at <=> departed_at")
    marks = stays.select("port_id", F.col("arrived_at").alias("from_time"), F.lit(1).alias("step")).unionByName(
        stays.where("departed_at IS NOT NULL").select("port_id", F.col("departed_at").alias("from_time"), F.lit(-1).alias("step"))
    )
    changes = marks.groupBy("port_id", "from_time").agg(F.sum("step").alias("step")).where("step != 0")
    day = F.floor(F.unix_seconds("from_time") / 86_400)
    counts = running_totals(changes, ["port_id"], ["from_time"], {"vessels": F.col("step")}, day).drop("step")
    ended = with_previous(counts, ["port_id"], ["from_time"], ["vessels"], day).where("prev_from_time IS NOT NULL").select(
        "port_id", F.col("prev_from_time").alias("from_time"), F.col("from_time").alias("to_time"), F.col("prev_vessels").alias("vessels")
    )
    last = counts.groupBy("port_id").agg(F.max(F.struct("from_time", F.lit(None).cast("timestamp").alias("to_time"), "vessels")).alias("last"))
    return ended.unionByName(last.select("port_id", "last.*"))


def _with_calls_passed(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Append how many of the vessel's calls began before each report, and how many ended by its time."""
    columns = rows.columns
    just_after = F.timestamp_micros(F.unix_micros("arrived_at") + 1)
    marks = calls.select("mmsi", just_after.alias("at"), F.lit(1).alias("_begun"), F.lit(0).alias("_ended")).unionByName(
        calls.where("departed_at IS NOT NULL").select(
            "mmsi", F.col("departed_at").alias("at"), F.lit(0).alias("_begun"), F.lit(1).alias("_ended")
        )
    )
    both = rows.withColumns({"at": F.col("timestamp"), "_begun": F.lit(0), "_ended": F.lit(0)}).unionByName(
        marks, allowMissingColumns=True
    )
    counted = running_totals(
        both, ["mmsi"], ["at"], {"begun": F.col("_begun"), "ended": F.col("_ended")}, hour_of(F.col("at"))
    )
    return counted.where("timestamp IS NOT NULL").select(*columns, "begun", "ended")


def port_to_port_voyages(silver: DataFrame, calls: DataFrame) -> DataFrame:
    """Voyages between consecutive port calls of a vessel, with duration and distance sailed.

    The distance is the sum of great-circle steps between consecutive valid positions from the departure
    to the arrival. ``calls`` is the result of ``port_call_events``; it is read several times.
    """
    earlier = calls.select(
        "mmsi", (F.col("call_no") + 1).alias("call_no"), F.col("port_id").alias("from_port_id"), F.col("departed_at").alias("_left")
    )
    voyages = calls.drop("departed_at").join(earlier, ["mmsi", "call_no"]).select(
        "mmsi", "call_no", "from_port_id", F.col("port_id").alias("to_port_id"), F.col("_left").alias("departed_at"), "arrived_at"
    )
    here = valid_position(F.col("latitude"), F.col("longitude"))
    rows = stored(_with_calls_passed(silver.where(here).select("mmsi", *TRACK_ORDER), calls), "voyage-reports")
    steps = with_previous(rows, ["mmsi"], TRACK_ORDER, ["ended"], hour_of(F.col("timestamp")))
    # A step lies between the calls that had ended when it began and those not begun when it ended.
    first, last = F.greatest("begun", F.lit(1)), F.col("prev_ended")
    between = F.when(last >= first, F.sequence(first, last))
    away = haversine_nm(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    sailed = (
        steps.select("mmsi", F.explode(between).alias("_call"), away.alias("away"))
        .groupBy("mmsi", (F.col("_call") + 1).cast("int").alias("call_no"))
        .agg(F.sum("away").alias("distance_nm"))
    )
    return voyages.join(sailed, ["mmsi", "call_no"], "left").select(
        *voyages.columns,
        _hours(F.col("arrived_at"), F.col("departed_at")).alias("hours"),
        F.coalesce("distance_nm", F.lit(0.0)).alias("distance_nm"),
    )


def destination_port_matching(silver: DataFrame, ports: DataFrame) -> DataFrame:
    """The port that each stated destination names, whatever its case and spacing.

    A destination names a port by its name or an alias, alone or before a last comma. A country after that comma
    decides between ports of the same name, if it fits any of them.
    """
    stated = silver.select(destination_key(F.col("destination")).alias("destination_key")).where("destination_key IS NOT NULL")
    keys = stored(stated.groupBy("destination_key").agg(F.count(F.lit(1)).alias("reports")), "destinations")
    key, comma = F.col("destination_key"), F.col("destination_key").contains(",")
    before = F.when(comma, destination_key(F.regexp_replace(key, r"(?s),[^,]*\z", "")))
    after = F.when(comma, destination_key(F.substring_index(key, ",", -1)))
    asked = keys.select("destination_key", after.alias("stated_country"), F.explode(F.array(key, before)).alias("spelling"))
    port_name, country = destination_key(F.col("name")), destination_key(F.col("country"))
    names = F.concat(F.array("name"), F.coalesce("aliases", F.array().cast("array<string>")))
    spellings = ports.select("port_id", port_name.alias("port_name"), country.alias("country"), F.explode(names).alias("_name"))
    spellings = spellings.withColumn("spelling", destination_key(F.col("_name"))).drop("_name")
    found = asked.where("spelling IS NOT NULL").join(spellings, "spelling").select(
        "destination_key", "port_id", "port_name", F.coalesce(F.col("country") == F.col("stated_country"), F.lit(False)).alias("fits")
    ).distinct()

    def summary(rows: Column) -> Column:
        name = F.when(rows, F.col("port_name"))
        same = (F.count(name) == F.count_if(rows)) & (F.min(name) == F.max(name))
        return F.struct(
            F.count_if(rows).alias("candidates"),
            F.when(F.count_if(rows) == 1, F.min(F.when(rows, F.col("port_id")))).alias("port_id"),
            F.when(same, F.min(name)).alias("port_name"),
        )

    ports_of = found.groupBy("destination_key").agg(summary(F.lit(True)).alias("all"), summary(F.col("fits")).alias("fitting"))
    chosen = F.when(F.col("fitting.candidates") > 0, F.col("fitting")).otherwise(F.col("all"))
    matched = ports_of.select("destination_key", chosen.alias("chosen"))
    return keys.join(matched, "destination_key", "left").select(
        "destination_key",
        "reports",
        F.coalesce("chosen.candidates", F.lit(0)).cast("long").alias("candidates"),
        "chosen.port_id",
        "chosen.port_name",
    )


def eta_revision_history(silver: DataFrame, calls: DataFrame, destinations: DataFrame) -> DataFrame:
    """Each change of the ETA or destination that a vessel states on the way to its next port call.

    ``calls`` and ``destinations`` are the results of ``port_call_events`` and ``destination_port_matching``.
    A value that a report lacks stays as last stated on the voyage. Reports after the last call belong to a
    voyage without a call.
    """
    # Few of the stated destinations name a port. Broadcast, they keep reports without a destination from meeting in one task.
    names = broadcast_if_small(stored(destinations.where("port_name IS NOT NULL").select("destination_key", "port_name"), "port-names"))
    stated = silver.select("mmsi", *TRACK_ORDER, destination_key(F.col("destination")).alias("destination_key"), "eta_ts")
    stated = stated.where("destination_key IS NOT NULL OR eta_ts IS NOT NULL").join(names, "destination_key", "left")
    stated = stated.select("mmsi", *TRACK_ORDER, F.coalesce("port_name", "destination_key").alias("destination"), "eta_ts")
    voyage, hour = ["mmsi", "begun"], hour_of(F.col("timestamp"))
    rows = stored(_with_calls_passed(stated, calls).drop("ended"), "eta-reports")
    known = stored(with_last_known(rows, voyage, TRACK_ORDER, ["destination", "eta_ts"], hour), "eta-known")
    steps = with_previous(known, voyage, TRACK_ORDER, ["destination", "eta_ts"], hour)
    new_eta = ~F.col("eta_ts").eqNullSafe(F.col("prev_eta_ts"))
    changes = steps.where(new_eta | ~F.col("destination").eqNullSafe(F.col("prev_destination"))).select(
        *voyage, *TRACK_ORDER, "destination", "eta_ts", F.when(new_eta, F.col("timestamp")).alias("eta_since")
    )
    changes = stored(changes, "eta-changes")
    dated = with_last_known(changes, voyage, TRACK_ORDER, ["eta_since"], hour)
    numbered = running_totals(dated, voyage, TRACK_ORDER, {"revision_no": F.lit(1)}, hour)
    totals = changes.groupBy(*voyage).agg(F.count(F.lit(1)).alias("revisions"))
    reached = calls.select("mmsi", (F.col("call_no") - 1).cast("long").alias("begun"), "call_no", "arrived_at")
    return numbered.join(totals, voyage).join(reached, voyage, "left").select(
        "mmsi",
        "call_no",
        F.col("revision_no").cast("int").alias("revision_no"),
        F.col("timestamp").alias("stated_at"),
        "destination",
        "eta_ts",
        (F.col("revision_no") == F.col("revisions")).alias("is_final"),
        F.when(F.col("eta_ts").isNotNull(), _hours(F.col("arrived_at"), F.col("eta_since"))).alias("eta_lead_hours"),
        _hours(F.col("eta_ts"), F.col("arrived_at")).alias("eta_error_hours"),
    )


# DuckDB reference SQL: every report is measured against every port ---------------------------

_KEY_SQL = "nullif(upper(regexp_replace(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '')"
_WAY = "(PARTITION BY mmsi ORDER BY timestamp, latitude, longitude)"
_CALLS_SQL = f"""
pos AS (SELECT * FROM silver WHERE {_VALID_POS_SQL}),
harbours AS (SELECT port_id, latitude AS plat, longitude AS plon FROM ports WHERE {_VALID_POS_SQL}),
nearest AS (SELECT mmsi, timestamp, latitude, longitude, arg_min(port_id, (d, port_id)) AS port_id
            FROM (SELECT *, {_HAVERSINE_SQL} AS d FROM pos, harbours) WHERE d <= 5 GROUP BY 1, 2, 3, 4),
placed AS (SELECT pos.*, port_id, coalesce(navigational_status IN ('moored', 'at anchor'), false) AS stopped
           FROM pos LEFT JOIN nearest USING (mmsi, timestamp, latitude, longitude)),
flagged AS (SELECT *, row_number() OVER {_WAY} = 1 OR port_id IS DISTINCT FROM lag(port_id) OVER {_WAY} AS begins FROM placed),
runs AS (SELECT *, sum(begins::INT) OVER {_WAY} AS run FROM flagged),
stays AS (SELECT mmsi, run, any_value(port_id) AS port_id, min(timestamp) FILTER (stopped) AS arrived_at,
                 max(timestamp) FILTER (stopped) AS last_stop FROM runs GROUP BY 1, 2),
ends AS (SELECT *, run = max(run) OVER (PARTITION BY mmsi) AS in_port FROM stays),
calls AS (SELECT mmsi, CAST(row_number() OVER (PARTITION BY mmsi ORDER BY run) AS INT) AS call_no, port_id, arrived_at,
                 CASE WHEN NOT in_port THEN last_stop END AS departed_at
          FROM ends WHERE port_id IS NOT NULL AND arrived_at IS NOT NULL)"""

PORT_CALL_EVENTS_SQL = f"""
WITH {SILVER_CTE_SQL}, {_CALLS_SQL}
SELECT *, (epoch_us(departed_at) - epoch_us(arrived_at)) / 3600000000.0 AS dwell_hours FROM calls
"""

PORT_OCCUPANCY_SQL = f"""
WITH {SILVER_CTE_SQL}, {_CALLS_SQL},
lying AS (SELECT port_id, arrived_at, departed_at FROM calls WHERE arrived_at IS DISTINCT FROM departed_at),
instants AS (SELECT port_id, arrived_at AS instant FROM lying UNION SELECT port_id, departed_at FROM lying WHERE departed_at IS NOT NULL),
counted AS (
  SELECT i.port_id, i.instant, count(*) FILTER (s.arrived_at <= i.instant AND (s.departed_at IS NULL OR s.departed_at > i.instant)) AS vessels
  FROM instants i JOIN lying s USING (port_id) GROUP BY ALL),
steps AS (SELECT *, lag(vessels) OVER (PARTITION BY port_id ORDER BY instant) AS before FROM counted)
SELECT port_id, instant AS from_time, lead(instant) OVER (PARTITION BY port_id ORDER BY instant) AS to_time, vessels
FROM steps WHERE vessels IS DISTINCT FROM before
"""

PORT_TO_PORT_VOYAGES_SQL = f"""
WITH {SILVER_CTE_SQL}, {_CALLS_SQL},
voyages AS (SELECT b.mmsi, b.call_no, a.port_id AS from_port_id, b.port_id AS to_port_id, a.departed_at, b.arrived_at
            FROM calls a JOIN calls b ON a.mmsi = b.mmsi AND b.call_no = a.call_no + 1),
steps AS (SELECT v.mmsi, call_no, latitude, longitude, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
          FROM voyages v JOIN pos p ON p.mmsi = v.mmsi AND timestamp BETWEEN departed_at AND arrived_at
          WINDOW w AS (PARTITION BY v.mmsi, call_no ORDER BY timestamp, latitude, longitude)),
sailed AS (SELECT mmsi, call_no, coalesce(sum({_HAVERSINE_SQL}), 0.0) AS distance_nm FROM steps GROUP BY 1, 2)
SELECT v.*, (epoch_us(arrived_at) - epoch_us(departed_at)) / 3600000000.0 AS hours, distance_nm
FROM voyages v JOIN sailed USING (mmsi, call_no)
"""

_MATCHES_SQL = f"""
stated AS (SELECT {_KEY_SQL.format('destination')} AS destination_key, count(*) AS reports FROM silver GROUP BY 1),
asked AS (SELECT destination_key, destination_key AS spelling FROM stated
          UNION SELECT destination_key, trim(regexp_replace(destination_key, ',[^,]*$', '')) FROM stated WHERE destination_key LIKE '%,%'),
spelt AS (SELECT port_id, {_KEY_SQL.format('name')} AS port_name, {_KEY_SQL.format('country')} AS country,
                 unnest(list_append(coalesce(aliases, []), name)) AS other FROM ports),
found AS (SELECT DISTINCT destination_key, port_id, port_name, country,
                 coalesce(country = trim(regexp_extract(destination_key, ',([^,]*)$', 1)), false) AS fits
          FROM asked JOIN spelt ON spelling = {_KEY_SQL.format('other')} AND spelling <> ''),
remaining AS (SELECT * FROM found f WHERE fits OR NOT EXISTS (SELECT 1 FROM found g WHERE g.destination_key = f.destination_key AND g.fits)),
matches AS (SELECT s.destination_key, any_value(s.reports) AS reports, count(port_id) AS candidates,
                   CASE WHEN count(port_id) = 1 THEN min(port_id) END AS port_id,
                   CASE WHEN count(port_id) = count(port_name) AND count(DISTINCT port_name) = 1 THEN min(port_name) END AS port_name
            FROM stated s LEFT JOIN remaining USING (destination_key) WHERE s.destination_key IS NOT NULL GROUP BY 1)"""

DESTINATION_PORT_MATCHING_SQL = f"WITH {SILVER_CTE_SQL}, {_MATCHES_SQL} SELECT * FROM matches"

_VOYAGE = "PARTITION BY mmsi, call_no ORDER BY timestamp, latitude NULLS FIRST, longitude NULLS FIRST"
ETA_REVISION_HISTORY_SQL = f"""
WITH {SILVER_CTE_SQL}, {_CALLS_SQL}, {_MATCHES_SQL},
told AS (SELECT mmsi, timestamp, latitude, longitude, eta_ts, coalesce(port_name, destination_key) AS destination,
                (SELECT min(call_no) FROM calls c WHERE c.mmsi = r.mmsi AND c.arrived_at >= r.timestamp) AS call_no
         FROM (SELECT *, {_KEY_SQL.format('destination')} AS destination_key FROM silver) r LEFT JOIN matches USING (destination_key)),
known AS (SELECT mmsi, call_no, timestamp, latitude, longitude, last_value(eta_ts IGNORE NULLS) OVER w AS eta_ts,
                 last_value(destination IGNORE NULLS) OVER w AS destination
          FROM told WINDOW w AS ({_VOYAGE} ROWS UNBOUNDED PRECEDING)),
steps AS (SELECT *, eta_ts IS DISTINCT FROM lag(eta_ts) OVER w AS new_eta,
                 destination IS DISTINCT FROM lag(destination) OVER w AS new_destination FROM known WINDOW w AS ({_VOYAGE})),
since AS (SELECT *, max(CASE WHEN new_eta THEN timestamp END) OVER ({_VOYAGE} ROWS UNBOUNDED PRECEDING) AS eta_since FROM steps),
revisions AS (SELECT *, row_number() OVER w AS revision_no, lead(mmsi) OVER w IS NULL AS is_final
              FROM since WHERE new_eta OR new_destination WINDOW w AS ({_VOYAGE}))
SELECT r.mmsi, r.call_no, CAST(revision_no AS INT) AS revision_no, timestamp AS stated_at, destination, eta_ts, is_final,
       CASE WHEN eta_ts IS NOT NULL THEN (epoch_us(arrived_at) - epoch_us(eta_since)) / 3600000000.0 END AS eta_lead_hours,
       (epoch_us(eta_ts) - epoch_us(arrived_at)) / 3600000000.0 AS eta_error_hours
FROM revisions r LEFT JOIN calls c ON c.mmsi = r.mmsi AND c.call_no = r.call_no
"""
