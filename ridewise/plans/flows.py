"""Jobs on where rides go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.operators import flows
from ridewise.plans.tables import raw_trips

_TIME = """CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{3}})?')
         THEN try_cast({0} AS TIMESTAMP) END"""

STATION_PAIR_FLOWS_SQL = f"""WITH timed AS (
  SELECT start_station_name, end_station_name,
    CAST(epoch(date_trunc('second', {_TIME.format('ended_at')}))
       - epoch(date_trunc('second', {_TIME.format('started_at')})) AS BIGINT) AS seconds
  FROM trips_raw
  WHERE trim(start_station_name, ' ') <> '' AND started_at IS NOT NULL AND ended_at IS NOT NULL
)
SELECT start_station_name, end_station_name, count(*) AS rides,
       avg(seconds) FILTER (WHERE seconds > 0 AND seconds <= 7200) / 60.0 AS mean_minutes
FROM timed GROUP BY ALL"""


def station_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides and their mean minutes for every pair of start and end stations."""
    return flows.station_pair_flows(raw_trips(spark, tables_dir))


STATION_REBALANCING_NEED_SQL = f"""WITH moves AS (
  SELECT start_station_name AS station, {_TIME.format('started_at')} AS moment, 1 AS sign FROM trips_raw
  UNION ALL
  SELECT end_station_name, {_TIME.format('ended_at')}, -1 FROM trips_raw
), leads AS (
  SELECT station, strftime(moment, '%Y%m%d') AS ride_date, sign,
         sum(sign) OVER (PARTITION BY station, CAST(moment AS DATE) ORDER BY moment RANGE UNBOUNDED PRECEDING) AS lead
  FROM moves WHERE trim(station, ' ') <> '' AND moment IS NOT NULL
)
SELECT station, ride_date, count(*) FILTER (WHERE sign = 1) AS departures, count(*) FILTER (WHERE sign = -1) AS arrivals,
       CAST(-sum(sign) AS BIGINT) AS net, CAST(greatest(0, max(lead)) AS BIGINT) AS bikes_needed
FROM leads GROUP BY ALL"""


def station_rebalancing_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: departures, arrivals, and the bikes to hold at midnight."""
    return flows.station_rebalancing_need(raw_trips(spark, tables_dir))
