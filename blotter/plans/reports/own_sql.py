"""Run analysts' ad hoc SQL queries against the tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.sql import register_spatial_sql, register_time_sql
from blotter.functions.times import parse_date_arg
from blotter.operators.spatial_join import ShapeIndex
from blotter.sources.parquet import load_table, load_tables

SqlParameterValue = str | int | float | bool | bytes | Decimal | dt.date | None

INCIDENTS_AT_PLACE_SQL = """
    WITH counted AS (
        SELECT zip_code, count(*) AS incidents
        FROM incidents
        WHERE location_description = :place AND date(incident_time(date_text)) BETWEEN :start AND :end
        GROUP BY zip_code
    )
    SELECT zip_code, min(zone_name) AS zone_name, incidents
    FROM counted JOIN zones ON zip_code = zcta5ce10
    GROUP BY zip_code, incidents
"""

PREMISES_AREAS_SQL = """
    WITH entrances AS (SELECT premises_id, ST_CreatePoint(x, y) AS entrance FROM premises),
    entrance_cells AS (
        SELECT premises_id, entrance, explode(cells) AS cell
        FROM (SELECT *, districts_cells(entrance, xxhash64(premises_id)) AS cells FROM entrances)
    ),
    tested AS (
        SELECT premises_id, entrance, area_id, area_code, ST_PatchCovers(ST_Patch(piece, entrance), entrance) AS covers
        FROM entrance_cells LEFT JOIN districts USING (cell)
    ),
    matched AS (
        SELECT premises_id, entrance, collect_set(struct(area_id, area_code)) FILTER (WHERE covers) AS areas
        FROM tested GROUP BY premises_id, entrance
    )
    SELECT premises_id, inline_outer(areas), entrance.x AS point_x, entrance.y AS point_y FROM matched
"""


def sql_over_views(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    params: Mapping[str, SqlParameterValue | list[SqlParameterValue]] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query`` with its ``:name`` markers bound to ``params``.

    Parameters are bound as literals to prevent SQL injection. Column expressions are rejected for the same reason.
    """
    for name, value in (params or {}).items():
        if not all(
            isinstance(item, SqlParameterValue)
            for item in (value if isinstance(value, list) else [value])
        ):
            raise TypeError(
                f"the value of :{name} must be plain data, not {type(value).__name__}"
            )
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(params or {}))


def run_sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents in grocers' shops per zone from 2010 to 2019."""
    register_time_sql(spark)
    tables = {
        name: load_table(spark, data_dir, name) for name in ("incidents", "zones")
    }
    params = {
        "start": parse_date_arg("01/01/2010"),
        "end": parse_date_arg("12/31/2019"),
        "place": "GROCER'S SHOP",
    }
    return sql_over_views(spark, INCIDENTS_AT_PLACE_SQL, tables, params)


def run_register_spatial_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the district of each premises entrance with a spatial join in SQL."""
    register_spatial_sql(spark)
    premises, areas = load_tables(spark, data_dir, "premises", "areas")
    districts = areas.where("layer = 'district'").select(
        "area_id", "area_code", "rings"
    )
    ShapeIndex.build(districts, for_points=premises).register("districts", premises)
    return sql_over_views(spark, PREMISES_AREAS_SQL, {"premises": premises})
