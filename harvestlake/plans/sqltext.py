"""Text helpers for the reference SQL kept beside the jobs.

The reference SQL states in plain DuckDB what each job returns, and the
tests compare every job with it. DuckDB rounds doubles on their binary value
and divides by zero to infinity, so these helpers spell out the job's rules.
"""

from __future__ import annotations


def r2(x: str) -> str:
    """Round half away from zero on the shortest decimal text; NaN and infinity pass through."""
    return (f"(CASE WHEN isnan({x}) OR isinf({x}) THEN ({x}) "
            f"ELSE CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END)")


def ratio(a: str, b: str) -> str:
    """a / b as doubles, NULL on a zero divisor."""
    return f"(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0))"


def finite(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite(CAST({x} AS DOUBLE)))"


def utc(ts: str) -> str:
    """A timestamp's UTC wall-clock time."""
    return f"({ts} AT TIME ZONE 'UTC')"


OBSERVATION_COLUMNS_SQL = (
    "obs_id, field_id, Region, Soil_Type, Crop, Rainfall_mm, Temperature_Celsius, Fertilizer_Used, "
    "Irrigation_Used, Weather_Condition, Days_to_Harvest, N, P, K, Soil_Fertility_Index, "
    "Yield_tons_per_hectare, recorded_at, loaded_at, source_file, notes"
)

# The latest version of each observation.
LATEST_OBSERVATIONS_SQL = (
    "(SELECT * FROM field_observations "
    "QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1)"
)

# Each weather reading once, as its earliest arrival.
FIRST_ARRIVALS_SQL = (
    "(SELECT * FROM weather_feed "
    "QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) = 1)"
)

# Rainfall in cm from the rounded mm, the rounded regional mean and the deviation, on stored values.
REGIONAL_RAINFALL_SQL = f"""(
  SELECT *, {r2('Rainfall_cm - Avg_Rainfall')} AS Rainfall_Deviation FROM (
    SELECT *, {r2('avg(Rainfall_cm) OVER (PARTITION BY Region)')} AS Avg_Rainfall FROM (
      SELECT *, {r2(r2('Rainfall_mm') + ' / 10')} AS Rainfall_cm FROM field_observations)))"""

# Regional rainfall plus rounded temperature and the climate stress index.
CLIMATE_STRESS_SQL = f"""(
  SELECT *, {r2('(Rainfall_Deviation * Temperature_C) / nullif(CAST(Days_to_Harvest AS DOUBLE), 0)')}
         AS Climate_Stress_Index FROM (
    SELECT *, {r2('Temperature_Celsius')} AS Temperature_C FROM {REGIONAL_RAINFALL_SQL}))"""


def observation_select(replace: dict[str, str] | None = None, rename: dict[str, str] | None = None,
                       drop: tuple[str, ...] = ()) -> str:
    """The 20 observation columns in order, some replaced by expressions or renamed."""
    replace = replace or {}
    rename = rename or {}
    out = []
    for c in OBSERVATION_COLUMNS_SQL.split(", "):
        if c in drop:
            continue
        name = rename.get(c, c)
        out.append(f"{replace[c]} AS {name}" if c in replace else (f"{c} AS {name}" if name != c else c))
    return ", ".join(out)


def impute_expr(column: str, integer: bool, table: str = "field_observations") -> str:
    """NULLs filled with the whole-table mean; integer columns truncate the mean toward zero."""
    mean = f"(SELECT avg({column}) FROM {table})"
    if integer:
        mean = f"CAST(trunc({mean}) AS INTEGER)"
    return f"coalesce({column}, {mean})"


MEASURE_IS_INTEGER = {
    "Rainfall_mm": False, "Temperature_Celsius": False, "Days_to_Harvest": True, "N": True, "P": True,
    "K": True, "Soil_Fertility_Index": False, "Yield_tons_per_hectare": False,
}


def silver_sql(with_rainfall: bool = True) -> str:
    """The silver rules in SQL: imputation, rounding, flags, regional features, ratios, indicators, stress."""
    imputed = observation_select({c: impute_expr(c, integer) for c, integer in MEASURE_IS_INTEGER.items()})
    rain = f"{r2('Rainfall_mm')} AS Rainfall_mm, " if with_rainfall else ""
    base = (
        "SELECT obs_id, field_id, Region, Soil_Type, Crop, " + rain
        + f"{r2('Temperature_Celsius')} AS Temperature_C, CAST(Fertilizer_Used AS INTEGER) AS Fertilizer_Used, "
        "CAST(Irrigation_Used AS INTEGER) AS Irrigation_Used, Weather_Condition, Days_to_Harvest, N, P, K, "
        f"{r2('CAST(CAST(N AS BIGINT) + P + K AS DOUBLE) / 3')} AS Soil_Fertility_Index, Yield_tons_per_hectare, "
        f"recorded_at, loaded_at, source_file, notes FROM (SELECT {imputed} FROM field_observations)"
    )
    if with_rainfall:
        base = f"SELECT *, {r2('Rainfall_mm / 10')} AS Rainfall_cm FROM ({base})"
        base = f"SELECT *, {r2('avg(Rainfall_cm) OVER (PARTITION BY Region)')} AS Avg_Rainfall FROM ({base})"
        base = f"SELECT *, {r2('Rainfall_cm - Avg_Rainfall')} AS Rainfall_Deviation FROM ({base})"
    base = (f"SELECT *, {r2(ratio('N', 'P'))} AS N_to_P, {r2(ratio('P', 'K'))} AS P_to_K, "
            f"{r2(ratio('N', 'K'))} AS N_to_K, Fertilizer_Used + Irrigation_Used AS Support_Level, "
            "CASE WHEN Weather_Condition = 'Sunny' THEN 1 ELSE 0 END AS Weather_Sunny, "
            "CASE WHEN Weather_Condition = 'Rainy' THEN 1 ELSE 0 END AS Weather_Rainy, "
            f"CASE WHEN Weather_Condition = 'Cloudy' THEN 1 ELSE 0 END AS Weather_Cloudy FROM ({base})")
    if with_rainfall:
        stress = r2("(Rainfall_Deviation * Temperature_C) / nullif(CAST(Days_to_Harvest AS DOUBLE), 0)")
        base = f"SELECT *, {stress} AS Climate_Stress_Index FROM ({base})"
    return base


# Silver as read back from its Crop=/Region= folders.
SILVER_READBACK_SQL = (
    "SELECT * EXCLUDE (Crop, Region), nullif(Crop, '') AS Crop, nullif(Region, '') AS Region "
    f"FROM ({silver_sql(True)})"
)

GOLD_SQL = (
    "SELECT Region, Crop, Soil_Type, Days_to_Harvest, Rainfall_cm, Temperature_C, Yield_tons_per_hectare, "
    "Rainfall_Deviation, Soil_Fertility_Index, N_to_P, P_to_K, N_to_K, Support_Level, Weather_Sunny, "
    f"Weather_Rainy, Weather_Cloudy, Climate_Stress_Index FROM ({SILVER_READBACK_SQL})"
)


# ---------------------------------------------------------------- landing files

_QUOTED = '"((?:[^"]|"")*)(?:"|$)'
_FIELDS = (f"list_transform(regexp_extract_all(',' || {{t}}, ',((?:[^\",]|{_QUOTED})*)', 1), "
           f"lambda f: replace(regexp_replace(f, '{_QUOTED}', '\\1', 'g'), '\"\"', '\"'))")

LANDING_TYPES = [
    ("obs_id", "BIGINT"), ("Region", "VARCHAR"), ("Soil_Type", "VARCHAR"), ("Crop", "VARCHAR"),
    ("Rainfall_mm", "DOUBLE"), ("Temperature_Celsius", "DOUBLE"), ("Fertilizer_Used", "BOOLEAN"),
    ("Irrigation_Used", "BOOLEAN"), ("Weather_Condition", "VARCHAR"), ("Days_to_Harvest", "INTEGER"),
    ("N", "INTEGER"), ("P", "INTEGER"), ("K", "INTEGER"), ("Soil_Fertility_Index", "DOUBLE"),
    ("Yield_tons_per_hectare", "DOUBLE"), ("Farm_Notes", "VARCHAR"),
]


def _landing_text(name: str) -> str:
    v = f"fields[list_position(header, '{name}')]"
    return f"(CASE WHEN list_position(header, '{name}') > 0 AND {v} NOT IN ('', 'NA') THEN {v} END)"


def landing_parse(text: str, dtype: str) -> str:
    if dtype in ("BIGINT", "INTEGER"):
        return (f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.0*)?') "
                f"THEN TRY_CAST(regexp_replace({text}, '\\.0*$', '') AS {dtype}) END)")
    if dtype == "DOUBLE":
        return (f"(CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({text} AS DOUBLE) END)")
    if dtype == "BOOLEAN":
        w = f"lower(trim({text}, ' '))"
        return (f"(CASE WHEN {w} IN ('true', 't', 'yes', 'y', '1') THEN true "
                f"WHEN {w} IN ('false', 'f', 'no', 'n', '0') THEN false END)")
    return text


# One row per landing file with its header names (line 1, byte-order mark dropped).
LANDING_HEADERS_SQL = f"""(
  SELECT file_name, any_value(header) AS header FROM (
    SELECT file_name,
           {_FIELDS.format(t="regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')")} AS header
    FROM csv_drops WHERE line_no = 1) GROUP BY file_name)"""

BLANK_SQL = "regexp_full_match(regexp_replace(line, '\\r$', ''), '\\s*')"

# Data lines bound to their file's header: file_name, line_no, line, fields, header, missing_required.
LANDING_BOUND_SQL = f"""(
  SELECT l.*, h.header,
         list_filter(['N', 'P', 'K', 'Soil_Fertility_Index'], lambda c: NOT list_contains(h.header, c))
           AS missing_required
  FROM (SELECT file_name, line_no, line, {_FIELDS.format(t="regexp_replace(line, '\\r$', '')")} AS fields
        FROM csv_drops WHERE line_no > 1 AND NOT {BLANK_SQL}) l
  JOIN {LANDING_HEADERS_SQL} h USING (file_name))"""

LANDING_ROWS_SQL = "(SELECT " + ", ".join(
    f"{landing_parse(_landing_text(n), t)} AS {n}" for n, t in LANDING_TYPES
) + f", file_name, CAST(line_no AS INTEGER) AS line_no, missing_required FROM {LANDING_BOUND_SQL})"


def gold_from(source: str, table: str) -> str:
    """Gold columns of the silver rules applied to ``source`` (imputation means taken over ``table``)."""
    imp = {c: impute_expr(c, integer, table) for c, integer in MEASURE_IS_INTEGER.items()}
    base = (f"SELECT Region, Crop, Soil_Type, Weather_Condition, " + ", ".join(f"{v} AS {c}" for c, v in imp.items())
            + f", Fertilizer_Used, Irrigation_Used FROM {source}")
    base = (f"SELECT *, {r2('Rainfall_mm')} AS Rainfall_r, {r2(r2('Rainfall_mm') + ' / 10')} AS Rainfall_cm, "
            f"{r2('Temperature_Celsius')} AS Temperature_C FROM ({base})")
    base = f"SELECT *, {r2('avg(Rainfall_cm) OVER (PARTITION BY Region)')} AS Avg_Rainfall FROM ({base})"
    base = f"SELECT *, {r2('Rainfall_cm - Avg_Rainfall')} AS Rainfall_Deviation FROM ({base})"
    stress = r2("(Rainfall_Deviation * Temperature_C) / nullif(CAST(Days_to_Harvest AS DOUBLE), 0)")
    return (
        "SELECT nullif(Region, '') AS Region, nullif(Crop, '') AS Crop, Soil_Type, Days_to_Harvest, Rainfall_cm, "
        "Temperature_C, Yield_tons_per_hectare, Rainfall_Deviation, "
        f"{r2('CAST(CAST(N AS BIGINT) + P + K AS DOUBLE) / 3')} AS Soil_Fertility_Index, "
        f"{r2(ratio('N', 'P'))} AS N_to_P, {r2(ratio('P', 'K'))} AS P_to_K, {r2(ratio('N', 'K'))} AS N_to_K, "
        "CAST(Fertilizer_Used AS INTEGER) + CAST(Irrigation_Used AS INTEGER) AS Support_Level, "
        "CASE WHEN Weather_Condition = 'Sunny' THEN 1 ELSE 0 END AS Weather_Sunny, "
        "CASE WHEN Weather_Condition = 'Rainy' THEN 1 ELSE 0 END AS Weather_Rainy, "
        "CASE WHEN Weather_Condition = 'Cloudy' THEN 1 ELSE 0 END AS Weather_Cloudy, "
        f"{stress} AS Climate_Stress_Index FROM ({base})"
    )


LANDING_COLUMNS_SQL = ", ".join(n for n, _ in LANDING_TYPES) + ", file_name, line_no"

LANDING_BAD_VALUE_SQL = " OR ".join(
    f"({_landing_text(n)} IS NOT NULL AND {landing_parse(_landing_text(n), t)} IS NULL)"
    for n, t in LANDING_TYPES if t != "VARCHAR"
)

EXPECTED_HEADER_SQL = ("['Region', 'Soil_Type', 'Crop', 'Rainfall_mm', 'Temperature_Celsius', 'Fertilizer_Used', "
                       "'Irrigation_Used', 'Weather_Condition', 'Days_to_Harvest', 'N', 'P', 'K', "
                       "'Soil_Fertility_Index', 'Yield_tons_per_hectare']")
