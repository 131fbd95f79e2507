"""What was known when: revisions of figures, earlier crops and results of a field, and dry spells of a season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.numeric import is_finite_double, utc_date, utc_year
from harvestlake.operators.timelines import DAY_MICROS, YEAR_MICROS, attach_latest, attach_totals

YIELD = "Yield_tons_per_hectare"


def yield_revisions(obs: DataFrame) -> DataFrame:
    """Mean yield per year and crop as it was known on the first day of each month, beside the last known mean.

    Each version of an observation counts from the month after it was loaded until the month after the next one was.
    Versions are added up by those two months before they are spread over the months between, so what is spread
    depends on the calendar and not on the number of observations. Nothing is ever subtracted.
    """
    known = F.add_months(F.trunc(utc_date("loaded_at"), "month"), 1)
    versions = obs.select("obs_id", "loaded_at", "recorded_at", "Crop", YIELD, known.alias("since"))
    until = F.lead("since").over(Window.partitionBy("obs_id").orderBy("loaded_at"))
    periods = (versions.withColumn("until", until).where("until IS NULL OR until > since")
               .where(F.col("recorded_at").isNotNull() & is_finite_double(YIELD))
               .groupBy("since", "until", utc_year("recorded_at").alias("year"), "Crop")
               .agg(F.count("*").alias("n"), F.sum(YIELD).alias("total")))
    last = obs.agg(F.max("loaded_at").alias("loaded_at")).select(known).first()[0]
    last = F.lit(last).cast("date")
    end = F.coalesce(F.add_months("until", -1), last)
    months = periods.select(F.explode(F.sequence("since", end, F.expr("INTERVAL 1 MONTH"))).alias("as_of"), "year", "Crop", "n", "total")
    figures = months.groupBy("as_of", "year", "Crop").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_yield"))
    final = F.max(F.when(F.col("as_of") == last, F.col("mean_yield"))).over(Window.partitionBy("year", "Crop"))
    return figures.withColumn("final_mean_yield", final)


def crop_rotations(obs: DataFrame) -> DataFrame:
    """Mean yield per crop and the crop recorded last on the same field before it was sown (latest versions).

    Crops are compared trimmed and in lower case. Every observation can be a previous one; only those with a season
    of at least a day and a finite yield are counted.
    """
    rows = obs.select("field_id", "obs_id", F.lower(F.trim("Crop")).alias("crop"), F.unix_micros("recorded_at").alias("at"),
                      "Days_to_Harvest", YIELD).where("field_id IS NOT NULL AND at IS NOT NULL AND crop <> ''")
    counted = rows.where((F.col("Days_to_Harvest") >= 1) & is_finite_double(YIELD))
    sown = counted.select("field_id", "crop", YIELD, (F.col("at") - F.col("Days_to_Harvest") * F.lit(DAY_MICROS)).alias("at"))
    entries = rows.select("field_id", "at", F.col("obs_id").alias("id"), F.col("crop").alias("entry"))
    return (attach_latest(sown, entries, ["field_id"], DAY_MICROS)
            .groupBy("crop", F.col("entry").alias("previous_crop"), "field_id").agg(F.count("*").alias("n"), F.sum(YIELD).alias("total"))
            .groupBy("crop", "previous_crop").agg(F.sum("n").alias("n"), F.count("*").alias("n_fields"),
                                                  (F.sum("total") / F.sum("n")).alias("mean_yield")))


def field_histories(obs: DataFrame) -> DataFrame:
    """Each observation with the number and mean of its field's other yields, as known when it was recorded.

    ``obs`` holds all versions. A version adds its yield to its field when it is loaded and takes it away when the
    next one is, so a running total over the field's changes gives what was known at any moment. The version of the
    observation itself that was known by then, if any, is taken off again. The versions of an observation are brought
    together once, in one list, from which both the changes and the moments are read.
    """
    version = F.struct("loaded_at", "field_id", "recorded_at", "Crop", F.when(is_finite_double(YIELD), F.col(YIELD)).alias("total"))
    lists = obs.groupBy("obs_id").agg(F.array_sort(F.collect_set(version)).alias("versions"))
    replaced = lambda i: F.get("versions", i + 1)["loaded_at"]

    def change(at, sign: int):
        return lambda v, i: F.struct(v["field_id"].alias("field_id"), v["Crop"].alias("Crop"), F.unix_micros(at(v, i)).alias("at"),
                                     F.lit(sign).cast("long").alias("n"), (v["total"] * sign).alias("total"))

    changes = (lists.select(F.explode(F.concat(F.transform("versions", change(lambda v, i: v["loaded_at"], 1)),
                                               F.transform("versions", change(lambda v, i: replaced(i), -1)))).alias("change"))
               .select("change.*").where("field_id IS NOT NULL AND total IS NOT NULL AND at IS NOT NULL"))

    now = F.col("latest.recorded_at")
    known = F.filter("versions", lambda v, i: (v["loaded_at"] <= now) & F.coalesce(replaced(i) > now, F.lit(True)))
    own = F.get(known, F.lit(0))
    moments = (lists.withColumn("latest", F.element_at("versions", -1))
               .where("latest.field_id IS NOT NULL AND latest.recorded_at IS NOT NULL").withColumn("own", own)
               .select("obs_id", "latest.field_id", "latest.recorded_at", "latest.Crop", F.unix_micros(now).alias("at"),
                       F.when(F.col("own.field_id") == F.col("latest.field_id"), F.col("own.total")).alias("own_total"),
                       F.coalesce(F.col("own.Crop") == F.col("latest.Crop"), F.lit(False)).alias("own_crop")))
    sums = ["n", "total"]
    by_field = attach_totals(moments, changes.drop("Crop"), ["field_id"], sums, YEAR_MICROS).withColumnsRenamed(
        {"n": "field_n", "total": "field_total"})
    both = attach_totals(by_field, changes.where("Crop IS NOT NULL"), ["field_id", "Crop"], sums, YEAR_MICROS)

    mine = F.col("own_total").isNotNull()
    same = mine & F.col("own_crop")
    off = lambda counted, n, total: (F.col(n) - F.when(counted, 1).otherwise(0),
                                     F.col(total) - F.when(counted, F.col("own_total")).otherwise(0.0))
    (prior_n, prior_total), (crop_n, crop_total) = off(mine, "field_n", "field_total"), off(same, "n", "total")
    return both.select("obs_id", "field_id", "recorded_at", "Crop", prior_n.alias("prior_n"),
                       F.when(prior_n > 0, prior_total / prior_n).alias("prior_mean_yield"), crop_n.alias("prior_crop_n"),
                       F.when(crop_n > 0, crop_total / crop_n).alias("prior_crop_mean_yield"))


def dry_spells(obs: DataFrame, readings: DataFrame, dry_below_mm: float = 1.0) -> DataFrame:
    """Mean yield per crop, irrigation and longest dry spell of the season.

    A region's date is dry if its stations' mean rainfall is below ``dry_below_mm``; one without readings is not.
    Each region has one list with, for every date, the number of dry dates that end there. A season is a stretch of
    that list, and observations of the same season are added up before they meet it.
    """
    stations = (readings.where(F.col("region").isNotNull() & is_finite_double("rainfall_mm"))
                .groupBy("region", utc_date("read_at").alias("date"), "station_code").agg(F.sum("rainfall_mm").alias("rain")))
    dates = stations.groupBy("region", "date").agg((F.round(F.avg("rain"), 6) < dry_below_mm).alias("dry"))
    every = (dates.groupBy("region").agg(F.min("date").alias("first"), F.max("date").alias("last"))
             .select("region", "first", F.explode(F.sequence("first", "last")).alias("date"))
             .join(dates, ["region", "date"], "left"))
    not_dry = F.when(~F.coalesce("dry", F.lit(False)), F.col("date"))
    wet = F.last(not_dry, ignorenulls=True).over(Window.partitionBy("region").orderBy("date"))
    spell = F.datediff("date", F.coalesce(wet, F.date_sub("first", 1)))
    spells = every.select("region", "first", F.struct("date", spell.alias("length")).alias("day")).groupBy("region", "first").agg(
        F.array_sort(F.collect_list("day"))["length"].alias("lengths"))

    days = F.col("Days_to_Harvest")
    seasons = (obs.where(F.col("recorded_at").isNotNull() & F.col("Irrigation_Used").isNotNull() & (days >= 1) & is_finite_double(YIELD))
               .groupBy(F.col("Region").alias("region"), utc_date("recorded_at").alias("harvest"), days.alias("days"), "Crop", "Irrigation_Used")
               .agg(F.count("*").alias("n"), F.sum(YIELD).alias("total")))
    end = F.datediff("harvest", "first") + 1  # the harvest's place in the list, from 1
    inside = seasons.join(spells, "region").withColumn("end", end).where("end >= days AND end <= size(lengths)")
    season = F.slice("lengths", F.col("end") - F.col("days") + 1, F.col("days"))
    longest = F.array_max(F.transform(season, lambda length, i: F.least(length, i + 1)))
    return (inside.select("Crop", "Irrigation_Used", longest.cast("int").alias("dry_days"), "n", "total")
            .groupBy("Crop", "Irrigation_Used", "dry_days").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_yield")))
