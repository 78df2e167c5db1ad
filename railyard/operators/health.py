"""How many captured pages still yield each field, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from railyard.operators.extract import route_mentions
from railyard.operators.outcomes import with_outcome
from railyard.schemas import ROUTE_COLUMNS

#: Route columns that come from the request and not from the page.
ASKED_FOR = ["start_station_id", "end_station_id", "start_station_name", "end_station_name"]
PAGE_FIELDS = [c for c in ROUTE_COLUMNS if c not in (*ASKED_FOR, "train_no")]


def extraction_health(responses: DataFrame, stations: DataFrame, max_drop: float = 0.1) -> DataFrame:
    """Per UTC day and field, the share that was found, and an alarm when it falls below that of the week before.

    ``train_no`` counts pages that show a train; the other fields count the
    trains that show them.  A sudden drop means that the site's layout has changed.
    """
    day = F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone()))
    pages = with_outcome(responses).where(F.col("parse") & F.col("body").isNotNull()).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n_pages"))
    trains = route_mentions(responses, stations, "fetched_at").groupBy(day.alias("_day")).agg(
        F.count_if(F.col("train_pos") == 0).alias("train_no"), F.count(F.lit(1)).alias("n_trains"), *[F.count(c).alias(c) for c in PAGE_FIELDS])
    days = pages.join(trains, F.col("day").eqNullSafe(F.col("_day")), "left")

    def found(field: str, total: str):
        return F.struct(F.lit(field).alias("field"), F.coalesce(total, F.lit(0)).alias("total"), F.coalesce(field, F.lit(0)).alias("filled"))

    fields = days.select("day", F.inline(F.array(found("train_no", "n_pages"), *[found(c, "n_trains") for c in PAGE_FIELDS])))
    week = Window.partitionBy("field").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    usual = F.try_divide(F.sum("filled").over(week), F.sum("total").over(week))
    shares = fields.select("*", F.try_divide("filled", "total").alias("share"), usual.alias("usual_share"))
    return shares.withColumn("alarm", F.coalesce(F.col("usual_share") - F.col("share") > max_drop, F.lit(False)))
