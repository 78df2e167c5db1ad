"""Stop collection for chosen station pairs: result page -> cards -> detail pages -> stops.

Only the pages that matter are parsed with the nested HTML reader: the result
page chosen per listed pair (decided from JVM-side text first), and the detail
pages those cards link to (a semi join on URL before the parse).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from railyard.operators import stops as S
from railyard.operators.extract import usable_result_flag, with_page_text
from railyard.operators.outcomes import as_timestamp, with_outcome
from railyard.schemas import STOP_LIST
from railyard.session import cut_lineage


def chosen_result_pages(responses: DataFrame, routes: DataFrame, as_of) -> DataFrame:
    """Per listed pair: its latest usable ok result page at or before ``as_of``."""
    pairs = routes.select("start_id", "end_id").distinct()
    r = with_outcome(responses.join(pairs, ["start_id", "end_id"], "left_semi"))
    r = r.filter(F.col("parse") & F.col("body").isNotNull() & (F.col("fetched_at") <= as_timestamp(as_of)))
    r = with_page_text(r.select("response_id", "start_id", "end_id", "fetched_at", "body"))
    # Usability is decided inside the aggregate rather than by a filter, so the
    # optimizer cannot move the text work below the pair semi join.
    usable = usable_result_flag(F.col("text"))
    best = F.max_by(F.when(usable, F.col("response_id")), F.when(usable, F.struct("fetched_at", "response_id")))
    chosen = r.groupBy("start_id", "end_id").agg(best.alias("response_id"))
    return chosen.filter(F.col("response_id").isNotNull())


def build_stops(routes: DataFrame, responses: DataFrame, details: DataFrame, as_of) -> DataFrame:
    """Per train: the stop list of its last non-empty capture by (route_pos, card_pos)."""
    # Small intermediates (one row per listed pair, per card, per linked page)
    # are written to the checkpoint folder once instead of being recomputed
    # for each of their uses.
    chosen = cut_lineage(chosen_result_pages(responses, routes, as_of))
    pages = S.card_pages(
        responses.join(chosen.select("response_id"), "response_id", "left_semi"),
        check_usable=False,
    )
    cards = S.train_cards(pages.drop("start_id", "end_id", "fetched_at"))
    cards = cut_lineage(cards.withColumn("link", S.resolve_url(F.col("url"), F.col("href"))))
    linked_urls = cards.select(F.col("link").alias("url")).filter(F.col("url").isNotNull()).distinct()
    parsed = cut_lineage(S.parsed_details(details.join(linked_urls, "url", "left_semi")))
    caps = S.capture_by_url(parsed, as_of, usable_only=True)
    lists = S.stop_arrays(parsed).select("page_id", "stops")
    per_card = (
        cards.join(caps.withColumnRenamed("url", "link"), "link", "left")
        .join(lists, "page_id", "left")
        .join(chosen, "response_id")
        .join(routes.select("route_pos", "start_id", "end_id"), ["start_id", "end_id"])
        .select("train_no", "route_pos", "card_pos",
                F.coalesce("stops", F.array().cast(STOP_LIST)).alias("stops"))
    )
    best = F.max_by(F.struct("route_pos", "card_pos", "stops"), F.struct("route_pos", "card_pos"))
    return per_card.filter(F.size("stops") > 0).groupBy("train_no").agg(best.alias("b")).select(
        "train_no", F.col("b.route_pos").cast("long").alias("route_pos"),
        F.col("b.card_pos").alias("card_pos"), F.col("b.stops").alias("stops"),
    )
