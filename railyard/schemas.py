"""Declared schemas of the input tables and of the tables the jobs write."""

from pyspark.sql import types as T

STATION_LIST = T.StructType([
    T.StructField("station_id", T.IntegerType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_pos", T.LongType()),
])

FORM_CAPTURES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

ROUTE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("start_id", T.IntegerType()),
    T.StructField("end_id", T.IntegerType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("from_cache", T.BooleanType()),
    T.StructField("timed_out", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

CRAWL_JOURNAL = T.StructType([
    T.StructField("journal_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("logged_at", T.StringType()),
    T.StructField("start_id", T.IntegerType()),
    T.StructField("end_id", T.IntegerType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("source", T.StringType()),
])

# The 21 route columns, in the order the route CSV files carry them.
ROUTE_FIELDS = [
    T.StructField("start_station_id", T.IntegerType()),
    T.StructField("end_station_id", T.IntegerType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("train_no", T.StringType()),
    T.StructField("available_classes", T.StringType()),
    T.StructField("train_ends_at", T.StringType()),
    T.StructField("train_ends_time", T.StringType()),
    T.StructField("your_station", T.StringType()),
    T.StructField("start_arrival_time", T.StringType()),
    T.StructField("start_departure_time", T.StringType()),
    T.StructField("dest_station", T.StringType()),
    T.StructField("dest_time", T.StringType()),
    T.StructField("end_arrival_time", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("train_name", T.StringType()),
    T.StructField("train_type", T.StringType()),
    T.StructField("price_1st_rs", T.DoubleType()),
    T.StructField("price_2nd_rs", T.DoubleType()),
    T.StructField("price_3rd_rs", T.DoubleType()),
    T.StructField("total_distance_km", T.DoubleType()),
]
ROUTE_COLUMNS = [f.name for f in ROUTE_FIELDS]
ROUTE_CSV = T.StructType(ROUTE_FIELDS)

SHARD_ROWS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    *ROUTE_FIELDS,
])

DETAIL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

STOP_ROUTES = T.StructType([
    T.StructField("route_pos", T.LongType()),
    T.StructField("start_id", T.IntegerType()),
    T.StructField("end_id", T.IntegerType()),
])

STOP = T.StructType([
    T.StructField("stop_seq", T.IntegerType()),
    T.StructField("arrival", T.StringType()),
    T.StructField("departure", T.StringType()),
    T.StructField("station", T.StringType()),
])
STOP_LIST = T.ArrayType(STOP)

# Journal CSV written by a route run (one line per processed pair).
JOURNAL_CSV = T.StructType([
    T.StructField("logged_at", T.StringType()),
    T.StructField("start_id", T.IntegerType()),
    T.StructField("end_id", T.IntegerType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("source", T.StringType()),
])

TABLES = {
    "station_list": STATION_LIST,
    "form_captures": FORM_CAPTURES,
    "route_responses": ROUTE_RESPONSES,
    "crawl_journal": CRAWL_JOURNAL,
    "shard_rows": SHARD_ROWS,
    "detail_pages": DETAIL_PAGES,
    "stop_routes": STOP_ROUTES,
}
