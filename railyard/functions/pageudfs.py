"""UDFs over whole pages, wrapping ``htmltree``.

Each UDF maps an HTML string to one nested value; Spark then explodes the
arrays with JVM generators.  Cards and tables, which a crawl's many pages go
through, are read by plain UDFs: their workers hold a hundred pages at a time,
not the ten thousand of an Arrow batch.  Only pages that need the
nested parse reach these functions (filters run before them).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udf

from railyard.functions import htmltree

_S = T.StringType()
OPTIONS = T.ArrayType(T.StructType([T.StructField("value", _S), T.StructField("label", _S)]))
CARDS = T.ArrayType(T.StructType([T.StructField("train_no", _S), T.StructField("href", _S)]))
TABLE = T.StructType([
    T.StructField("usable", T.BooleanType()),
    T.StructField("rows", T.ArrayType(T.ArrayType(_S))),
])


@pandas_udf(OPTIONS)
def options_udf(html: pd.Series) -> pd.Series:
    return html.map(
        lambda h: [{"value": v, "label": l} for v, l in htmltree.select_options(h)] if h is not None else []
    )


@udf(CARDS, useArrow=False)
def cards_udf(html):
    return htmltree.train_cards(html) if html is not None else []


@udf(TABLE, useArrow=False)
def table_udf(html):
    return htmltree.first_table_rows(html) if html is not None else (False, [])
