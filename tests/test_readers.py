"""Edge inputs of the JSON, number and message readers, and plans without company joins."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickerflow.functions import json as J
from tickerflow.functions import numbers as N
from tickerflow.plans import quotes


def test_one_json_document_only(spark):
    # Made-up payloads, some of them deliberately broken.
    texts = {'{"a":1}': True, '{"a":1}]': False, '{"a":1},{"a":2}': False, '{"a":1': False, "": False, ' {"a":[1,2]} ': True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select("t", J.single_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r.t: r.ok for r in found} == texts


def test_number_with_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("1e3",)], "t string")
    assert [r[0] for r in rows.select(N.read_double(F.col("t"))).collect()] == [12.0, None, 1000.0]


@pytest.mark.parametrize("job", [quotes.minute_bars, quotes.spread_stats_daily, quotes.market_breadth,
                                 quotes.top_movers_daily, quotes.daily_symbol_summary, quotes.price_limit_hits,
                                 quotes.order_book_imbalance_daily, quotes.approx_spread_quantiles,
                                 quotes.approx_median_trade_size])
def test_no_company_join_where_no_company_column_is_used(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "companyProfile" not in plan


def test_repeated_json_key_keeps_the_last_value(spark):
    row = spark.createDataFrame([('[{"title": "a", "title": "b"}]',)], "t string")
    assert row.select(J.field(J.single_array(F.col("t")), "$[0].title").alias("title")).first().title == "b"
