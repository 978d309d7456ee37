"""Ranks on tables of many partitions, and supply documents that are not what they should be."""

import datetime

from pyspark.sql import functions as F

from basketry.operators.ranking import global_row_number
from basketry.plans.experiments import parse_supply


def test_every_rank_once_with_extra_columns(spark):
    n = 600_000
    df = spark.range(n).select(
        "id", (F.xxhash64("id") % 1000).alias("measure"), F.rand(3).alias("extra"), F.lit("text").alias("other")
    )
    ranked = global_row_number(df, ["measure", "id"], out="rank", size_out="size", partitions=40)
    blocks = ranked.groupBy(F.floor((F.col("rank") - 1) / 3).alias("block")).count()
    found = ranked.agg(
        F.count("*").alias("rows"), F.countDistinct("rank").alias("ranks"), F.min("rank").alias("least"),
        F.max("rank").alias("most"), F.max("size").alias("size"),
    ).first()
    assert tuple(found) == (n, n, 1, n, n)
    assert blocks.where("count <> 3").count() == 0


# Documents made up for the test; each is read or refused for one reason.
READ = {
    '{"eligible":5,"working":"7","busy":-1,"state":"balanced","capacity_flag":true}': (True, 5, 7, -1, "balanced"),
    ' {"eligible":99999999999,"working":"99999999999","busy":2} ': (None, None, None, 2, None),
    '{"eligible":5.0,"working":"5x","busy":[1],"state":3,"capacity_flag":"true"}': (None,) * 5,
    '{"inner":{"capacity_flag":true,"state":"balanced"},"eligible":null}': (None,) * 5,
    '{"capacity_flag":false,"state":""}': (False, None, None, None, ""),
    "{}": (None,) * 5,
}
REFUSED = [
    '{"eligible":5} junk', "{'eligible':5}", '{"eligible":5}{"eligible":6}', '{"eligible":5},{"eligible":6}',
    '{"eligible":5}] [{}', '{"eligible":5}} {"a":{}', '[{"eligible":5}]', "5", "null", "", '{"eligible":', None,
]


def test_supply_documents(spark):
    at = datetime.datetime(2025, 6, 1)
    texts = [*READ, *REFUSED]
    rows = spark.createDataFrame(
        [(i, at, text) for i, text in enumerate(texts)], "zone_id long, taken_at timestamp_ntz, metrics string"
    )
    typed, refused = parse_supply(rows)
    found = {texts[r.zone_id]: tuple(r)[2:] for r in typed.collect()}
    assert found == READ
    assert {texts[r.zone_id] for r in refused.collect()} == set(REFUSED)
