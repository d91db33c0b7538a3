"""Hand-worked cases for name parsing, JSON decoding and numeric coercion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taskcast.functions.names import group_key, has_prefix, project_of, step_of
from taskcast.functions.numeric import completion_seconds, whole_seconds
from taskcast.plans.features import numeric_sql
from taskcast.functions.params import decode_parameters, extract_parameters


def test_project_and_step(spark):
    names = [
        ("mc16.1.p.simul.e1", "mc16", "simul"),
        ("mc16.1.p.simul", "mc16", None),
        ("mc16", None, None),
        (".a.b..c", "", ""),
        ("p..x.step.e1", "p", "step"),
        ("p.n.x..e1", "p", ""),
        ("data18µ.1.x.reco.r1.extra.dots", "data18µ", "reco"),
        (None, None, None),
    ]
    df = spark.createDataFrame([(n,) for n, _, _ in names], "n string")
    got = df.select("n", project_of("n").alias("p"), step_of("n").alias("s")).collect()
    assert [(r.n, r.p, r.s) for r in got] == names


def test_prefix_and_group_key(spark):
    df = spark.createDataFrame(
        [("mc1", "a", None, "g"), ("data", None, None, None), ("MC1", "x", "y", "z"), (None, "p", "s", "w")],
        "n string, p string, s string, w string",
    )
    rows = df.select(
        F.coalesce(has_prefix("n", ("data", "mc")), F.lit(False)).alias("ok"),
        group_key("p", "s", "w").alias("k"),
    ).collect()
    assert [r.ok for r in rows] == [True, True, False, False]
    assert [r.k for r in rows] == ["a.None.g", "None.None.None", "x.y.z", "p.s.w"]


def test_json_values_are_text(spark):
    # Made-up parameter texts covering numbers, escapes, nesting and broken JSON.
    texts = [
        '{"coreCount": 8, "ramCount": 2000.5, "userName": "b\\u00fcrger", "site": [1, 2]}',
        '{"ramCount": null, "ramUnit": "None"}',
        "null",
        "",
        '{"taskName":',
        "[1, 2]",
        None,
        '{"userName": "x"} trailing',
        '{"userName": "x"}]',
        '{"userName": "x"}{"ramUnit": 1}',
        '{"userName": "x"}, {"ramUnit": 1}',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    keys = (("corecount", "coreCount"), ("ramcount", "ramCount"), ("username", "userName"),
            ("ramunit", "ramUnit"), ("site", "site"))
    rows = df.select(*extract_parameters(decode_parameters("t"), keys)).collect()
    assert tuple(rows[0]) == ("8", "2000.5", "bürger", None, "[1,2]")
    assert tuple(rows[1]) == (None, None, None, "None", None)
    for r in rows[2:]:
        assert tuple(r) == (None,) * 5


def test_numeric_coercion(spark):
    df = spark.createDataFrame([(None,), ("None",), ("2000",), ("2000.5",), ("1e3",)], "ramcount string")
    got = [r[0] for r in df.select(F.expr(numeric_sql("ramcount"))).collect()]
    assert got == [0.0, 0.0, 2000.0, 2000.5, 1000.0]


@pytest.mark.parametrize("text", ["lots", "NaN", "Infinity", "5d", "0x10p1", ""])
def test_numeric_coercion_names_column_and_value(spark, text):
    df = spark.createDataFrame([(text,)], "ramcount string")
    with pytest.raises(Exception, match=f"ramcount.*{text}"):
        df.select(F.expr(numeric_sql("ramcount"))).collect()


def test_completion_seconds_and_whole_seconds(spark):
    df = spark.createDataFrame([(1706745600000, 3600999.9, 37.9999999999, -1.9)], "s long, p double, x double, y double")
    r = df.select(
        completion_seconds("s", "p").alias("eta"),
        whole_seconds(F.col("x")).alias("a"),
        whole_seconds(F.col("y")).alias("b"),
    ).first()
    assert (r.eta, r.a, r.b) == (1706749200, 38, -1)


def test_recommended_settings_scale_with_input():
    from taskcast.settings import recommended_settings

    small = recommended_settings(10 * 1024**2, cores=8)
    big = recommended_settings(100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
