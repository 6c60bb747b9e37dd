from pyspark.sql import functions as F

from chartlake.functions.semver import next_number, semver_key


def ordered(spark, versions, loose=False):
    df = spark.createDataFrame([(v,) for v in versions], "v string")
    out = df.select("v", semver_key("v", loose).alias("k")).where("k is not null").orderBy("k").collect()
    return [r.v for r in out]


def test_numeric_parts_compare_as_numbers(spark):
    assert ordered(spark, ["1.10.0", "1.9.0", "1.2.10", "1.2.9"]) == ["1.2.9", "1.2.10", "1.9.0", "1.10.0"]


def test_prerelease_below_release_and_identifier_rules(spark):
    vs = ["1.0.0", "1.0.0-rc.1", "1.0.0-alpha", "1.0.0-alpha.1", "1.0.0-alpha.beta", "1.0.0-beta.2", "1.0.0-beta.11", "1.0.0-1"]
    assert ordered(spark, vs) == [
        "1.0.0-1", "1.0.0-alpha", "1.0.0-alpha.1", "1.0.0-alpha.beta", "1.0.0-beta.2", "1.0.0-beta.11", "1.0.0-rc.1", "1.0.0",
    ]


def test_build_metadata_ignored_and_v_prefix(spark):
    df = spark.createDataFrame([("1.2.3+build.7", "v1.2.3")], "a string, b string")
    r = df.select((semver_key("a") == semver_key("b")).alias("eq")).first()
    assert r.eq is True


def test_strict_rejects_two_parts_loose_accepts(spark):
    df = spark.createDataFrame([("1.0",), ("junk",)], "v string")
    r = df.select(semver_key("v").isNull().alias("strict_null"), semver_key("v", loose=True).isNull().alias("loose_null")).collect()
    assert [(x.strict_null, x.loose_null) for x in r] == [(True, False), (True, True)]
    assert ordered(spark, ["1.0", "0.9.9", "1.0.1"], loose=True) == ["0.9.9", "1.0", "1.0.1"]


def test_null_version_gives_null_key(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(semver_key(F.col("v")).isNull()).first()[0] is True


def test_numbers_of_any_length(spark):
    long = "9" * 45
    vs = [f"1.{long}.0", f"1.1{'0' * 45}.0", f"2.0.0-{long}", f"2.0.0-1{'0' * 45}", "2.0.0"]
    assert ordered(spark, vs[::-1]) == vs
    assert ordered(spark, ["1.002.0", "1.1.0", "1.0.0"]) == ["1.0.0", "1.1.0", "1.002.0"]
    df = spark.createDataFrame([("0",), ("9",), ("1099",), (long,), ("41",)], "v string")
    assert [int(r[0]) for r in df.select(next_number(F.col("v"))).collect()] == [1, 10, 1100, 10**45, 42]
