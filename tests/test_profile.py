import os

from apiary.config import MEASURES, RANGE_RULES, TrainSettings, settings_from_config
from apiary.operators import quality as q
from apiary.operators.impute import fit_fill_values
from apiary.operators.profile import stored_profile, table_profile


def check(profile, df):
    assert profile.data_version == q.fingerprint(df).first().fingerprint
    assert profile.rows == df.count()
    assert {c: n for c, n in profile.nulls.items() if n} == {r.column_name: r.nulls for r in q.null_profile(df).collect()}
    assert sorted(profile.outside) == sorted(map(tuple, q.range_report(df, RANGE_RULES).collect()))
    fill, expected = profile.fill_values(), fit_fill_values(df, MEASURES)
    assert (fill.gaps, fill.rows, set(fill.values)) == (expected.gaps, expected.rows, set(expected.values))
    assert all(abs(v - expected.values[c]) < 1e-9 for c, v in fill.values.items())


def test_one_pass_equals_separate_reports(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")
    check(table_profile(df, RANGE_RULES, MEASURES), df)
    assert table_profile(df, hashed=False).data_version is None
    empty = df.limit(0)
    assert table_profile(empty, RANGE_RULES, MEASURES).means == dict.fromkeys(MEASURES)


def test_only_new_files_are_read(spark, data_root, scratch):
    df = spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")
    table, store = f"{scratch}/some readings", f"{scratch}/profiles"
    df.repartition(3, "row_id").write.parquet(table)
    check(stored_profile(spark, table, store, RANGE_RULES, MEASURES), df)
    # The rows of known files are not read again: here, one file's are destroyed.
    name = max(f for f in os.listdir(table) if f.endswith(".parquet"))
    facts = os.stat(f"{table}/{name}")
    with open(f"{table}/{name}", "r+b") as f:
        f.seek(4)
        f.write(b"\0" * (facts.st_size // 2))
    os.utime(f"{table}/{name}", ns=(facts.st_atime_ns, facts.st_mtime_ns))
    check(stored_profile(spark, table, store, RANGE_RULES, MEASURES), df)
    df.limit(100).coalesce(1).write.mode("append").parquet(table)
    assert stored_profile(spark, table, store, RANGE_RULES, MEASURES).rows == df.count() + 100


def test_only_configured_rules_are_checked():
    plain = settings_from_config({})
    assert (plain.required_columns, plain.range_rules, plain.report_nulls) == ((), (), False)
    some = settings_from_config({"data": {"validation": {"check_nulls": True, "sensor_ranges": {"x": [1, 2]}}}})
    assert (some.required_columns, some.range_rules, some.report_nulls) == ((), (("x", 1.0, 2.0),), True)
    assert TrainSettings().required_columns and TrainSettings().report_nulls
