"""Whole survey rows are moved between tasks only where a result needs it."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ornispark.operators import monitoring, prep, repeats, spatial
from ornispark.sources import csv
from tests.test_semantics import survey


def plan(df):
    return df._jdf.queryExecution().toString()


def test_only_repeated_records_are_compared_for_copies(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4)], "record_id string, n int")
    single, repeated = repeats.split_repeated(rows, ["record_id"])
    assert sorted(r.n for r in single.collect()) == [2, 3, 4] and [r.n for r in repeated.collect()] == [1, 1]
    assert "LeftAnti" in plan(prep.dedupe_rows(rows))
    assert sorted(r.n for r in prep.dedupe_rows(rows).collect()) == [1, 2, 3, 4]


def test_only_repeated_records_are_grouped_to_number_them(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("b", 3)], "record_id string, n int")
    numbered = monitoring.with_occurrence(rows)
    assert "LeftAnti" in plan(numbered)
    assert sorted(tuple(r) for r in numbered.collect()) == [("a", 1, 1), ("a", 1, 2), ("b", 2, 1), ("b", 3, 1)]


def test_rows_already_loaded_are_found_by_fingerprint(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    left = repeats.without(rows, spark.createDataFrame([("b",), ("c",)], "id string"), ["id"])
    assert {r.id for r in left.collect()} == {"a", None}


def test_long_surveys_are_written_as_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 2)
    path = str(tmp_path / "out")
    csv.write_csv(spark.range(5).coalesce(1).withColumn("t", F.lit("x\ny")), path)
    assert len(list((tmp_path / "out").glob("part-*.csv"))) == 3
    assert sorted(tuple(r) for r in csv.read_csv_as_text(spark, path, ["id", "t"]).collect()) == [(str(i), "x\ny") for i in range(5)]


def test_several_tasks_read_a_large_file_unless_values_hold_line_breaks(spark, tmp_path, monkeypatch):
    # made up for the test: quotes and commas in values, a stray quote, and lines that are too short or not numbers
    plain = ['"a ""b"", c",1', "d,2", '"",3', '"e, f"', "g,x", '"""h""",4', "", '"i","5"'] * 20
    files = {"plain": plain, "breaks": [*plain, '"j\nk,l",6', '"m\n""n""",7'], "stray": [*plain, 'o"p,8', "q,9"]}
    schema, read = StructType.fromDDL("t string, n int"), {}
    for name, lines in files.items():
        for end in ("\n", "\r\n"):
            path = tmp_path / f"{name}{len(end)}.csv"
            path.write_bytes(("\ufeff" + end.join(['"t",n', *lines]) + end).encode())
            read[str(path)] = [sorted(map(repr, part.collect())) for part in csv.read_csv(spark, str(path), schema)]
    monkeypatch.setattr(csv, "SHARED_FROM", 1)
    monkeypatch.setitem(read, str(tmp_path), [sorted(row for parts in read.values() for row in parts[i]) for i in (0, 1)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        for path, (good, bad) in read.items():
            rows, rejects = csv.read_csv(spark, path, schema)
            assert sorted(map(repr, rows.collect())) == good and sorted(map(repr, rejects.collect())) == bad
            tasks = rows.select(F.spark_partition_id()).distinct().count()
            assert tasks > 3 if "plain" in path or path == str(tmp_path) else tasks == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_only_visits_with_differing_fields_compare_their_records(spark):
    # made up for the test: the second visit was written down with two times
    rows = survey(spark, [{"point_name": "P1", "time": "06:00"}, {"point_name": "P1", "time": "06:00"},
                          {"point_name": "P2", "time": "07:00"}, {"point_name": "P2", "time": "05:00"}])
    events = monitoring.extract_events(rows)
    assert "LeftAnti" in plan(events)
    assert sorted((r.point_name, r.start_time) for r in events.collect()) == [("P1", "06:00"), ("P2", "07:00")]


def test_rows_stay_in_place_when_their_positions_are_cleaned(spark):
    rows = survey(spark, [{"point_name": "P1", "lat": "31.5", "lon": "35.5", "year": 2019}, {"point_name": "P1", "lat": "31.50001", "lon": "35.5", "year": 2020},
                          {"point_name": "P2", "lat": "31.6", "lon": "35.5"}, {"point_name": "P3"}])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = spatial.clean_point_positions(rows).rows
        assert "SortMergeJoin" not in plan(cleaned)
        found = sorted((r.point_name, r.latitude or 0, r.point_class or "") for r in cleaned.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == [("P1", 31.50001, "auto_corrected"), ("P1", 31.50001, "auto_corrected"), ("P2", 31.6, "unique"), ("P3", 0, "")]
