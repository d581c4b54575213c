"""CSV delivery: untidy headers, broken lines and texts with line breaks."""

import logging

import pytest

from surveil.operators.reshape import standard_names
from surveil.plans.cases import load_csv_forms
from surveil.sources import tables

SCHEMA = "case_id long, city string, age double, seen_at timestamp_ntz, note string"


def write(folder, name, text):
    path = folder / name
    path.write_bytes(text.encode())
    return str(path)


def test_broken_lines_are_set_aside_and_texts_survive(spark, tmp_path, caplog):
    # Made-up deliveries with deliberately broken lines.
    one = write(tmp_path, "one.csv", ' CASE ID,City ,age,SEEN.AT\n1," Bogotá, ""D.C.""\nnorth ",3.5,2020-01-02 03:04:05.123456\n'
                '2,few\n3,x,letters,2020-01-02 00:00:00\n4,NA,,\n5,x,1,2020-01-02 00:00:00,9,9\n6,"",7,\n')
    two = write(tmp_path, "two.csv", "seen_at,extra,CITY,Case.Id\n2021-05-06 07:08:09,?,\\,7\n")
    with caplog.at_level(logging.WARNING):
        lines = tables.read_csv_files(spark, [one, two, str(tmp_path / "absent.csv")], SCHEMA)
    assert "absent.csv" in caplog.text
    rows = {r.case_id: r for r in lines.collect() if r.broken_line is None}
    assert sorted(rows) == [1, 4, 6, 7]
    assert (rows[1].city, rows[1].age, rows[1].seen_at.microsecond, rows[1].file) == (' Bogotá, "D.C."\nnorth ', 3.5, 123456, "one.csv")
    assert (rows[4].city, rows[4].age, rows[4].seen_at) == ("NA", None, None)
    assert rows[6].city is None and rows[7].city == "\\" and rows[7].age is None and rows[7].note is None
    assert sorted(r.broken_line for r in lines.collect() if r.broken_line is not None) == [
        "2,few", "3,x,letters,2020-01-02 00:00:00", "5,x,1,2020-01-02 00:00:00,9,9"]
    assert load_csv_forms(spark, [one, two], SCHEMA).columns == ["case_id", "city", "age", "seen_at", "note"]


def test_columns_that_get_one_name_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="both become 'a_b'"):
        tables.read_csv_files(spark, [write(tmp_path, "x.csv", "a b,A.B\n1,2\n")], "a_b string")
    assert standard_names([" Año.1 ", "x"]) == ["año_1", "x"]


def test_no_files_and_empty_files_give_no_rows(spark, tmp_path):
    assert tables.read_csv_files(spark, [], SCHEMA).count() == 0
    assert tables.read_csv_files(spark, [write(tmp_path, "none.csv", ""), write(tmp_path, "head.csv", "city\n")], SCHEMA).count() == 0


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_many_tasks_share_a_file(spark, tmp_path, end):
    # Made-up texts with line breaks, some longer than several blocks of the file.
    texts = [("x" * (i % 7) + f'{end}"", ,""{end}') * (60 if i % 50 == 9 else i % 3) for i in range(200)]
    path = write(tmp_path, "large.csv", f"case_id,note{end}" + "".join(f'{i},"{t}"{end}' for i, t in enumerate(texts)))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines = tables.read_csv_files(spark, [path], "case_id long, note string")
        assert lines.rdd.getNumPartitions() > 10
        found = {r.case_id: (r.note, r.broken_line) for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert found == {i: (t.replace('""', '"') or None, None) for i, t in enumerate(texts)}


def test_a_text_without_an_end_is_one_broken_line(spark, tmp_path):
    # A made-up delivery whose last text was cut off.
    path = write(tmp_path, "cut.csv", 'case_id,age\n1,2\n2,"3\n3,4\n')
    found = [(r.case_id, r.broken_line) for r in tables.read_csv_files(spark, [path], "case_id long, age double").collect()]
    assert sorted(found, key=str) == [(1, None), (None, '2,"3\n3,4')]


def test_the_starts_of_all_files_are_read_in_one_job(spark, tmp_path):
    context = spark.sparkContext

    def jobs(count):
        paths = [write(tmp_path, f"{count}-{i}.csv", f"case_id,extra {i}\n{i},x\n") for i in range(count)]
        context.setJobGroup(f"headers-{count}", "")
        try:
            found = tables.csv_headers(spark, paths)
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        assert found == {p: ("\n", ("case_id", f"extra_{i}")) for i, p in enumerate(paths)}
        return len(context.statusTracker().getJobIdsForGroup(f"headers-{count}"))

    assert jobs(6) == jobs(2) == 1


def test_headers_after_blank_lines_and_with_any_line_end(spark, tmp_path):
    texts = {"feed": '\n \n"a ""b""",,C.d\n1,2,3\n', "both": "a,b\r\n1,2\r\n", "return": "a,b\r1,2\r", "blank": "\n\n", "none": ""}
    paths = {name: write(tmp_path, name, text) for name, text in texts.items()}
    found = tables.csv_headers(spark, [*paths.values(), str(tmp_path / "absent")])
    assert found == {paths["feed"]: ("\n", ('a_"b"', "", "c_d")), paths["both"]: ("\n", ("a", "b")), paths["return"]: ("\r", ("a", "b"))}


def test_rows_are_named_after_their_file_or_the_folder_of_its_parts(spark, tmp_path):
    paths = []
    for folder, name in (("source_file=Año 1.xls", "part-0.txt"), ("two.csv", "part-1"), ("landing", "source_file=three.csv"), ("landing", "part.csv")):
        (tmp_path / folder).mkdir(exist_ok=True)
        paths.append(write(tmp_path / folder, name, f"case_id\n{len(paths)}\n"))
    lines = tables.read_csv_files(spark, paths, "case_id long")
    assert {r.case_id: r.file for r in lines.collect()} == {0: "Año 1.xls", 1: "two.csv", 2: "three.csv", 3: "part.csv"}
