"""Streaming jobs on a few forms built here (made up for the test), landed
in three files and processed in two runs with a stop in between."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from surveil.streaming import forms


def _form(nid, cid, unit, onset, notified, received, cohort=210):
    row = {c.split()[0]: None for c in forms.NOTICE_SCHEMA.split(", ")}
    row.update(notice_id=nid, consecutive=cid, cod_mun_n=unit, ini_sin=onset, fec_not=notified,
               received_at=received, cod_eve=cohort, source_file=f"Datos_2020_{cohort}.xlsx",
               src_row=nid, ano=2020)
    return row


def _land(spark, landing, rows, seq):
    os.makedirs(landing, exist_ok=True)
    df = spark.createDataFrame([tuple(r.values()) for r in rows], forms.NOTICE_SCHEMA)
    tmp = tempfile.mkdtemp(prefix="forms-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    dst = os.path.join(landing, f"forms-{seq:03d}.parquet")
    os.replace(os.path.join(tmp, part), dst)
    stamp = time.time() - 1000 + seq
    os.utime(dst, (stamp, stamp))


T = dt.datetime(2020, 3, 1, 8, 0, 0)


def test_alerts_first_received_and_weekly_counts(spark):
    root = tempfile.mkdtemp(prefix="streams-")
    landing = os.path.join(root, "landing")
    wave1 = [
        _form(1, "a", "05001", "2020-03-02", "2020-03-03", T),
        _form(2, "b", "5001.0", "02/03/2020", "2020-03-04", T + dt.timedelta(hours=1)),
        _form(3, None, "05001", "2020-03-05", "2020-03-05", T + dt.timedelta(hours=2)),  # no case id
        _form(4, "c", "05001", "SIN DATO", "", T + dt.timedelta(hours=3)),  # no readable date
    ]
    wave2 = [
        _form(6, "a", "05001", "2020-03-06", "2020-03-06", T + dt.timedelta(hours=5), 220),
        _form(5, "d", "05001", "2020-03-07", "2020-03-07", T + dt.timedelta(hours=5)),
        _form(7, "e", "05001", "2019-12-30", "2020-01-01", dt.datetime(2020, 6, 1)),  # 152 days late
    ]
    limits = spark.createDataFrame([("05001", 2020, 3, 2.5)], "cod_mpio string, ano int, mes int, umbral_exceso double")

    def run_all():
        forms.outbreak_arrivals(spark, landing, os.path.join(root, "alerts"), os.path.join(root, "ck_a"))
        forms.first_received(spark, landing, os.path.join(root, "first"), os.path.join(root, "ck_f"))
        forms.weekly_counts(spark, landing, os.path.join(root, "weekly"), os.path.join(root, "late"),
                            os.path.join(root, "ck_w"))

    _land(spark, landing, wave1, 0)
    run_all()
    _land(spark, landing, wave2, 1)
    run_all()
    run_all()  # nothing new: the results must not change

    alerts = forms.alert_table(spark, os.path.join(root, "alerts"), limits).collect()
    assert len(alerts) == 1
    # forms 1, 2 count; form 3 has no id, form 4 no date; 5 (notice 5 before 6 at the same time) is the third
    assert alerts[0].alert_at == T + dt.timedelta(hours=5)
    assert alerts[0].final_count == 4

    first = {r.consecutive: r.notice_id for r in forms.first_received_table(spark, os.path.join(root, "first")).collect()}
    assert first == {"a": 1, "b": 2, "c": 4, "d": 5, "e": 7}

    weekly = forms.weekly_count_table(spark, os.path.join(root, "weekly"))
    rows = {(r.unit_code, r.week_start): (r.n, r.n_severe) for r in weekly.collect()}
    assert rows == {("05001", dt.datetime(2020, 3, 2)): (5, 1)}
    late = spark.read.parquet(os.path.join(root, "late")).collect()
    assert [r.notice_id for r in late] == [7] and late[0].lateness_days > 60


def test_ingest_keeps_each_form_once(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    landing = os.path.join(root, "landing")
    rows = [_form(i, f"id{i}", "05001", "2020-03-02" if i % 3 else "junk", None if i % 3 == 0 else "2020-03-03",
                  T + dt.timedelta(minutes=i)) for i in range(1, 13)]
    for k in range(3):
        _land(spark, landing, rows[4 * k:4 * k + 4], k)
        forms.ingest_cases(spark, landing, os.path.join(root, "cases"), os.path.join(root, "q"),
                           os.path.join(root, "ck"), max_files_per_trigger=1)
    cases = forms.ingested_cases(spark, os.path.join(root, "cases"))
    assert sorted(r.notice_id for r in cases.select("notice_id").collect()) == [i for i in range(1, 13) if i % 3]
    quarantine = spark.read.parquet(os.path.join(root, "q"))
    assert sorted(r.notice_id for r in quarantine.collect()) == [3, 6, 9, 12]
    assert cases.filter(F.col("unit_code") != "05001").count() == 0


def test_alert_of_a_busy_month_across_restarts_and_out_of_order(spark):
    root = tempfile.mkdtemp(prefix="busy-")
    landing = os.path.join(root, "landing")
    rows = [_form(i, f"id{i}", "05001", "2020-03-02", "2020-03-03", T + dt.timedelta(seconds=7 * i)) for i in range(3000)]
    limits = spark.createDataFrame([("05001", 2020, 3, 1200.5)], "cod_mpio string, ano int, mes int, umbral_exceso double")
    for seq, part in enumerate((rows[1::2], rows[::2])):
        _land(spark, landing, part, seq)
        forms.outbreak_arrivals(spark, landing, os.path.join(root, "alerts"), os.path.join(root, "ck"))
    (alert,) = forms.alert_table(spark, os.path.join(root, "alerts"), limits).collect()
    assert (alert.alert_at, alert.final_count) == (T + dt.timedelta(seconds=7 * 1200), 3000)


def test_weekly_counts_read_and_keep_only_what_they_need(spark, capsys):
    landing = os.path.join(tempfile.mkdtemp(prefix="weekly-"), "landing")
    _land(spark, landing, [
        _form(1, "a", "05001", None, "2020-03-03", T),
        _form(2, None, None, "SIN DATO", " 04/03/2020 ", T),
        _form(3, "c", "05001", "2020-03-02", None, T),
        _form(4, "d", "05001", "2020-03-02", "2020-02-30", T),
        _form(1, "a", "05001", None, "2020-03-03", T),
    ], 0)
    notified = forms.notified_forms(spark.read.parquet(landing))
    assert sorted((r.notice_id, r.unit_code) for r in notified.collect()) == [(1, "05001"), (1, "05001"), (2, None)]
    notified.explain()
    (read,) = [line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line]
    assert read.split("ReadSchema: ")[1] == "struct<notice_id:bigint,cod_eve:int,cod_mun_n:string,fec_not:string,received_at:timestamp_ntz>"
