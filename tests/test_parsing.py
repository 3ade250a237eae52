"""Track-line and label-row parsing on small invented rows, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from wayfare.schemas import LABEL_ROWS, TRACK_LINES
from wayfare.sources import labels, tracks

ROOT = "/data/gps logs/Data"
LANDED = dt.datetime(2020, 1, 5, tzinfo=dt.timezone.utc)
HEADER = ["Geolife trajectory", "WGS 84", "Altitude is in Feet", "Reserved 3",
          "0,2,255,My Track,0,0,2,8421376", "0"]


def _file(path, body, crlf=False):
    end = "\r" if crlf else ""
    return [(path, i + 1, v + end, LANDED) for i, v in enumerate(HEADER + body)]


def test_classification(spark):
    ok = "39.9,116.3,0,492,39745.1,2008-10-24,02:53:04"
    rows = (
        _file(f"{ROOT}/007/Trajectory/20081024025304.plt", [
            ok,
            "39.9,116.3,0,-777,39745.2,2008-10-24,02:53:05,extra,fields",
            "  39.9,116.3,0,5,39745.3,2008-10-24,02:53:06  ",
            "",
            "39.9,116.3,0,5",                                # too short
            "39.9,11a.3,0,5,39745.3,2008-10-24,02:53:07",    # letter in a number
            "39.9,116.3,0,5,39745.3,2008-10-24,25:53:07",    # impossible hour
            "39.9;116.3;0;5;39745.3;2008-10-24;02:53:07",    # semicolons
            "0,0,0,0,0,2008-10-24,02:53:08",                 # cold start stays
        ], crlf=True)
        + _file(f"{ROOT}/008/Trajectory/20081024025304 (1).plt", [ok])
        + _file(f"{ROOT}/009/Trajectory/header_only.plt", [])
        + _file("/Trajectory/20081024025304.plt", [ok])  # no folder before Trajectory
    )
    lines = spark.createDataFrame(rows, TRACK_LINES)
    c = {("/".join(r["file_path"].split("/")[-3:-2]) + "/" + r["file_path"].split("/")[-1], r["line_no"]): r
         for r in tracks.classify_track_lines(lines).collect()}
    f7 = "007/20081024025304.plt"
    kinds = [c[(f7, n)]["kind"] for n in range(1, 16)]
    assert kinds == ["header"] * 6 + ["point", "point", "point", "blank", "reject", "reject", "reject",
                                      "reject", "point"]
    p = c[(f7, 8)]
    assert p["altitude_ft"] is None and p["seq"] == 1 and p["user_id"] == "007"
    assert c[(f7, 7)]["altitude_ft"] == 492.0 and c[(f7, 7)]["day_serial"] == 39745.1
    assert c[(f7, 11)]["reason"].startswith("fewer")
    assert "decimal" in c[(f7, 12)]["reason"]
    assert "time" in c[(f7, 13)]["reason"]
    copy = [r for r in c.values() if r["kind"] == "point" and r["user_id"] == "008"]
    assert [r["traj_id"] for r in copy] == ["20081024025304 (1)"]
    assert not [r for r in c.values() if r["user_id"] == "009" and r["kind"] != "header"]
    bad_path = [r for r in c.values() if r["file_path"].startswith("/Trajectory") and r["line_no"] == 7]
    assert bad_path[0]["kind"] == "reject" and "id" in bad_path[0]["reason"]
    summary = {r["user_id"]: r for r in tracks.track_file_summary(lines).collect()}
    s7 = summary["007"]
    assert (s7["n_lines"], s7["n_points"], s7["n_rejected"], s7["n_blank"], s7["crlf"]) == (15, 4, 4, 1, True)
    assert summary["009"]["first_fix"] is None and summary["009"]["n_lines"] == 6


def test_point_time_is_utc_in_any_session_zone(spark):
    lines = spark.createDataFrame(_file(f"{ROOT}/007/Trajectory/t.plt", [
        "39.9,116.3,0,492,39745.1,2008-03-09,02:30:00"]), TRACK_LINES)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        secs = tracks.parse_track_points(lines).select(F.unix_seconds("timestamp")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert secs == int(dt.datetime(2008, 3, 9, 2, 30, tzinfo=dt.timezone.utc).timestamp())


def test_labels(spark):
    rows = [
        (f"{ROOT}/007/labels.txt", "2008/10/24 02:00:00", "2008/10/24 03:00:00", "taxi"),
        (f"{ROOT}/007/labels.txt", "2008/10/24 02:00:00", "2008/10/24 03:00:00", "Taxi"),
        (f"{ROOT}/007/labels.txt", "2008/10/24 04:00:00", "2008/10/24 03:00:00", "walk "),  # reversed, kept
        (f"{ROOT}/007/labels.txt", "2008/10/24 04:00:00", "2008/10/24 04:00:00", None),     # empty, kept
        (f"{ROOT}/007/labels.txt", "2008/10/24 25:00:00", "2008/10/24 26:00:00", "bus"),    # impossible hour
        (f"{ROOT}/007/labels.txt", "2008/10/24 02:00:00", None, "bus"),                     # no end
        (f"{ROOT}/labels.txt", "2008/10/24 02:00:00", "2008/10/24 03:00:00", "bus"),        # no user folder
    ]
    df = spark.createDataFrame(rows, LABEL_ROWS)
    iv = labels.parse_label_intervals(df).collect()
    assert sorted([r["mode"] for r in iv], key=str) == ["None", "Taxi", "car", "walk "] or \
        sorted([str(r["mode"]) for r in iv]) == sorted(["car", "Taxi", "walk ", "None"])
    rej = labels.label_row_rejects(df).collect()
    assert len(rej) == 3 and all(r["reason"] for r in rej)
    vocab = {r["mode"]: r["n_intervals"] for r in labels.mode_vocabulary(labels.parse_label_intervals(df)).collect()}
    assert vocab == {"car": 1, "Taxi": 1, "walk ": 1, None: 1}
