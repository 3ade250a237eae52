"""Round trip: raw track and label files in a folder tree with a space and a plus sign in its name."""

import os
from wayfare.sources import files, labels, tracks

HEADER = "Track log\nWGS 84\nAltitude is in Feet\nReserved 3\n0,2,255,My Track,0,0,2,8421376\n0\n"


def test_scan_tree(spark, tmp_path):
    root = tmp_path / "gps + logs"
    t1 = root / "Data" / "007" / "Trajectory"
    t1.mkdir(parents=True)
    (t1 / "20081024025304.plt").write_text(
        HEADER + "39.9,116.3,0,492,39745.1,2008-10-24,02:53:04\n39.9,116.4,0,492,39745.1,2008-10-24,02:53:09\n")
    (t1 / "20081025000000.plt").write_bytes(
        (HEADER.replace("\n", "\r\n") + "39.9,116.3,0,1,39745.1,2008-10-25,00:00:00\r\n").encode())
    (t1 / "20081026000000.plt").write_text(HEADER)
    (root / "Data" / "007" / "labels.txt").write_text(
        "Start Time\tEnd Time\tTransportation Mode\n2008/10/24 02:53:00\t2008/10/24 02:54:00\ttaxi\n")
    lines = files.scan_track_lines(spark, str(root))
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(os.path.basename(r["file_path"]), []).append(r)
    assert {k: len(v) for k, v in by_file.items()} == {
        "20081024025304.plt": 8, "20081025000000.plt": 7, "20081026000000.plt": 6}
    assert all(" " in r["file_path"] and "%20" not in r["file_path"] for v in by_file.values() for r in v)
    assert by_file["20081025000000.plt"][0]["value"].endswith("\r")
    pts = tracks.parse_track_points(lines).collect()
    assert len(pts) == 3 and {p["user_id"] for p in pts} == {"007"}
    lab = files.scan_label_rows(spark, str(root))
    iv = labels.parse_label_intervals(lab).collect()
    assert [(r["user_id"], r["mode"]) for r in iv] == [("007", "car")]


def test_lines_of_a_long_file_are_split_once(spark, tmp_path):
    texts = {"a.plt": "", "b.plt": "\n", "c.plt": "x\n\n", "d.plt": "x\n\ny", "e.plt": "z"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    lines = files.scan_track_lines(spark, str(tmp_path))
    found = sorted((os.path.basename(r["file_path"]), r["line_no"], r["value"]) for r in lines.collect())
    assert found == [("b.plt", 1, ""), ("c.plt", 1, "x"), ("c.plt", 2, ""), ("d.plt", 1, "x"), ("d.plt", 2, ""),
                     ("d.plt", 3, "y"), ("e.plt", 1, "z")]
    # Above the explode, which gives a row for every line, nothing may split the whole text again.
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" in plan and "split(" not in plan.split("Generate")[0]
