"""Line parsing, quarantine, readers and writers."""

import os

import pytest

from tessera.sources import text_files
from tessera.sources.text_files import MalformedLineError

# Made-up landed lines for the test, covering valid and malformed forms.
MATRIX_LINES = [
    ("0,0,5.0", True), ("1,2,-3", True), ("007,-1,2e3", True), ("+4,5,1.5E-2", True), ("3,4,7.0\r", True),
    ("", False), ("i,j,v", False), ("#", False), ("NaN", False), ("1,2", False), ("1,2,3,4", False),
    ("1,2,3,", False), ("1,,3", False), ("1,abc,3", False), ("1,1.5,3", False), ("1,--3,2", False),
    ("1\t2\t3", False), (" 1 , 2 , 3 ", False), ("1,2,NaN", False), ("1,2,Infinity", False), ("1,2,1e400", False),
    ("99999999999999999999,1,1", False), ("1,١٢,1", False), ("1,2,3\r\r", False),
]
LINK_LINES = [("0,5,1", True), ("0,-3,1", True), ("0,,1", False), ("0,1.5,1", False), ("0,1", False)]
ADJ_LINES = [("5", True), ("5,1,2,2,5", True), ("5\r", True), ("5,", False), ("", False), ("5,x", False),
             ("5 ,1", False), ("5\t1", False)]


def lines_frame(spark, dataset, cases):
    rows = [(k, dataset, f"{dataset}/f.txt", line) for k, (line, _) in enumerate(cases)]
    return spark.createDataFrame(rows, "line_id BIGINT, dataset STRING, file STRING, line STRING")


@pytest.mark.parametrize("dataset,cases", [("m", MATRIX_LINES), ("links", LINK_LINES), ("adjacency", ADJ_LINES)])
def test_quarantine_matches_rules(spark, dataset, cases):
    bad = {r.line_id for r in text_files.malformed_lines(lines_frame(spark, dataset, cases)).collect()}
    assert bad == {k for k, (_, ok) in enumerate(cases) if not ok}


def test_parsed_values(spark):
    cells = {r.line_id: (r.i, r.j, r.v) for r in text_files.parse_matrix_lines(lines_frame(spark, "m", MATRIX_LINES)).collect()}
    assert cells == {0: (0, 0, 5.0), 1: (1, 2, -3.0), 2: (7, -1, 2000.0), 3: (4, 5, 0.015), 4: (3, 4, 7.0)}
    adj = {r.line_id: list(r.neighbors) for r in text_files.parse_adjacency_lines(lines_frame(spark, "adjacency", ADJ_LINES)).collect()}
    assert adj == {0: [], 1: [1, 2, 2, 5], 2: []}
    untyped = {r.line_id: tuple(r)[1:] for r in text_files.untyped_cells(lines_frame(spark, "m", MATRIX_LINES)).collect()}
    assert untyped[9] == ("1", "2", None, 1, 2, None)
    assert untyped[5] == ("", None, None, None, None, None)


def test_matrix_text_round_trip_with_nulls(spark, folder):
    rows = [(0, 0, 1.5), (0, 0, 1.5), (1, 2, None), (3, 4, -1e-7), (5, 6, 123456.654321)]
    m = spark.createDataFrame(rows, "i BIGINT, j BIGINT, v DOUBLE")
    out = os.path.join(folder, "m")
    text_files.write_matrix(m, out, single_file=True)
    assert sorted(tuple(r) for r in text_files.read_matrix_text(spark, out).collect()) == sorted(rows, key=repr)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as handle:
        lines = handle.read().splitlines()
    assert lines[:3] == ["0,0,1.5", "0,0,1.5", "1,2,"]
    with pytest.raises(Exception):
        text_files.write_matrix(m, out)
    text_files.write_matrix(m.limit(1), out, mode="overwrite")
    assert text_files.read_matrix_text(spark, out).count() == 1


def test_strict_reader_names_the_bad_line(spark, folder):
    path = os.path.join(folder, "m.txt")
    with open(path, "w") as handle:
        handle.write("1,2,3\ni,j,v\n")
    with pytest.raises(MalformedLineError, match="i,j,v"):
        text_files.read_matrix(spark, path)
    lenient = text_files.read_matrix(spark, path, strict=False, quarantine_path=os.path.join(folder, "q"))
    assert [tuple(r) for r in lenient.collect()] == [(1, 2, 3.0)]
    assert spark.read.parquet(os.path.join(folder, "q")).first().line == "i,j,v"


def test_numbered_lines_follow_file_order(spark, folder):
    values = spark.createDataFrame([(k, -k) for k in range(500)], "id BIGINT, distance BIGINT")
    out = os.path.join(folder, "d")
    text_files.write_vertex_values(values, "id", "distance", out, sep=" ", single_file=True)
    numbered = sorted((r.line_no, r.line) for r in text_files.read_numbered_lines(spark, out).collect())
    assert numbered == [(k + 1, f"{k} {-k}") for k in range(500)]
    back = text_files.read_vertex_values(spark, out, " ", "id", "distance")
    assert back.count() == 500


def test_typed_readers(spark, folder):
    adj_path, link_path = os.path.join(folder, "a.txt"), os.path.join(folder, "l.txt")
    with open(adj_path, "w") as handle:
        handle.write("1,2,3\n4\n")
    with open(link_path, "w") as handle:
        handle.write("0,5,1\n1,-2,2\n")
    assert sorted((r.id, list(r.neighbors)) for r in text_files.read_adjacency(spark, adj_path).collect()) == [
        (1, [2, 3]), (4, [])]
    assert sorted(tuple(r) for r in text_files.read_weighted_edges(spark, link_path).collect()) == [(0, 5, 1), (1, -2, 2)]
    assert [tuple(r) for r in text_files.read_untyped(spark, link_path).collect()] == [("0", "5", "1"), ("1", "-2", "2")]


def _python_rules(dataset, line):
    """The line rules restated in plain Python, for comparison."""
    import math
    import re

    def integer(t):
        return re.fullmatch(r"[+-]?[0-9]+", t) is not None and -(2**63) <= int(t) < 2**63

    def decimal(t):
        pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
        return re.fullmatch(pattern, t) is not None and math.isfinite(float(t))

    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split(",")
    if dataset in ("m", "n"):
        return len(parts) == 3 and integer(parts[0]) and integer(parts[1]) and decimal(parts[2])
    if dataset == "links":
        return len(parts) == 3 and all(integer(p) for p in parts)
    return all(integer(p) for p in parts)


def test_random_lines_follow_the_rules(spark):
    import random

    rnd = random.Random(11)
    # Made-up lines for the test: random mixes of digits, signs, separators and junk.
    tokens = ["0", "7", "42", "007", "-3", "+5", "1.5", "-.5", "2.", "1e3", "4E-2", "1e400", "9223372036854775807",
              "9223372036854775808", "-9223372036854775808", "NaN", "inf", "", " 1", "1 ", "\t", "x", "١٢", "--3", "1d"]
    rows = []
    for k in range(600):
        dataset = rnd.choice(["m", "n", "links", "adjacency"])
        line = ",".join(rnd.choice(tokens) for _ in range(rnd.randint(1, 4)))
        if rnd.random() < 0.2:
            line += rnd.choice(["\r", "\r\r", ",", "\t"])
        rows.append((k, dataset, "f", line))
    frame = spark.createDataFrame(rows, "line_id BIGINT, dataset STRING, file STRING, line STRING")
    bad = {r.line_id for r in text_files.malformed_lines(frame).collect()}
    expected = {k for k, dataset, _, line in rows if not _python_rules(dataset, line)}
    assert bad == expected


def test_numbered_lines_across_many_splits(spark, folder):
    values = spark.createDataFrame([(k, 10 * k) for k in range(3000)], "id BIGINT, distance BIGINT")
    out = os.path.join(folder, "d")
    text_files.write_vertex_values(values, "id", "distance", out, sep=" ", single_file=True)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        numbered = text_files.read_numbered_lines(spark, out)
        assert numbered.rdd.getNumPartitions() > 4
        got = sorted((r.line_no, r.line) for r in numbered.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(k + 1, f"{k} {10 * k}") for k in range(3000)]
