"""Whole jobs from text files to text files, and the catalog table flow."""

import os

import pytest

from tessera.plans import jobs
from tessera.sources.text_files import MalformedLineError

# The small matrices and the recorded product file, line by line.
M_TEXT = "1,1,-2.0\n0,0,5.0\n2,2,6.0\n0,1,-3.0\n3,2,7.0\n0,2,-1.0\n1,0,3.0\n1,2,4.0\n2,0,1.0\n3,0,-4.0\n3,1,2.0\n"
N_TEXT = "1,0,3.0\n0,0,5.0\n1,2,-2.0\n2,0,9.0\n0,1,-3.0\n0,2,-1.0\n1,1,8.0\n2,1,4.0\n"
PRODUCT_TEXT = ("0,0,7.0\n0,1,-43.0\n0,2,1.0\n1,0,45.0\n1,1,-9.0\n1,2,1.0\n2,0,59.0\n2,1,21.0\n2,2,-1.0\n"
                "3,0,49.0\n3,1,56.0\n3,2,0.0\n")
GRAPH_TEXT = "3,2,1\n2,4,3\n1,3,4,6\n5,6\n6,5,7,1\n0,8,9\n4,2,1\n8,0\n9,0\n7,6\n"
EDGES_TEXT = "3,3,2\n4,1,3\n1,1,2\n1,3,0\n0,6,3\n2,2,3\n0,2,1\n0,5,2\n"


def put(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as handle:
        handle.write(text)
    return path


def single_part(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as handle:
        return handle.read()


def test_multiply_job_writes_the_recorded_product(spark, folder):
    m, n = put(folder, "M.txt", M_TEXT), put(folder, "N.txt", N_TEXT)
    out = os.path.join(folder, "out")
    jobs.run_job(spark, "multiply", [m, n], out)
    assert single_part(out) == PRODUCT_TEXT


def test_strict_multiply_fails_before_writing(spark, folder):
    m, n = put(folder, "M.txt", M_TEXT + "i,j,v\n"), put(folder, "N.txt", N_TEXT)
    out = os.path.join(folder, "out")
    with pytest.raises(MalformedLineError, match="M.txt"):
        jobs.run_job(spark, "multiply", [m, n], out)
    assert not os.path.exists(out)
    jobs.run_job(spark, "multiply", [m, n], out, strict=False, quarantine_path=os.path.join(folder, "bad"))
    assert single_part(out) == PRODUCT_TEXT
    assert [r.line for r in spark.read.parquet(os.path.join(folder, "bad")).collect()] == ["i,j,v"]


def test_component_job_writes_label_tab_size(spark, folder):
    graph = put(folder, "graph.txt", GRAPH_TEXT)
    out = os.path.join(folder, "out")
    jobs.run_job(spark, "component_sizes", [graph], out, state_folder=os.path.join(folder, "rounds"))
    assert single_part(out) == "0\t3\n1\t7\n"


def test_distance_job_resumes_and_writes_ordered_lines(spark, folder):
    edges = put(folder, "edges.txt", EDGES_TEXT)
    out, rounds = os.path.join(folder, "out"), os.path.join(folder, "rounds")
    assert jobs.run_job(spark, "shortest_paths", [edges], out, state_folder=rounds, stop_after_rounds=1) is None
    assert not os.path.exists(out)
    jobs.run_job(spark, "shortest_paths", [edges], out, state_folder=rounds)
    assert single_part(out) == "0 0\n1 2\n2 3\n3 5\n"


def test_table_flow_runs_twice_with_the_same_result(spark, folder):
    m, n = put(folder, "M.txt", M_TEXT), put(folder, "N.txt", N_TEXT)
    for attempt in range(2):
        row = jobs.run_job(spark, "product_table", [m, n], table_folder=os.path.join(folder, f"tables-{attempt}")).first()
        assert (row.n_cells, row.avg_value) == (12, 15.5)
        assert spark.table("m").count() == 11 and spark.table("mn").count() == 12


def test_command_line(spark, folder):
    m, n = put(folder, "M.txt", M_TEXT), put(folder, "N.txt", N_TEXT)
    out = os.path.join(folder, "out")
    jobs.main(["multiply", m, n, "--output", out, "--options", '{"strict": true}'])
    assert single_part(out) == PRODUCT_TEXT
