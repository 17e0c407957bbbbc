"""Link-graph reading and anti-joins on small hand-made files.

All titles and links below are made up for the tests.
"""

from __future__ import annotations

import os

from tallyframe.operators import links as ops
from tallyframe.sources import link_graph as src

TITLES = ["Ash", "Birch", "Cedar", "", "Elm", "Ash", "Ash"]
LINKS = ["1: 2 2 99", "2: 1  4", "3: 3", "5:"]


def write(path: str, lines: list[str], end: str = "\n") -> str:
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + end for line in lines))
    return path


def graph(spark, scratch_dir):
    titles = write(os.path.join(scratch_dir, "titles.txt"), TITLES)
    links = write(os.path.join(scratch_dir, "links.txt"), LINKS)
    return src.read_titles(spark, titles), src.read_adjacency(spark, links)


def ids(df):
    return sorted(r.page_id for r in df.collect())


def test_worked_example(spark, scratch_dir):
    pages, adjacency = graph(spark, scratch_dir)
    assert ids(ops.no_outlink_pages(pages, adjacency)) == [4, 6, 7]
    assert sorted(r.title for r in ops.no_outlink_pages(pages, adjacency).collect()) == ["", "Ash", "Ash"]
    assert ids(ops.no_outlink_pages(pages, adjacency, require_targets=True)) == [4, 5, 6, 7]
    assert ids(ops.no_inlink_pages(pages, adjacency)) == [5, 6, 7]
    assert sorted(r.title for r in ops.no_inlink_pages(pages, adjacency).collect()) == ["Ash", "Ash", "Elm"]
    assert ids(ops.isolated_pages(pages, adjacency)) == [6, 7]


def test_degrees_and_dangling_targets(spark, scratch_dir):
    pages, adjacency = graph(spark, scratch_dir)
    out = {r.page_id: r.out_links for r in ops.out_degree(pages, adjacency).collect()}
    assert out == {1: 3, 2: 2, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0}
    inn = {r.page_id: r.in_links for r in ops.in_degree(pages, adjacency).collect()}
    assert inn == {1: 1, 2: 2, 3: 1, 4: 1, 5: 0, 6: 0, 7: 0}
    assert [tuple(r) for r in ops.dangling_targets(pages, adjacency).collect()] == [(99, 1)]
    top = ops.top_linked_pages(pages, adjacency, k=3).collect()
    assert [(r.rank, r.page_id) for r in top] == [(1, 2), (2, 1), (3, 3)]


def test_malformed_adjacency_lines_never_fail(spark):
    lines = spark.createDataFrame(
        [(1, "007: 1 x2 0012 99999999999999999999 -3"), (2, "abc: 1"), (3, "4: 5: 6"), (4, "8"),
         (5, " 9 :\t7 \r"), (6, ""), (7, "10:  11  ")],
        "line_no bigint, line string",
    )
    rows = {r.line_no: (r.src, list(r.targets)) for r in src.parse_adjacency(lines).collect()}
    assert rows == {1: (7, [1, 12]), 3: (4, [5]), 4: (8, []), 5: (9, [7]), 7: (10, [11])}
    rejects = {r.line_no: r.reason for r in src.adjacency_rejects(lines).collect()}
    assert rejects[2] == "no_source" and rejects[1] == "bad_tokens" and rejects[6] == "no_source"


def test_numbering_holds_across_files_and_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "titles")
    os.makedirs(folder)
    titles = [f"T{i:05d}" for i in range(1, 3001)]
    titles[10] = "\tpadded \r"
    titles[20] = ""
    write(os.path.join(folder, "part-0.txt"), titles[:1000], end="\r\n")
    write(os.path.join(folder, "part-1.txt"), titles[1000:2200])
    write(os.path.join(folder, "part-2.txt"), titles[2200:])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        rows = sorted((r.page_id, r.title) for r in src.read_titles(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [p for p, _ in rows] == list(range(1, 3001))
    expected = [t.strip("\t \r") for t in titles]
    assert [t for _, t in rows] == expected


def test_empty_links_file(spark, scratch_dir):
    titles = write(os.path.join(scratch_dir, "titles.txt"), TITLES)
    links = write(os.path.join(scratch_dir, "links.txt"), [])
    pages, adjacency = src.read_titles(spark, titles), src.read_adjacency(spark, links)
    assert ids(ops.no_inlink_pages(pages, adjacency)) == list(range(1, 8))
