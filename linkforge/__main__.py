"""Command-line jobs over files: ``python -m linkforge <job> <input> <output>``.

* ``link-graph``  raw XML dump files (plain or compressed) -> ``title<TAB>a,b,c`` lines in title order
* ``index``       adjacency lines -> ``title<TAB>N;idx;a,b,c`` lines, plus the ``total_links<TAB>N`` count
* ``matrix``      indexed lines -> ``dst<TAB>src_idx:weight,...`` lines, one per target

An existing output folder is an error.  Set ``spark.checkpoint.dir`` (for
example with ``spark-submit --conf``) when running on a cluster.
"""

from __future__ import annotations

import argparse

from linkforge.operators.graph import build_adjacency
from linkforge.operators.links import page_link_targets
from linkforge.operators.matrix import assign_index, count_pages, transition_entries, transition_rows
from linkforge.operators.pages import extract_pages
from linkforge.session import build_session
from linkforge.sinks.text import write_adjacency, write_indexed, write_matrix_rows, write_page_count
from linkforge.sources.dump import scan_text_files
from linkforge.sources.text_lines import parse_adjacency, parse_indexed, read_lines


def link_graph(spark, src: str, out: str) -> None:
    records = scan_text_files(spark, src)
    edges = page_link_targets(extract_pages(records), keys=("file",))
    write_adjacency(build_adjacency(edges), out)


def index(spark, src: str, out: str) -> None:
    adjacency = parse_adjacency(read_lines(spark, src)).select("title", "links")
    indexed = assign_index(adjacency)
    write_indexed(indexed, f"{out.rstrip('/')}/indexed")
    write_page_count(count_pages(adjacency), f"{out.rstrip('/')}/count")


def matrix(spark, src: str, out: str) -> None:
    write_matrix_rows(transition_rows(transition_entries(parse_indexed(read_lines(spark, src)))), out)


JOBS = {"link-graph": link_graph, "index": index, "matrix": matrix}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkforge", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    JOBS[args.job](spark, args.input, args.output)


if __name__ == "__main__":
    main()
