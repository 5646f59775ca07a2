"""linkforge: wiki XML dumps to link graphs, transition matrices and graph analytics on Spark.

Every job is a composition of DataFrame operators built from Spark's built-in
expressions.  Sub-packages:

* ``functions`` - column expressions (title normalisation, link rules, XML projection)
* ``sources``   - readers: dump chunk tables, raw dump files, page files, stored text outputs, the change feed
* ``operators`` - table-level operators (records, pages, links, graph, index, matrix, algorithms)
* ``sinks``     - text writers for the adjacency, count and indexed layouts
* ``streaming`` - Structured Streaming jobs over the change feed and arriving dump files
* ``plans``     - end-to-end jobs that read the project's tables from a folder
"""

__version__ = "0.1.0"
