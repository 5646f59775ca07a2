"""Reference SQL (DuckDB dialect) for the stored-graph and feed jobs.

Each constant states in plain SQL what the job of the same name returns, over
tables registered under their own names.  The test suite runs them with DuckDB
and compares the rows with the Spark jobs.  DuckDB compares strings by bytes,
like Spark, so orderings agree.
"""

# Shared: adjacency lines parsed into (line_no, title, links).
_ADJ = """
WITH adj AS (
  SELECT row_number() OVER () AS line_no, file, line,
         CASE WHEN strpos(line, chr(9)) > 0 THEN split_part(line, chr(9), 1) ELSE error('line without a tab') END AS title,
         string_split(split_part(line, chr(9), 2), ',') AS links
  FROM adjacency_lines
), occ AS (
  SELECT line_no, title AS src, unnest(links) AS dst FROM adj
), e AS (
  SELECT DISTINCT src, dst FROM occ
)
"""

ADJACENCY_READ_SQL = _ADJ + "SELECT title, links FROM adj"

LINKING_PAGE_COUNT_SQL = "SELECT count(*)::BIGINT AS n_pages FROM adjacency_lines"

ADJACENCY_MATRIX_INDEX_SQL = _ADJ + """
SELECT title, (count(*) OVER ())::BIGINT AS n_pages,
       (row_number() OVER (ORDER BY title, array_to_string(links, ',')) - 1)::BIGINT AS idx, links
FROM adj
"""

_IDX = """
WITH ix AS (
  SELECT split_part(line, chr(9), 1) AS title,
         substr(line, strpos(line, chr(9)) + 1) AS rest
  FROM indexed_lines
), typed AS (
  SELECT title,
         split_part(rest, ';', 1)::BIGINT AS n_pages,
         split_part(rest, ';', 2)::BIGINT AS idx,
         string_split(substr(rest, length(split_part(rest, ';', 1)) + length(split_part(rest, ';', 2)) + 3), ',') AS links
  FROM ix
)
"""

INDEXED_READ_SQL = _IDX + "SELECT title, n_pages, idx, links FROM typed"

INDEXED_TRANSITION_MATRIX_SQL = _IDX + """
SELECT unnest(links) AS dst, idx AS src_idx, 1.0 / len(links) AS weight FROM typed
"""

VOCABULARY_POSITIONS_SQL = """
SELECT unnest(string_split(value, ',')) AS title,
       (generate_subscripts(string_split(value, ','), 1) - 1)::BIGINT AS idx
FROM keyed_lines WHERE key = '!_all-links_'
"""

VOCABULARY_LINK_JOIN_SQL = """
WITH v AS (
  SELECT unnest(string_split(value, ',')) AS title,
         (generate_subscripts(string_split(value, ','), 1) - 1)::BIGINT AS idx
  FROM keyed_lines WHERE key = '!_all-links_'
), vi AS (SELECT title, max(idx) AS idx FROM v GROUP BY title),
l AS (SELECT key AS title, max(value) AS value FROM keyed_lines WHERE key <> '!_all-links_' GROUP BY key)
SELECT coalesce(vi.title, l.title) AS title, vi.idx, string_split(l.value, ',') AS links
FROM vi FULL OUTER JOIN l ON vi.title = l.title
"""

INDEX_CONSISTENCY_CHECK_SQL = _IDX + """
, s AS (
  SELECT count(*) AS lines, count(DISTINCT n_pages) AS distinct_n,
         coalesce(bool_and(n_pages = (SELECT count(*) FROM typed)), true) AS n_matches,
         count(DISTINCT idx) AS di, min(idx) AS mi, max(idx) AS ma
  FROM typed
), ordered AS (
  SELECT title, row_number() OVER (ORDER BY idx, title) AS pos FROM typed
), o AS (
  SELECT coalesce(bool_and(a.title <= b.title), true) AS title_order
  FROM ordered a JOIN ordered b ON b.pos = a.pos + 1
), m AS (
  SELECT count(*) AS missing_titles FROM (SELECT DISTINCT unnest(links) AS t FROM typed) x
  WHERE t NOT IN (SELECT title FROM typed)
)
SELECT lines::BIGINT AS lines, distinct_n::BIGINT AS distinct_n, n_matches,
       (lines = 0 OR (di = lines AND mi = 0 AND ma = lines - 1)) AS gap_free,
       title_order, missing_titles::BIGINT AS missing_titles
FROM s, o, m
"""

DUPLICATE_TITLE_LINES_SQL = _ADJ + """
SELECT title, count(*)::BIGINT AS lines, count(DISTINCT line)::BIGINT AS distinct_lines,
       count(DISTINCT file)::BIGINT AS files
FROM adj GROUP BY title HAVING count(*) >= 2
"""

TARGET_IN_DEGREE_SQL = _ADJ + """
SELECT dst, count(*)::BIGINT AS occurrences, count(DISTINCT src)::BIGINT AS linking_titles FROM occ GROUP BY dst
"""

TOP_LINKED_TARGETS_SQL = _ADJ + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, dst)::INTEGER AS rank, dst, count(*)::BIGINT AS linking_titles
  FROM e GROUP BY dst
) WHERE rank <= 100
"""

OUT_DEGREE_HISTOGRAM_SQL = _ADJ + """
SELECT out_degree::BIGINT AS out_degree, count(*)::BIGINT AS titles
FROM (SELECT src, count(*) AS out_degree FROM e GROUP BY src) GROUP BY out_degree
"""

DANGLING_TARGETS_SQL = _ADJ + """
SELECT dst, count(*)::BIGINT AS linking_titles FROM e
WHERE dst NOT IN (SELECT title FROM adj) GROUP BY dst
"""

RECIPROCAL_LINKS_SQL = _ADJ + """
SELECT x.src AS a, x.dst AS b FROM e x JOIN e y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
"""

SELF_LINKS_SQL = _ADJ + """
SELECT src AS title, count(*)::BIGINT AS occurrences FROM occ WHERE src = dst GROUP BY src
"""

TWO_HOP_REACH_SQL = _ADJ + """
, reach AS (
  SELECT src, dst FROM e
  UNION
  SELECT x.src, y.dst FROM e x JOIN e y ON x.dst = y.src
)
SELECT t.title,
       (SELECT count(*) FROM e WHERE e.src = t.title AND e.dst <> t.title)::BIGINT AS direct,
       (SELECT count(*) FROM reach r WHERE r.src = t.title AND r.dst <> t.title)::BIGINT AS reach
FROM (SELECT DISTINCT title FROM adj) t
"""

COCITED_PAIRS_SQL = _ADJ + """
SELECT x.dst AS a, y.dst AS b, count(*)::BIGINT AS co_citations
FROM e x JOIN e y ON x.src = y.src AND x.dst < y.dst
GROUP BY x.dst, y.dst HAVING count(*) >= 5
"""

SIMILAR_PAGES_JACCARD_SQL = _ADJ + """
, s AS (SELECT src, count(*) AS n FROM e GROUP BY src HAVING count(*) >= 3),
c AS (
  SELECT x.src AS a, y.src AS b, count(*) AS common
  FROM e x JOIN e y ON x.dst = y.dst AND x.src < y.src
  WHERE x.src IN (SELECT src FROM s) AND y.src IN (SELECT src FROM s)
  GROUP BY x.src, y.src
)
SELECT a, b, common::BIGINT AS common, common / (sa.n + sb.n - common) AS jaccard
FROM c JOIN s sa ON sa.src = a JOIN s sb ON sb.src = b
WHERE common / (sa.n + sb.n - common) >= 0.5
"""

TRIANGLE_COUNTS_SQL = _ADJ + """
, u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
t AS (
  SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b
)
SELECT node, count(*)::BIGINT AS triangles FROM (
  SELECT p AS node FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t
) GROUP BY node
"""

INTEGER_EDGE_LIST_SQL = _ADJ + """
, nodes AS (SELECT node, (row_number() OVER (ORDER BY node) - 1) AS id FROM (SELECT title AS node FROM adj UNION SELECT dst FROM occ))
SELECT ns.id::BIGINT AS src_id, nd.id::BIGINT AS dst_id, count(*)::BIGINT AS multiplicity
FROM occ JOIN nodes ns ON ns.node = occ.src JOIN nodes nd ON nd.node = occ.dst
GROUP BY ns.id, nd.id
"""

# Distinct events: the first delivery of each event id (earliest arrival, then smallest fields).
_EVENTS = """
WITH firsts AS (
  SELECT event_id,
         min({'a': arrival_time, 'w': wiki, 'p': page_id, 'r': rev_id, 't': event_time, 'x': payload}) AS e,
         count(*) AS deliveries
  FROM revision_feed GROUP BY event_id
), d AS (
  SELECT event_id, e.w AS wiki, e.p AS page_id, e.r AS rev_id, e.t AS event_time, e.x AS payload,
         e.a AS first_arrival, deliveries
  FROM firsts
)
"""

FEED_DEDUP_SQL = _EVENTS + """
SELECT event_id, wiki, page_id, rev_id, event_time, payload, first_arrival, deliveries::BIGINT AS deliveries FROM d
"""

FEED_LATE_EVENTS_SQL = _EVENTS + """
SELECT event_id, wiki, page_id, event_time, first_arrival,
       (epoch_us(first_arrival) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM d WHERE epoch_us(first_arrival) - epoch_us(event_time) > 3600000000::BIGINT
"""

FEED_HOURLY_EDITS_SQL = _EVENTS + """
SELECT wiki, date_trunc('hour', event_time) AS window_start, count(*)::BIGINT AS edits, count(DISTINCT page_id)::BIGINT AS pages
FROM d GROUP BY wiki, date_trunc('hour', event_time)
"""

FEED_TOP_EDITED_DAILY_SQL = _EVENTS + """
, c AS (SELECT CAST(event_time AS DATE) AS day, wiki, page_id, count(*)::BIGINT AS edits FROM d GROUP BY ALL)
SELECT * FROM (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY edits DESC, wiki, page_id)::INTEGER AS rank, wiki, page_id, edits FROM c
) WHERE rank <= 10
"""
