"""DuckDB statements that state what the core jobs return; tests compare the jobs with them.

They run over views named after the input tables (hit_lines, gene_desc, gene_ko,
ko_desc, ko_paths, cds_seqs, read_seqs). ``BASE`` defines the loaded tables as
common table expressions; each query appends its final SELECT.
"""

# Whitespace for tokenising: ASCII controls \t \n \v \f \r, the separators
# U+001C-U+001F, next-line U+0085 and every Unicode space separator (\pZ).
TOKEN_RE = r"[^\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+"

BASE = f"""
WITH lines AS (
  SELECT file, line_no, any_value(aligned_at) AS aligned_at, any_value(line) AS line
  FROM hit_lines GROUP BY file, line_no),
tok AS (
  SELECT file, line_no, aligned_at, line, starts_with(line, '#') AS comment,
         regexp_extract_all(line, '{TOKEN_RE}') AS t
  FROM lines),
complete AS (SELECT * FROM tok WHERE NOT comment AND len(t) >= 12),
result_blast AS (
  SELECT file, line_no, left(t[1], 15) AS cds, left(t[2], 50) AS subject,
         CASE WHEN abs(round(TRY_CAST(t[3] AS DECIMAL(38,18)), 2)) < 1000
              THEN CAST(round(TRY_CAST(t[3] AS DECIMAL(38,18)), 2) AS DOUBLE) END AS identity,
         left(t[11], 10) AS evalue,
         CASE WHEN round(TRY_CAST(t[12] AS DECIMAL(38,18)), 0) BETWEEN -2147483648 AND 2147483647
              THEN CAST(round(TRY_CAST(t[12] AS DECIMAL(38,18)), 0) AS INTEGER) END AS score
  FROM complete),
hsa_description AS (
  SELECT line_no, left(cds, 15) AS cds, left(regexp_replace(description, '\\r$', ''), 150) AS description
  FROM gene_desc),
hsa_count AS (
  SELECT c.cds, c.hits, d.description
  FROM (SELECT cds, count(*) AS hits FROM result_blast GROUP BY cds) c
  LEFT JOIN (SELECT cds, min(description) AS description FROM hsa_description GROUP BY cds) d
  ON c.cds = d.cds),
hsa_ko AS (
  SELECT g.line_no, left(g.cds, 15) AS cds, left(regexp_replace(g.ko, '\\r$', ''), 11) AS ko, c.hits
  FROM gene_ko g JOIN hsa_count c ON left(g.cds, 15) = c.cds),
ko_description AS (
  SELECT ko, line_no, description FROM (
    SELECT left(ko, 11) AS ko, line_no, left(regexp_replace(description, '\\r$', ''), 150) AS description,
           row_number() OVER (PARTITION BY left(ko, 11) ORDER BY line_no) AS rn
    FROM ko_desc) WHERE rn = 1),
ko_hits AS (
  SELECT t.ko, t.total_cds, t.total_hits, d.description AS ko_desc
  FROM (SELECT ko, count(DISTINCT cds) AS total_cds, CAST(sum(hits) AS BIGINT) AS total_hits
        FROM hsa_ko GROUP BY ko) t
  LEFT JOIN ko_description d ON t.ko = d.ko),
komap AS (
  SELECT line_no, left(path, 25) AS path, left(ko, 25) AS ko,
         left(regexp_replace(path_desc, '\\r$', ''), 150) AS path_desc
  FROM ko_paths),
pairs AS (
  SELECT m.line_no, k.ko, k.total_cds, k.total_hits, k.ko_desc, m.path, m.path_desc
  FROM ko_hits k JOIN komap m ON k.ko = m.ko)
"""

KEYWORD_MATCH = "coalesce(strip_accents(lower(ko_desc)) LIKE '%tumor%', false)"
PAIR_ORDER = "total_hits DESC, ko, path, path_desc NULLS FIRST"

LOAD_BLAST_HITS_SQL = BASE + "SELECT * FROM result_blast"
GENE_HIT_TABLE_SQL = BASE + "SELECT * FROM hsa_count"
LOAD_GENE_DESCRIPTIONS_SQL = BASE + "SELECT * FROM hsa_description"
LOAD_GENE_KO_LIST_SQL = (
    "SELECT line_no, left(cds, 15) AS cds, left(regexp_replace(ko, '\\r$', ''), 11) AS ko, "
    "CAST(0 AS BIGINT) AS hits FROM gene_ko"
)
GENE_KO_TABLE_SQL = BASE + "SELECT * FROM hsa_ko"
LOAD_KO_DESCRIPTIONS_SQL = BASE + "SELECT * FROM ko_description"
KO_HIT_TABLE_SQL = BASE + "SELECT * FROM ko_hits"
LOAD_KO_PATHWAYS_SQL = BASE + "SELECT * FROM komap"
KO_PATHWAY_PAIRS_SQL = BASE + "SELECT * FROM pairs"
KEYWORD_KOS_SQL = BASE + f"SELECT * FROM ko_hits WHERE {KEYWORD_MATCH}"
TOP_GENES_FULL_SQL = BASE + "SELECT * FROM hsa_count ORDER BY hits DESC, cds LIMIT 10"
TOP_KOS_FULL_SQL = BASE + "SELECT * FROM ko_hits ORDER BY total_hits DESC, ko LIMIT 10"
KO_PATHWAYS_FULL_SQL = (
    BASE + f"SELECT ko, total_cds, total_hits, ko_desc, path, path_desc FROM pairs ORDER BY {PAIR_ORDER} LIMIT 10"
)
TOP_GENES_SQL = BASE + "SELECT cds AS Gene, hits AS Hits FROM hsa_count ORDER BY hits DESC, cds LIMIT 10"
TOP_KOS_SQL = BASE + "SELECT ko AS KO, total_hits AS Hits FROM ko_hits ORDER BY total_hits DESC, ko LIMIT 10"
TOP_PATHWAYS_SQL = (
    BASE
    + f"SELECT total_hits AS Hits, path AS Pathway, path_desc AS Description FROM pairs ORDER BY {PAIR_ORDER} LIMIT 10"
)
KO_PATHWAYS_SQL = (
    BASE
    + "SELECT ko AS KO, total_hits AS Hits, ko_desc AS Description, path AS Pathway, path_desc AS Path_Desc "
    + f"FROM pairs ORDER BY {PAIR_ORDER} LIMIT 10"
)
KEYWORD_KO_PATHWAYS_SQL = (
    BASE
    + "SELECT ko AS KO, total_hits AS Hits, ko_desc AS Description, path AS Pathway, path_desc AS Path_Desc "
    + f"FROM pairs WHERE {KEYWORD_MATCH} ORDER BY {PAIR_ORDER} LIMIT 10"
)
KEYWORD_KO_PATHWAYS_FULL_SQL = (
    BASE
    + "SELECT ko, total_cds, total_hits, ko_desc, path, path_desc "
    + f"FROM pairs WHERE {KEYWORD_MATCH} ORDER BY {PAIR_ORDER} LIMIT 10"
)
TABLE_ROW_COUNTS_SQL = (
    BASE
    + "SELECT 'hsa_count' AS table_name, count(*) AS row_count FROM hsa_count "
    + "UNION ALL SELECT 'ko_hits', count(*) FROM ko_hits UNION ALL SELECT 'KOmap', count(*) FROM komap"
)
ALL_GENE_COUNTS_SQL = BASE + "SELECT cds AS Gene, hits AS Hits FROM hsa_count ORDER BY hits DESC, cds"
ALL_HITS_SQL = (
    BASE
    + "SELECT cds AS Query, subject AS Subject, identity AS Identity, evalue AS E_Value, score AS BitScore "
    + "FROM result_blast"
)
KO_CORRELATION_SQL = (
    BASE
    + """, s AS (SELECT count(*) AS n, covar_samp(total_cds, total_hits) AS c,
               stddev_samp(total_cds) AS sx, stddev_samp(total_hits) AS sy FROM ko_hits)
SELECT a AS col_a, b AS col_b,
       CASE WHEN n < 2 OR sx = 0 OR sy = 0 THEN NULL WHEN a = b THEN 1.0
            ELSE greatest(least(c / (sx * sy), 1.0), -1.0) END AS corr
FROM s, (VALUES ('total_cds', 'total_cds'), ('total_cds', 'total_hits'),
                ('total_hits', 'total_cds'), ('total_hits', 'total_hits')) v(a, b)
WHERE n > 0"""
)
RAW_HIT_COUNT_FILE_SQL = (
    BASE
    + """, counted AS (SELECT file, line_no, t[1] AS first FROM tok WHERE NOT comment AND len(t) > 0),
g AS (SELECT first AS cds, count(*) AS hits, min((file, line_no)) AS seen FROM counted GROUP BY first)
SELECT row_number() OVER (ORDER BY hits DESC, seen) AS rank, hits, cds FROM g"""
)
HITS_TSV_FILE_SQL = (
    BASE
    + "SELECT file, line_no, t[1] AS cds, t[2] AS subject, t[3] AS identity, t[11] AS evalue, t[12] AS score "
    + "FROM complete"
)
