"""DuckDB statements stating the final results of the streaming jobs; tests compare with them."""

from hitroll.plans.rollup_sql import BASE

STREAM_INGEST_HIT_LINES_SQL = BASE + """
SELECT c.file, c.line_no, c.aligned_at, r.cds, r.subject, r.identity, r.evalue, r.score
FROM result_blast r JOIN complete c ON r.file = c.file AND r.line_no = c.line_no"""

STREAM_GENE_HIT_COUNTS_SQL = BASE + "SELECT cds, count(*) AS hits FROM result_blast GROUP BY cds"

STREAM_HOURLY_GENE_HITS_SQL = BASE + """
SELECT time_bucket(INTERVAL 1 HOUR, c.aligned_at) AS window_start, r.cds, count(*) AS lines
FROM result_blast r JOIN complete c ON r.file = c.file AND r.line_no = c.line_no
WHERE c.aligned_at IS NOT NULL GROUP BY 1, 2"""
