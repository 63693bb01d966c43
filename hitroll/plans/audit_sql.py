"""DuckDB statements stating what the audits and analyses return; tests compare with them.

They build on ``rollup_sql.BASE`` and run over views named after the input tables.
"""

from hitroll.plans.rollup_sql import BASE

# Clean sequence: drop whitespace, upper-case ASCII letters only.
_CLEAN = "translate(regexp_replace(seq, '[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\pZ]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

READ_GENE_FASTA_SQL = f"SELECT cds AS id, header, {_CLEAN} AS seq, CAST(length({_CLEAN}) AS INTEGER) AS length FROM cds_seqs"
READ_READ_FASTA_SQL = f"SELECT read_id AS id, header, {_CLEAN} AS seq, CAST(length({_CLEAN}) AS INTEGER) AS length FROM read_seqs"

SEQUENCE_QUALITY_AUDIT_SQL = f"""
WITH c AS (SELECT 'cds_seqs' AS source, seq AS raw, {_CLEAN} AS s FROM cds_seqs
           UNION ALL SELECT 'read_seqs', seq, {_CLEAN} FROM read_seqs)
SELECT source, count(*) AS records, count(*) FILTER (WHERE length(s) = 0) AS empty,
       count(*) FILTER (WHERE length(s) BETWEEN 1 AND 27) AS short,
       count(*) FILTER (WHERE regexp_matches(s, '[^ACGT]')) AS other_letters,
       count(*) FILTER (WHERE regexp_matches(raw, '[a-z]')) AS lower_case,
       CAST(coalesce(sum(length(s)), 0) AS BIGINT) AS bases
FROM c GROUP BY source"""

ALIGNMENT_LINE_AUDIT_SQL = BASE + """,
f AS (SELECT file, comment, len(t) AS n,
             len(t) >= 12 AND NOT comment AND (
               (CASE WHEN abs(round(TRY_CAST(t[3] AS DECIMAL(38,18)), 2)) < 1000 THEN 1 END) IS NULL OR
               (CASE WHEN round(TRY_CAST(t[12] AS DECIMAL(38,18)), 0) BETWEEN -2147483648 AND 2147483647 THEN 1 END) IS NULL) AS bad
      FROM tok)
SELECT file, count(*) AS lines, count(*) FILTER (WHERE comment) AS comment,
       count(*) FILTER (WHERE NOT comment AND n = 0) AS blank,
       count(*) FILTER (WHERE NOT comment AND n BETWEEN 1 AND 11) AS short,
       count(*) FILTER (WHERE NOT comment AND n >= 12) AS complete,
       count(*) FILTER (WHERE NOT comment AND n > 12) AS extra,
       count(*) FILTER (WHERE bad) AS bad_numbers
FROM f GROUP BY file"""

QUARANTINE_BAD_LINES_SQL = BASE + """
SELECT * FROM (
  SELECT file, line_no, line,
         CASE WHEN len(t) < 12 THEN 'short'
              WHEN (CASE WHEN abs(round(TRY_CAST(t[3] AS DECIMAL(38,18)), 2)) < 1000 THEN 1 END) IS NULL THEN 'bad_identity'
              WHEN (CASE WHEN round(TRY_CAST(t[12] AS DECIMAL(38,18)), 0) BETWEEN -2147483648 AND 2147483647 THEN 1 END) IS NULL THEN 'bad_score'
         END AS reason
  FROM tok WHERE NOT comment AND len(t) > 0) WHERE reason IS NOT NULL"""

SHORT_LINE_DISCREPANCY_SQL = BASE + """
SELECT token, raw_hits, complete_hits, raw_hits - complete_hits AS short_lines FROM (
  SELECT t[1] AS token, count(*) AS raw_hits, count(*) FILTER (WHERE len(t) >= 12) AS complete_hits
  FROM tok WHERE NOT comment AND len(t) > 0 GROUP BY t[1]) WHERE raw_hits > complete_hits"""

TRUNCATED_ID_COLLISIONS_SQL = BASE + """
SELECT 'cds' AS kind, left(t[1], 15) AS cut_id, count(DISTINCT t[1]) AS n_ids, count(*) AS lines
FROM complete GROUP BY 2 HAVING count(DISTINCT t[1]) >= 2
UNION ALL
SELECT 'subject', left(t[2], 50), count(DISTINCT t[2]), count(*)
FROM complete GROUP BY 2 HAVING count(DISTINCT t[2]) >= 2"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH p AS (SELECT file, line_no, count(*) AS n FROM hit_lines GROUP BY file, line_no)
SELECT file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS lines, CAST(sum(n) AS BIGINT) - count(*) AS repeated,
       min(line_no) FILTER (WHERE n > 1) AS first_repeated
FROM p GROUP BY file HAVING sum(n) > count(*)"""

LATE_FILE_AUDIT_SQL = """
WITH f AS (SELECT file, regexp_extract(file, '^(.*)/[^/]*$', 1) AS folder,
                  min(aligned_at) AS first_at, max(aligned_at) AS last_at
           FROM hit_lines WHERE aligned_at IS NOT NULL GROUP BY file),
w AS (SELECT *, max(last_at) OVER (PARTITION BY folder ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM f)
SELECT folder, file, first_at, (epoch_us(prior_max) - epoch_us(first_at)) / 1e6 AS lag_seconds
FROM w WHERE (epoch_us(prior_max) - epoch_us(first_at)) / 1e6 > 3600"""

DAILY_HIT_VOLUME_SQL = BASE + """
SELECT CAST(timezone('UTC', aligned_at) AS DATE) AS day, count(*) AS lines, count(DISTINCT left(t[1], 15)) AS genes
FROM complete GROUP BY 1"""

RUN_GENE_COUNTS_SQL = BASE + """
SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS folder, left(t[1], 15) AS cds, count(*) AS hits
FROM complete GROUP BY 1, 2"""

GENE_STRAND_BALANCE_SQL = BASE + """,
s AS (SELECT left(t[1], 15) AS cds,
             CASE WHEN regexp_matches(t[9], '^[+-]?[0-9]+$') AND regexp_matches(t[10], '^[+-]?[0-9]+$')
                  THEN CASE WHEN CAST(t[9] AS HUGEINT) <= CAST(t[10] AS HUGEINT) THEN '+' ELSE '-' END END AS strand
      FROM complete)
SELECT cds, count(*) FILTER (WHERE strand = '+') AS plus, count(*) FILTER (WHERE strand = '-') AS minus,
       CASE WHEN count(strand) > 0 THEN count(*) FILTER (WHERE strand = '-') / count(strand) END AS minus_share
FROM s GROUP BY cds"""

GENE_COVERAGE_BREADTH_SQL = BASE + f""",
g AS (SELECT cds, length({_CLEAN}) AS len FROM cds_seqs),
iv AS (SELECT c.t[1] AS cds, g.len,
              greatest(least(CAST(c.t[7] AS BIGINT), CAST(c.t[8] AS BIGINT)), 1) AS s,
              least(greatest(CAST(c.t[7] AS BIGINT), CAST(c.t[8] AS BIGINT)), g.len) AS e
       FROM complete c JOIN g ON c.t[1] = g.cds
       WHERE regexp_matches(c.t[7], '^\\+?[0-9]+$') AND regexp_matches(c.t[8], '^\\+?[0-9]+$')
         AND CAST(c.t[7] AS BIGINT) > 0 AND CAST(c.t[8] AS BIGINT) > 0),
pos AS (SELECT DISTINCT cds, unnest(range(s, e + 1)) AS p FROM iv WHERE s <= e),
present AS (SELECT DISTINCT cds, len FROM iv)
SELECT present.cds, CAST(present.len AS INTEGER) AS length, count(p) AS covered, count(p) / nullif(present.len, 0) AS fraction
FROM present LEFT JOIN pos ON present.cds = pos.cds GROUP BY present.cds, present.len"""

GENE_COVERAGE_DEPTH_SQL = GENE_COVERAGE_BREADTH_SQL[: GENE_COVERAGE_BREADTH_SQL.index("pos AS")] + """
bases AS (SELECT cds, p, count(*) AS depth FROM (SELECT cds, unnest(range(s, e + 1)) AS p FROM iv WHERE s <= e) GROUP BY cds, p),
present AS (SELECT DISTINCT cds, len FROM iv)
SELECT present.cds, CAST(present.len AS INTEGER) AS length, coalesce(CAST(sum(depth) AS BIGINT), 0) / nullif(present.len, 0) AS mean_depth,
       coalesce(max(depth), 0) AS max_depth
FROM present LEFT JOIN bases ON present.cds = bases.cds GROUP BY present.cds, present.len"""

GENE_ABUNDANCE_TPM_SQL = BASE + f""",
g AS (SELECT cds, length({_CLEAN}) AS len FROM cds_seqs),
n AS (SELECT t[1] AS cds, count(*) AS hits FROM complete GROUP BY t[1]),
r AS (SELECT g.cds, g.len, coalesce(n.hits, 0) AS hits, coalesce(n.hits, 0) / nullif(g.len, 0) AS rate FROM g LEFT JOIN n ON g.cds = n.cds)
SELECT cds, CAST(len AS INTEGER) AS length, hits, 1e6 * rate / nullif((SELECT sum(rate) FROM r), 0) AS tpm FROM r"""

BEST_HIT_KO_PROFILE_SQL = BASE + """,
gk AS (SELECT DISTINCT left(cds, 15) AS cds, left(regexp_replace(ko, '\\r$', ''), 11) AS ko FROM gene_ko),
best AS (SELECT DISTINCT b.subject, b.cds FROM result_blast b JOIN (SELECT subject, max(score) AS score FROM result_blast GROUP BY subject) m
         ON b.subject = m.subject AND b.score = m.score),
read_ko AS (SELECT DISTINCT best.subject, k.ko FROM best JOIN gk k ON best.cds = k.cds),
n AS (SELECT subject, count(*) AS kos FROM read_ko GROUP BY subject)
SELECT ko, count(*) AS reads, count(*) FILTER (WHERE kos = 1) AS sole_reads FROM read_ko JOIN n ON read_ko.subject = n.subject GROUP BY ko"""

DISTINCT_READS_PER_GENE_SQL = BASE + """
SELECT cds, count(*) AS hit_lines, count(DISTINCT subject) AS distinct_reads FROM result_blast GROUP BY cds"""

MULTI_MAPPING_READS_SQL = BASE + """
SELECT subject, count(DISTINCT cds) AS n_genes, count(*) AS n_lines FROM result_blast
GROUP BY subject HAVING count(DISTINCT cds) >= 2"""

GENE_SCORE_SUMMARY_SQL = BASE + """
SELECT cds, count(*) AS hits, min(identity) AS min_identity, CAST(sum(CAST(identity AS DECIMAL(7,2))) AS DOUBLE) / count(identity) AS avg_identity,
       max(score) AS max_score, min(TRY_CAST(evalue AS DOUBLE)) FILTER (WHERE NOT isnan(TRY_CAST(evalue AS DOUBLE))) AS best_evalue
FROM result_blast GROUP BY cds"""

GENES_WITHOUT_HITS_SQL = BASE + f"""
SELECT left(cds, 15) AS cds, CAST(max(length({_CLEAN})) AS INTEGER) AS length FROM cds_seqs
WHERE left(cds, 15) NOT IN (SELECT cds FROM hsa_count) GROUP BY 1"""

KOS_WITHOUT_PATHWAY_SQL = BASE + "SELECT * FROM ko_hits WHERE ko NOT IN (SELECT ko FROM komap WHERE ko IS NOT NULL)"

MULTI_KO_GENES_SQL = BASE + """
SELECT cds, count(DISTINCT ko) AS n_kos, count(*) AS n_rows, max(hits) AS hits, max(hits) * count(*) AS counted_hits
FROM hsa_ko GROUP BY cds HAVING count(DISTINCT ko) >= 2"""

TOP_GENES_PER_KO_SQL = BASE + """
SELECT ko, CAST(rank AS INTEGER) AS rank, cds, hits FROM (
  SELECT ko, cds, hits, row_number() OVER (PARTITION BY ko ORDER BY hits DESC, cds) AS rank
  FROM (SELECT DISTINCT ko, cds, hits FROM hsa_ko)) WHERE rank <= 3"""

PATHWAY_HIT_TOTALS_SQL = BASE + """,
pk AS (SELECT DISTINCT m.path, m.ko, k.total_hits FROM komap m JOIN ko_hits k ON m.ko = k.ko),
t AS (SELECT path, count(*) AS n_kos, CAST(sum(total_hits) AS BIGINT) AS total_hits FROM pk GROUP BY path),
g AS (SELECT pk.path, count(DISTINCT h.cds) AS n_genes FROM pk JOIN hsa_ko h ON pk.ko = h.ko GROUP BY pk.path),
d AS (SELECT path, min(path_desc) AS path_desc FROM komap GROUP BY path)
SELECT t.path, t.n_kos, coalesce(g.n_genes, 0) AS n_genes, t.total_hits, d.path_desc
FROM t LEFT JOIN g ON t.path = g.path LEFT JOIN d ON t.path = d.path"""

KO_HITS_LINEAR_FIT_SQL = BASE + """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(total_cds) > 0 THEN covar_samp(total_cds, total_hits) / var_samp(total_cds) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(total_cds) > 0 THEN avg(total_hits) - covar_samp(total_cds, total_hits) / var_samp(total_cds) * avg(total_cds) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(total_cds) > 0 AND var_samp(total_hits) > 0
            THEN least(covar_samp(total_cds, total_hits) ^ 2 / (var_samp(total_cds) * var_samp(total_hits)), 1.0) END AS r2
FROM ko_hits"""

KO_DESCRIPTION_CONFLICTS_SQL = """
WITH d AS (SELECT left(ko, 11) AS ko, line_no, left(regexp_replace(description, '\\r$', ''), 150) AS d FROM ko_desc)
SELECT ko, count(*) AS n_rows, count(DISTINCT d) AS n_distinct, min(line_no) AS kept_line_no,
       arg_min(d, line_no) AS kept
FROM d GROUP BY ko HAVING count(*) >= 2"""

GENE_DESCRIPTION_CONFLICTS_SQL = """
WITH d AS (SELECT left(cds, 15) AS cds, left(regexp_replace(description, '\\r$', ''), 150) AS d FROM gene_desc)
SELECT cds, count(*) AS n_rows, count(DISTINCT d) AS n_distinct, min(d) AS chosen
FROM d GROUP BY cds HAVING count(DISTINCT d) >= 2"""

ANNOTATION_ORPHANS_SQL = """
WITH cat AS (SELECT DISTINCT left(cds, 15) AS cds FROM cds_seqs),
gk AS (SELECT left(cds, 15) AS cds, left(regexp_replace(ko, '\\r$', ''), 11) AS ko FROM gene_ko),
kd AS (SELECT DISTINCT left(ko, 11) AS ko FROM ko_desc)
SELECT 'gene_desc_unknown_gene' AS "check", count(*) AS rows FROM gene_desc WHERE left(cds, 15) NOT IN (SELECT cds FROM cat)
UNION ALL SELECT 'gene_ko_unknown_gene', count(*) FROM gk WHERE cds NOT IN (SELECT cds FROM cat)
UNION ALL SELECT 'gene_ko_undescribed_ko', count(*) FROM gk WHERE ko NOT IN (SELECT ko FROM kd)
UNION ALL SELECT 'pathway_ko_without_gene', count(*) FROM ko_paths WHERE left(ko, 25) NOT IN (SELECT ko FROM gk)"""

APPROX_HEAVY_HITTER_GENES_SQL = BASE + """
SELECT cds, CAST(count(*) AS DOUBLE) AS hits_est, count(*) / (SELECT count(*) FROM result_blast) AS share_est
FROM result_blast GROUP BY cds HAVING count(*) >= 0.01 * (SELECT count(*) FROM result_blast)"""

# Components by recursive minimum-label propagation over genes sharing a read.
GENE_READ_COMPONENTS_SQL = BASE.replace("WITH lines", "WITH RECURSIVE lines", 1) + """,
e AS (SELECT DISTINCT a.cds AS src, b.cds AS dst FROM result_blast a JOIN result_blast b ON a.subject = b.subject),
walk(id, label) AS (SELECT src, dst FROM e UNION SELECT walk.id, e.dst FROM walk JOIN e ON walk.label = e.src),
comp AS (SELECT id, min(label) AS component FROM walk GROUP BY id)
SELECT id AS cds, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""

GENE_PATHWAY_MEMBERSHIP_SQL = BASE + """,
links AS (SELECT DISTINCT h.cds, h.ko, h.hits, m.path FROM hsa_ko h JOIN komap m ON h.ko = m.ko),
names AS (SELECT path, min(path_desc) AS path_desc FROM komap GROUP BY path)
SELECT l.cds, l.path, count(DISTINCT l.ko) AS n_kos, max(l.hits) AS hits, n.path_desc
FROM links l LEFT JOIN names n ON l.path = n.path GROUP BY l.cds, l.path, n.path_desc"""

RUN_GENE_COUNT_DRIFT_SQL = BASE + """,
c AS (SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS folder, left(t[1], 15) AS cds, count(*) AS hits
      FROM complete GROUP BY 1, 2),
f AS (SELECT folder, sum(hits) AS folder_hits FROM c GROUP BY folder),
g AS (SELECT cds, sum(hits) AS gene_hits FROM c GROUP BY cds),
a AS (SELECT sum(hits) AS all_hits FROM c)
SELECT c.folder, c.cds, c.hits, c.hits / f.folder_hits AS folder_share, g.gene_hits / a.all_hits AS overall_share,
       c.hits / f.folder_hits - g.gene_hits / a.all_hits AS drift
FROM c JOIN f ON c.folder = f.folder JOIN g ON c.cds = g.cds, a"""

PATHWAY_ENRICHMENT_SQL = BASE + """,
t AS (SELECT count(*) AS g, sum(hits) AS h FROM hsa_count),
m AS (SELECT DISTINCT k.path, h.cds, h.hits FROM hsa_ko h JOIN komap k ON h.ko = k.ko),
p AS (SELECT path, count(*) AS n_genes, CAST(sum(hits) AS BIGINT) AS observed FROM m GROUP BY path)
SELECT path, n_genes, observed, t.h * n_genes / t.g AS expected, log2(observed / (t.h * n_genes / t.g)) AS log2_ratio
FROM p, t"""

# The longest read that begins with each read, by comparing all pairs.
ARTIFICIAL_DUPLICATE_READS_SQL = f"""
WITH r AS (SELECT read_id, {_CLEAN} AS s FROM read_seqs),
best AS (SELECT a.s, min_by(b.read_id, (-length(b.s), b.read_id)) AS kept_id
         FROM (SELECT DISTINCT s FROM r WHERE s != '') a JOIN r b ON starts_with(b.s, a.s) GROUP BY a.s)
SELECT read_id, coalesce(kept_id, read_id) AS kept_id FROM r LEFT JOIN best ON r.s = best.s"""

# All pairs of alignments of a read, and for each pair all its alignments again.
GENE_FUSION_READS_SQL = BASE + """,
n AS (SELECT t[1] AS cds, t[2] AS subject, TRY_CAST(t[9] AS BIGINT) AS a, TRY_CAST(t[10] AS BIGINT) AS b FROM complete
      WHERE regexp_full_match(t[9], '\\+?[0-9]+') AND regexp_full_match(t[10], '\\+?[0-9]+')),
p AS (SELECT DISTINCT cds, subject, a > b AS minus, least(a, b) AS s, greatest(a, b) AS e FROM n WHERE a > 0 AND b > 0),
j AS (SELECT x.subject, CASE WHEN x.minus THEN y.cds ELSE x.cds END AS upstream, CASE WHEN x.minus THEN x.cds ELSE y.cds END AS downstream,
             NOT EXISTS (SELECT 1 FROM p z WHERE z.subject = x.subject AND z.s <= x.e AND z.e >= x.s AND z.s <= y.e AND z.e >= y.s) AS alone
      FROM p x JOIN p y ON x.subject = y.subject AND x.minus = y.minus AND x.cds != y.cds AND x.e < y.s)
SELECT upstream, downstream, count(DISTINCT subject) AS reads, count(DISTINCT subject) FILTER (WHERE alone) AS unexplained_reads
FROM j GROUP BY upstream, downstream"""

# The chance to miss a thing with c of n rows in a draw of h is the product of (n - h - i) / (n - i) for i below c.
GENE_DISCOVERY_CURVE_SQL = BASE + """,
n AS (SELECT count(*) AS n FROM result_blast),
kinds AS (SELECT 'genes' AS kind, hits AS c FROM hsa_count
          UNION ALL SELECT 'kos', sum(hits) FROM (SELECT DISTINCT cds, ko, hits FROM hsa_ko WHERE ko IS NOT NULL) GROUP BY ko),
sizes AS (SELECT kind, CAST(c AS BIGINT) AS c, count(*) AS things FROM kinds GROUP BY kind, c),
draws AS (SELECT p AS percent, n * p // 100 AS h, n FROM n, range(5, 101, 5) t(p) WHERE n > 0),
missed AS (SELECT percent, h, kind, c, any_value(things) AS things, product(greatest(n - h - i, 0) / (n - i)) AS chance
           FROM (SELECT *, unnest(range(c)) AS i FROM draws, sizes) GROUP BY percent, h, kind, c)
SELECT CAST(percent AS INTEGER) AS percent, CAST(h AS BIGINT) AS hits, coalesce(sum(things * (1 - chance)) FILTER (WHERE kind = 'genes'), 0) AS genes,
       coalesce(sum(things * (1 - chance)) FILTER (WHERE kind = 'kos'), 0) AS kos
FROM missed GROUP BY percent, h"""
