"""DuckDB SQL stating what the screen's jobs return, for testing them.

Each constant is the result of one job written as plain SQL over the input
tables registered as views under their own names (``matrix_entries``,
``gene_axis``, ...).  The SQL builds everything densely and naively, without
the binning, sketching or zero-handling tricks of the Spark jobs, so agreement
between the two checks those tricks.  Jobs whose result needs an
eigendecomposition or a trained model have no entry.

The shared steps are common-table expressions that later ones build on; each
job's SQL is ``WITH`` plus the steps it needs plus its final ``SELECT``.
"""

from __future__ import annotations

# ---- shared steps -------------------------------------------------------------

# Axis files, one row per line.
AXES = """
genes AS (SELECT DISTINCT sample, gene_idx, gene_id, gene FROM gene_axis),
cells AS (SELECT DISTINCT sample, cell_idx, cell FROM cell_barcodes)"""

# Per sample, the r-th holder (r >= 2) of a symbol gets symbol-k for the
# (r-1)-th k >= 1 whose name is not an original symbol of the sample.
UNIQUE_NAMES = AXES + """,
occ AS (SELECT *, row_number() OVER (PARTITION BY sample, gene ORDER BY gene_idx) AS r FROM genes),
rep AS (SELECT sample, gene, max(r) - 1 AS n_rep FROM occ GROUP BY sample, gene HAVING max(r) > 1),
bound AS (SELECT rep.sample, rep.gene, rep.n_rep + count(o.gene) AS lim
          FROM rep LEFT JOIN (SELECT DISTINCT sample, gene FROM genes) o
            ON o.sample = rep.sample AND starts_with(o.gene, rep.gene || '-')
          GROUP BY rep.sample, rep.gene, rep.n_rep),
cand AS (SELECT sample, gene, unnest(range(1, lim + 1)) AS k FROM bound),
free AS (SELECT c.sample, c.gene, c.gene || '-' || CAST(c.k AS VARCHAR) AS name,
                row_number() OVER (PARTITION BY c.sample, c.gene ORDER BY c.k) + 1 AS r
         FROM cand c
         WHERE NOT EXISTS (SELECT 1 FROM genes o WHERE o.sample = c.sample AND o.gene = c.gene || '-' || CAST(c.k AS VARCHAR))),
names AS (SELECT o.sample, o.gene_idx, o.gene_id, o.gene,
                 CASE WHEN o.r = 1 THEN o.gene ELSE f.name END AS unique_name
          FROM occ o LEFT JOIN free f ON f.sample = o.sample AND f.gene = o.gene AND f.r = o.r)"""

# Labelled long counts: repeated coordinates add up, zero sums and indices
# without an axis line drop out.
COUNTS = UNIQUE_NAMES + """,
summed AS (SELECT sample, gene_idx, cell_idx, sum(value) AS value FROM matrix_entries GROUP BY ALL),
counts AS (SELECT s.sample, c.cell, n.unique_name AS gene, n.gene_id, s.value
           FROM summed s JOIN names n USING (sample, gene_idx) JOIN cells c USING (sample, cell_idx)
           WHERE s.value <> 0)"""

# Ribosomal symbols of the gene-set file, after its two preamble lines.
RIBO = """
ribo AS (SELECT gene, count(*) AS n_lines FROM ribo_gene_set WHERE line_no > 2 GROUP BY gene)"""

# Per-cell QC metrics over all genes, for every barcode line.
METRICS = COUNTS + "," + RIBO + """,
flags AS (SELECT sample, unique_name AS gene, starts_with(unique_name, 'MT-') AS mt,
                 gene IN (SELECT gene FROM ribo) AS is_ribo FROM names),
per_cell AS (SELECT c.sample, c.cell,
                    count(*) FILTER (WHERE c.value > 0) AS n_genes_by_counts,
                    sum(c.value) AS total_counts,
                    coalesce(sum(c.value) FILTER (WHERE f.mt), 0.0) AS total_counts_mt,
                    coalesce(sum(c.value) FILTER (WHERE f.is_ribo), 0.0) AS total_counts_ribo
             FROM counts c JOIN flags f USING (sample, gene) GROUP BY c.sample, c.cell),
metrics AS (SELECT b.sample, b.cell,
                   CAST(coalesce(p.n_genes_by_counts, 0) AS BIGINT) AS n_genes_by_counts,
                   coalesce(p.total_counts, 0.0) AS total_counts,
                   coalesce(p.total_counts_mt, 0.0) AS total_counts_mt,
                   CASE WHEN coalesce(p.total_counts, 0.0) <> 0 THEN 100.0 * p.total_counts_mt / p.total_counts END
                     AS pct_counts_mt,
                   coalesce(p.total_counts_ribo, 0.0) AS total_counts_ribo,
                   CASE WHEN coalesce(p.total_counts, 0.0) <> 0 THEN 100.0 * p.total_counts_ribo / p.total_counts END
                     AS pct_counts_ribo
            FROM (SELECT DISTINCT sample, cell FROM cells) b LEFT JOIN per_cell p USING (sample, cell))"""

# The screen's QC: genes in >= 4 cells, cells with >= 200 of them, strictly
# below the 0.98 quantile of all-gene detection among survivors, and below
# 30% mitochondrial and 35% ribosomal counts.
QC = METRICS + """,
kept_genes AS (SELECT sample, gene, count(*) FILTER (WHERE value > 0) AS n_cells FROM counts
               GROUP BY sample, gene HAVING count(*) FILTER (WHERE value > 0) >= 4),
survivors AS (SELECT c.sample, c.cell, count(*) FILTER (WHERE c.value > 0) AS n_genes
              FROM counts c JOIN kept_genes k USING (sample, gene)
              GROUP BY c.sample, c.cell HAVING count(*) FILTER (WHERE c.value > 0) >= 200),
qlim AS (SELECT s.sample, s.cell, m.n_genes_by_counts,
                quantile_cont(m.n_genes_by_counts, 0.98) OVER (PARTITION BY s.sample) AS lim
         FROM survivors s JOIN metrics m USING (sample, cell)),
qc_cells AS (SELECT q.sample, q.cell FROM qlim q JOIN metrics m USING (sample, cell)
             WHERE q.n_genes_by_counts < q.lim AND m.pct_counts_mt < 30 AND m.pct_counts_ribo < 35),
qc_counts AS (SELECT c.sample, c.cell, c.gene, c.value FROM counts c
              JOIN qc_cells USING (sample, cell) JOIN kept_genes USING (sample, gene))"""

# Guide calls that pass the read and UMI limits; a NULL count passes.
KEPT_CALLS = """
kept_calls AS (SELECT DISTINCT sample, line_no, cell, barcode, read_count, umi_count FROM guide_calls
               WHERE NOT contains(barcode, 'unprocessed')
                 AND NOT coalesce(umi_count < 3, false) AND NOT coalesce(read_count < 100, false))"""

# Exact hits of every distinct guide on both strands: each chunk is extended
# with the start of the next one, and every occurrence is found by repeated
# substring search.
HITS = """
all_guides AS (SELECT DISTINCT barcode AS guide FROM guide_calls WHERE regexp_full_match(barcode, '[ACGT]+')),
pats AS (SELECT guide, guide AS pat, '+' AS strand FROM all_guides
         UNION ALL
         SELECT guide, reverse(translate(guide, 'ACGT', 'TGCA')), '-' FROM all_guides
         WHERE reverse(translate(guide, 'ACGT', 'TGCA')) <> guide),
chunks AS (SELECT DISTINCT chrom, "offset", upper(seq) AS seq FROM genome_chunks),
ext AS (SELECT a.chrom, a."offset" AS off, length(a.seq) AS n, a.seq || coalesce(left(b.seq, 64), '') AS s
        FROM chunks a LEFT JOIN chunks b ON b.chrom = a.chrom AND b."offset" = a."offset" + length(a.seq)),
found AS (
  SELECT p.guide, p.strand, p.pat, e.chrom, e.off, e.n, e.s, instr(e.s, p.pat) AS hit FROM ext e, pats p
  UNION ALL
  SELECT guide, strand, pat, chrom, off, n, s,
         CASE WHEN instr(substr(s, hit + 1), pat) = 0 THEN 0 ELSE hit + instr(substr(s, hit + 1), pat) END
  FROM found WHERE hit > 0),
hits AS (SELECT DISTINCT guide, chrom, off + hit - 1 AS start, off + hit - 1 + length(pat) AS "end", strand
         FROM found WHERE hit > 0 AND hit - 1 < n),
resolved AS (SELECT g.guide, count(h.guide) AS n_hits,
                    CASE WHEN count(h.guide) = 1 THEN min(h.chrom) END AS chrom,
                    CASE WHEN count(h.guide) = 1 THEN min(h.start) END AS start,
                    CASE WHEN count(h.guide) = 1 THEN min(h."end") END AS "end"
             FROM all_guides g LEFT JOIN hits h USING (guide) GROUP BY g.guide)"""

# Annotation rows as half-open intervals with gene ID and name taken by key.
FEATURES = """
features AS (
  SELECT chrom, feature, start - 1 AS lo, "end" AS hi, strand,
         CASE WHEN regexp_matches(attribute, '(^|;)\\s*gene_id\\s+"')
              THEN regexp_extract(attribute, '(^|;)\\s*gene_id\\s+"([^"]*)"', 2) END AS gene_id,
         CASE WHEN regexp_matches(attribute, '(^|;)\\s*gene_name\\s+"')
              THEN regexp_extract(attribute, '(^|;)\\s*gene_name\\s+"([^"]*)"', 2) END AS gene_name,
         regexp_extract(attribute, '"([^"]*)"[^"]*$', 1) AS last_value
  FROM gene_annotation WHERE NOT starts_with(chrom, '#'))"""

# Uniquely placed guides against the features they overlap (left join).
OVERLAPS = HITS + "," + FEATURES + """,
guide_overlaps AS (SELECT r.guide, r.chrom, r.start, r."end", f.feature, f.lo, f.hi, f.gene_id
             FROM (SELECT * FROM resolved WHERE n_hits = 1) r
             LEFT JOIN features f ON f.chrom = r.chrom AND r.start < f.hi AND f.lo < r."end")"""

# Kept calls with their guide's placement; no unique place means control.
SPLIT = KEPT_CALLS + "," + OVERLAPS + """,
split AS (SELECT k.*, r.n_hits, r.chrom, r.start, r."end", r.start IS NULL AS is_control
          FROM kept_calls k LEFT JOIN resolved r ON r.guide = k.barcode)"""

# Each kept call assigned to the names of the genes its guide falls in.
ASSIGN = SPLIT + """,
guide_genes AS (SELECT DISTINCT guide, gene_id FROM guide_overlaps WHERE gene_id IS NOT NULL),
assigned AS (
  SELECT sample, cell, barcode AS guide, read_count, n_hits, chrom, start, "end",
         'Control' AS target_id, 'Control' AS target, true AS is_control
  FROM split WHERE is_control
  UNION
  SELECT s.sample, s.cell, s.barcode, s.read_count, s.n_hits, s.chrom, s.start, s."end", NULL, NULL, false
  FROM split s WHERE NOT s.is_control AND NOT EXISTS (SELECT 1 FROM guide_genes g WHERE g.guide = s.barcode)
  UNION
  SELECT s.sample, s.cell, s.barcode, s.read_count, s.n_hits, s.chrom, s.start, s."end", g.gene_id, n.gene_name, false
  FROM split s JOIN guide_genes g ON g.guide = s.barcode JOIN gene_names n ON n.gene_id = g.gene_id
  WHERE NOT s.is_control),
selected AS (SELECT DISTINCT sample, cell, guide, read_count, target_id, target, is_control FROM assigned
             WHERE is_control OR target IN (SELECT gene_name FROM target_genes))"""

# The labelled, normalised table of QC-passing cells on the genes kept in
# every labelled sample.
TABLE = QC + "," + ASSIGN + """,
labels AS (SELECT DISTINCT s.sample, s.cell, s.guide, s.target, s.is_control FROM selected s
           WHERE (s.sample, s.cell) IN (SELECT sample, cell FROM qc_counts)),
shared AS (SELECT gene FROM kept_genes WHERE sample IN (SELECT sample FROM labels)
           GROUP BY gene HAVING count(DISTINCT sample) = (SELECT count(DISTINCT sample) FROM labels)),
norm AS (SELECT sample, cell, gene,
                log2(1 + value / sum(value) OVER (PARTITION BY sample, cell) * 10000) AS norm
         FROM qc_counts),
pt AS (SELECT n.sample, n.cell, split_part(n.sample, '_', 2) AS condition,
              'rep' || split_part(n.sample, '_', 3) AS replicate,
              l.guide, l.target, l.is_control, n.gene, n.norm AS value
       FROM norm n JOIN labels l USING (sample, cell)
       WHERE n.norm <> 0 AND n.gene IN (SELECT gene FROM shared))"""


def _query(steps: str, final: str) -> str:
    return "WITH RECURSIVE" + steps + "\n" + final.strip() + "\n"


# ---- inputs and count matrix -------------------------------------------------

DISCOVER_SAMPLES_SQL = _query("""
files AS (SELECT DISTINCT path FROM input_files),
parts AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name,
                 regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder FROM files),
typed AS (SELECT path, folder, regexp_extract(name, '^(.*)_[^_]*$', 1) AS sample,
                 regexp_extract(name, '_([^_]*)$', 1) AS kind FROM parts WHERE contains(name, '_')),
sample_files AS (SELECT * FROM typed
                 WHERE (folder = 'raw' AND kind IN ('matrix.mtx', 'genes.tsv', 'barcodes.tsv'))
                    OR (folder = 'sgRNAmapping' AND kind = 'sgRNA.tsv'))""", """
SELECT sample,
       split_part(sample, '_', 2) AS condition,
       'rep' || split_part(sample, '_', 3) AS replicate,
       count(*) FILTER (WHERE kind = 'matrix.mtx') AS n_matrix,
       count(*) FILTER (WHERE kind = 'genes.tsv') AS n_genes,
       count(*) FILTER (WHERE kind = 'barcodes.tsv') AS n_barcodes,
       count(*) FILTER (WHERE kind = 'sgRNA.tsv') AS n_guides,
       count(*) FILTER (WHERE kind = 'matrix.mtx') = 1 AND count(*) FILTER (WHERE kind = 'genes.tsv') = 1
         AND count(*) FILTER (WHERE kind = 'barcodes.tsv') = 1 AND count(*) FILTER (WHERE kind = 'sgRNA.tsv') = 1
         AS complete
FROM sample_files GROUP BY sample""")

PARSE_SAMPLE_NAME_SQL = """
SELECT DISTINCT sample, split_part(sample, '_', 1) AS accession, split_part(sample, '_', 2) AS condition,
       'rep' || split_part(sample, '_', 3) AS replicate
FROM cell_barcodes
"""

MAKE_UNIQUE_GENE_NAMES_SQL = _query(UNIQUE_NAMES, """
SELECT sample, gene_idx, gene_id, gene, unique_name FROM names""")

SUM_REPEATED_COORDINATES_SQL = _query(AXES + """,
sizes AS (SELECT g.sample, g.n_genes, c.n_cells
          FROM (SELECT sample, count(*) AS n_genes FROM genes GROUP BY sample) g
          JOIN (SELECT sample, count(*) AS n_cells FROM cells GROUP BY sample) c USING (sample))""", """
SELECT e.sample, e.gene_idx, e.cell_idx, sum(e.value) AS value, count(*) AS n_lines
FROM matrix_entries e JOIN sizes s USING (sample)
WHERE e.gene_idx BETWEEN 1 AND s.n_genes AND e.cell_idx BETWEEN 1 AND s.n_cells
GROUP BY e.sample, e.gene_idx, e.cell_idx""")

BUILD_COUNT_MATRIX_SQL = _query(COUNTS, """
SELECT sample, cell, gene, gene_id, value FROM counts""")

TOP_CELLS_BY_TOTAL_SQL = _query(COUNTS, """
SELECT sample, cell, total, rank FROM (
  SELECT sample, cell, total, row_number() OVER (PARTITION BY sample ORDER BY total DESC, cell ASC) AS rank
  FROM (SELECT sample, cell, sum(value) AS total FROM counts GROUP BY sample, cell))
WHERE rank <= 1000""")

COMMON_GENES_SQL = _query(UNIQUE_NAMES, """
SELECT unique_name AS gene, count(DISTINCT sample) AS n_samples FROM names GROUP BY unique_name
HAVING count(DISTINCT sample) = (SELECT count(DISTINCT sample) FROM names)""")

SAMPLE_SUMMARY_SQL = _query(QC + "," + KEPT_CALLS, """
SELECT c.sample, c.cells, coalesce(g.genes, 0) AS genes, coalesce(e.entries, 0) AS entries,
       coalesce(e.total, 0.0) AS total, coalesce(q.qc_cells, 0) AS qc_cells, coalesce(q.qc_genes, 0) AS qc_genes,
       coalesce(u.guided_cells, 0) AS guided_cells
FROM (SELECT sample, count(*) AS cells FROM cells GROUP BY sample) c
LEFT JOIN (SELECT sample, count(*) AS genes FROM genes GROUP BY sample) g USING (sample)
LEFT JOIN (SELECT sample, count(*) AS entries, sum(value) AS total FROM matrix_entries GROUP BY sample) e USING (sample)
LEFT JOIN (SELECT sample, count(DISTINCT cell) AS qc_cells, count(DISTINCT gene) AS qc_genes FROM qc_counts
           GROUP BY sample) q USING (sample)
LEFT JOIN (SELECT b.sample, count(DISTINCT b.cell) AS guided_cells FROM cells b
           WHERE (b.sample, b.cell) IN (SELECT sample, cell FROM kept_calls) GROUP BY b.sample) u USING (sample)""")

WIDE_MATRIX_EXPORT_SQL = _query(QC + """,
qc_cell_pos AS (SELECT sample, cell, row_number() OVER (PARTITION BY sample ORDER BY cell) AS pos
                FROM (SELECT DISTINCT sample, cell FROM qc_counts)),
grid AS (SELECT k.sample, k.gene, p.cell, p.pos FROM kept_genes k LEFT JOIN qc_cell_pos p USING (sample))""", """
SELECT g.sample, g.gene, coalesce(list(coalesce(q.value, 0.0) ORDER BY g.pos) FILTER (WHERE g.pos IS NOT NULL), []) AS "values"
FROM grid g LEFT JOIN qc_counts q USING (sample, gene, cell)
GROUP BY g.sample, g.gene""")

# ---- annotation and gene lists ------------------------------------------------

PARSE_GTF_FEATURES_SQL = _query(FEATURES, """
SELECT chrom, feature, lo, hi, strand, gene_id, gene_name, last_value FROM features""")

RIBOSOMAL_GENE_LIST_SQL = _query(RIBO, """
SELECT gene, n_lines FROM ribo""")

MAP_GENE_NAMES_SQL = _query(FEATURES + """,
ann AS (SELECT gene_id, min(gene_name) AS annotation_name FROM features GROUP BY gene_id)""", """
SELECT DISTINCT a.gene_id, n.gene_name, a.annotation_name,
       coalesce(a.annotation_name = n.gene_name, false) AS agrees
FROM ann a JOIN gene_names n ON n.gene_id = a.gene_id""")

FLAG_GENE_SETS_SQL = _query(UNIQUE_NAMES + "," + RIBO, """
SELECT sample, gene_idx, unique_name, starts_with(unique_name, 'MT-') AS mt, gene IN (SELECT gene FROM ribo) AS ribo
FROM names""")

# ---- guide calls ------------------------------------------------------------------

FILTER_GUIDE_CALLS_SQL = _query(KEPT_CALLS, """
SELECT sample, line_no, cell, barcode, read_count, umi_count FROM kept_calls""")

REPEATED_GUIDE_CALLS_SQL = """
SELECT sample, line_no, barcode, cell, occurrence FROM (
  SELECT sample, line_no, barcode, cell,
         row_number() OVER (PARTITION BY sample, barcode ORDER BY line_no) AS occurrence
  FROM (SELECT DISTINCT sample, line_no, barcode, cell FROM guide_calls))
WHERE occurrence > 1
"""

HEAD_GUIDE_CALLS_SQL = _query(KEPT_CALLS, """
SELECT sample, line_no, cell, barcode, read_count, umi_count FROM (
  SELECT *, row_number() OVER (PARTITION BY sample ORDER BY line_no) AS r FROM kept_calls)
WHERE r <= 100""")

GUIDE_CALL_FILTER_REPORT_SQL = """
SELECT sample,
       count(*) AS lines,
       count(*) FILTER (WHERE contains(barcode, 'unprocessed')) AS unprocessed,
       count(*) FILTER (WHERE NOT contains(barcode, 'unprocessed') AND umi_count < 3) AS low_umi,
       count(*) FILTER (WHERE NOT contains(barcode, 'unprocessed') AND NOT coalesce(umi_count < 3, false)
                          AND read_count < 100) AS low_reads,
       count(*) FILTER (WHERE NOT contains(barcode, 'unprocessed') AND NOT coalesce(umi_count < 3, false)
                          AND NOT coalesce(read_count < 100, false)) AS kept,
       count(*) FILTER (WHERE read_count IS NULL OR umi_count IS NULL) AS null_counts
FROM (SELECT DISTINCT * FROM guide_calls) GROUP BY sample
"""

GUIDES_PER_CELL_SQL = _query(KEPT_CALLS, """
SELECT sample, n_guides, count(*) AS n_cells FROM (
  SELECT sample, cell, count(DISTINCT barcode) AS n_guides FROM kept_calls GROUP BY sample, cell)
GROUP BY sample, n_guides""")

CELLS_PER_GUIDE_SAMPLE_SQL = _query(KEPT_CALLS + "," + AXES, """
SELECT k.sample, k.barcode, count(DISTINCT k.cell) AS n_cells, count(*) AS n_lines, sum(k.read_count) AS reads,
       count(DISTINCT CASE WHEN (k.sample, k.cell) IN (SELECT sample, cell FROM cells) THEN k.cell END)
         AS matrix_cells
FROM kept_calls k GROUP BY k.sample, k.barcode""")

# ---- guide location and assignment ---------------------------------------------

LOCATE_GUIDES_SQL = _query(HITS, """
SELECT guide, chrom, start, "end", strand FROM hits""")

RESOLVE_UNIQUE_HITS_SQL = _query(HITS, """
SELECT guide, n_hits, chrom, start, "end" FROM resolved""")

OVERLAP_GUIDES_GENES_SQL = _query(OVERLAPS, """
SELECT guide, chrom, start, "end", feature, lo, hi, gene_id FROM guide_overlaps""")

GUIDE_TARGET_GENES_SQL = _query(OVERLAPS, """
SELECT o.guide, o.gene_id, count(*) AS n_features,
       coalesce((SELECT list(DISTINCT n.gene_name ORDER BY n.gene_name) FROM gene_names n WHERE n.gene_id = o.gene_id),
                []) AS gene_names
FROM guide_overlaps o WHERE o.gene_id IS NOT NULL GROUP BY o.guide, o.gene_id""")

SPLIT_TARGETS_CONTROLS_SQL = _query(SPLIT, """
SELECT sample, line_no, cell, barcode, read_count, umi_count, n_hits, chrom, start, "end", is_control FROM split""")

ASSIGN_GUIDES_SQL = _query(ASSIGN, """
SELECT sample, cell, guide, read_count, n_hits, chrom, start, "end", target_id, target, is_control FROM assigned""")

ASSIGN_GUIDES_BY_ID_SQL = _query(ASSIGN, """
SELECT DISTINCT s.sample, s.cell, s.barcode AS guide, s.read_count, s.n_hits, s.chrom, s.start, s."end",
       CASE WHEN s.n_hits = 0 THEN 'Control' ELSE g.gene_id END AS target_id,
       CASE WHEN s.n_hits = 0 THEN 'Control' ELSE g.gene_id END AS target, s.n_hits = 0 AS is_control
FROM split s LEFT JOIN guide_genes g ON g.guide = s.barcode WHERE s.n_hits <= 1""")

SELECT_TARGET_ASSIGNMENTS_SQL = _query(ASSIGN, """
SELECT sample, cell, guide, read_count, target_id, target, is_control FROM selected""")

# ---- quality control ------------------------------------------------------------

CELL_QC_METRICS_SQL = _query(METRICS, """
SELECT sample, cell, n_genes_by_counts, total_counts, total_counts_mt, pct_counts_mt,
       total_counts_ribo, pct_counts_ribo FROM metrics""")

GENE_QC_METRICS_SQL = _query(COUNTS + """,
n_axis_cells AS (SELECT sample, count(*) AS n FROM cells GROUP BY sample),
per_gene AS (SELECT sample, gene, count(*) FILTER (WHERE value > 0) AS det, sum(value) AS total FROM counts
             GROUP BY sample, gene)""", """
SELECT n.sample, n.unique_name AS gene, coalesce(p.det, 0) AS n_cells_by_counts,
       coalesce(p.total, 0.0) AS total_counts, coalesce(p.total, 0.0) / c.n AS mean_counts,
       100.0 * (1 - coalesce(p.det, 0) / c.n) AS pct_dropout_by_counts
FROM names n LEFT JOIN per_gene p ON p.sample = n.sample AND p.gene = n.unique_name
LEFT JOIN n_axis_cells c ON c.sample = n.sample""")

FILTER_GENES_MIN_CELLS_SQL = _query(QC, """
SELECT sample, gene, n_cells FROM kept_genes""")

FILTER_CELLS_MIN_GENES_SQL = _query(QC, """
SELECT sample, cell, n_genes FROM survivors""")

GENE_COUNT_QUANTILE_LIMIT_SQL = _query(QC, """
SELECT sample, cell, n_genes_by_counts, lim AS "limit", n_genes_by_counts < lim AS kept FROM qlim""")

QC_FILTER_COUNTS_SQL = _query(QC, """
SELECT sample, cell, gene, value FROM qc_counts""")

QC_DISTRIBUTION_SQL = _query(METRICS + """,
long AS (UNPIVOT (SELECT sample, CAST(n_genes_by_counts AS DOUBLE) AS n_genes_by_counts, total_counts,
                         pct_counts_mt, pct_counts_ribo FROM metrics WHERE total_counts > 0)
         ON n_genes_by_counts, total_counts, pct_counts_mt, pct_counts_ribo INTO NAME metric VALUE x)""", """
SELECT sample, metric, count(x) AS n, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS p75, max(x) AS max, avg(x) AS mean
FROM long GROUP BY sample, metric""")

# ---- normalisation and the labelled table ----------------------------------------

NORMALIZE_LOG2_SQL = _query(QC, """
SELECT sample, cell, gene, log2(1 + value / t * 10000) AS norm FROM (
  SELECT *, sum(value) OVER (PARTITION BY sample, cell) AS t FROM qc_counts) WHERE t > 0""")

NORMALIZE_LOG1P_SQL = _query(COUNTS, """
SELECT sample, cell, gene, ln(1 + 10000 * value / t) AS norm FROM (
  SELECT *, sum(value) OVER (PARTITION BY sample, cell) AS t FROM counts) WHERE t > 0""")

BUILD_PERTURBATION_TABLE_SQL = _query(TABLE, """
SELECT sample, cell, condition, replicate, guide, target, is_control, gene, value FROM pt""")

DROP_INCOMPLETE_GENES_SQL = _query(TABLE, """
SELECT gene, count(*) AS n_rows FROM pt GROUP BY gene
HAVING count(*) FILTER (WHERE value IS NULL OR isnan(value)) = 0""")

TOP_FRACTION_CELLS_SQL = _query(TABLE + """,
scores AS (SELECT sample, cell, sum(value) AS score FROM (SELECT DISTINCT sample, cell, gene, value FROM pt)
           GROUP BY sample, cell)""", """
SELECT sample, cell, score FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, sample ASC, cell ASC) AS r FROM scores)
WHERE r <= floor(0.25 * (SELECT count(*) FROM scores))""")

GROUP_MEAN_PROFILE_SQL = _query(TABLE + """,
grp AS (SELECT condition, target, count(*) AS n_cells FROM (SELECT DISTINCT condition, target, sample, cell FROM pt)
        GROUP BY condition, target),
sums AS (SELECT condition, target, gene, sum(value) AS s
         FROM (SELECT DISTINCT condition, target, sample, cell, gene, value FROM pt) GROUP BY condition, target, gene)""",
"""
SELECT g.condition, g.target, x.gene, g.n_cells, coalesce(s.s, 0.0) / g.n_cells AS mean
FROM grp g CROSS JOIN (SELECT DISTINCT gene FROM pt) x
LEFT JOIN sums s ON s.condition = g.condition AND s.target = g.target AND s.gene = x.gene""")

PSEUDOBULK_COUNTS_SQL = _query(TABLE + """,
per_target AS (SELECT DISTINCT sample, cell, target FROM labels)""", """
SELECT q.sample, p.target, q.gene, sum(q.value) AS counts,
       (SELECT count(*) FROM per_target t WHERE t.sample = q.sample AND t.target = p.target) AS n_cells
FROM qc_counts q JOIN per_target p USING (sample, cell)
GROUP BY q.sample, p.target, q.gene HAVING sum(q.value) <> 0""")

KNOCKDOWN_EFFICIENCY_SQL = _query(TABLE + """,
cells_t AS (SELECT DISTINCT condition, target, sample, cell FROM pt),
nt AS (SELECT condition, target, count(*) AS n_cells FROM cells_t WHERE target <> 'Control' GROUP BY ALL),
nc AS (SELECT condition, count(*) AS n_ctrl FROM cells_t WHERE target = 'Control' GROUP BY ALL),
own AS (SELECT condition, target, sum(value) AS s
        FROM (SELECT DISTINCT condition, target, sample, cell, value FROM pt WHERE gene = target) GROUP BY ALL),
ctl AS (SELECT condition, gene, sum(value) AS s
        FROM (SELECT DISTINCT condition, sample, cell, gene, value FROM pt WHERE target = 'Control') GROUP BY ALL),
kd AS (SELECT nt.condition, nt.target, nt.n_cells, coalesce(own.s, 0.0) / nt.n_cells AS target_mean,
              coalesce(ctl.s, 0.0) / nc.n_ctrl AS control_mean
       FROM nt LEFT JOIN own USING (condition, target) LEFT JOIN nc USING (condition)
       LEFT JOIN ctl ON ctl.condition = nt.condition AND ctl.gene = nt.target
       WHERE nt.target IN (SELECT gene FROM pt))""", """
SELECT condition, target, n_cells, target_mean, control_mean,
       CASE WHEN control_mean <> 0 THEN target_mean / control_mean END AS ratio
FROM kd""")

TARGET_COVERAGE_SQL = _query(TABLE + """,
lab AS (SELECT DISTINCT sample, cell, split_part(sample, '_', 2) AS condition,
               'rep' || split_part(sample, '_', 3) AS replicate, guide, target FROM labels),
per_guide AS (SELECT condition, target, guide, count(DISTINCT (sample, cell)) AS n FROM lab
              GROUP BY condition, target, guide)""", """
SELECT t.condition, t.target,
       (SELECT count(*) FROM per_guide g WHERE g.condition = t.condition AND g.target = t.target) AS n_guides,
       count(DISTINCT (t.sample, t.cell)) AS n_cells, count(DISTINCT t.replicate) AS n_replicates,
       (SELECT min(n) FROM per_guide g WHERE g.condition = t.condition AND g.target = t.target)
         AS min_cells_per_guide
FROM lab t GROUP BY t.condition, t.target""")


def reference_queries() -> dict[str, str]:
    """Job name to the DuckDB SQL of its result."""
    return {
        "discover_samples": DISCOVER_SAMPLES_SQL,
        "parse_sample_name": PARSE_SAMPLE_NAME_SQL,
        "make_unique_gene_names": MAKE_UNIQUE_GENE_NAMES_SQL,
        "sum_repeated_coordinates": SUM_REPEATED_COORDINATES_SQL,
        "build_count_matrix": BUILD_COUNT_MATRIX_SQL,
        "top_cells_by_total": TOP_CELLS_BY_TOTAL_SQL,
        "common_genes": COMMON_GENES_SQL,
        "sample_summary": SAMPLE_SUMMARY_SQL,
        "wide_matrix_export": WIDE_MATRIX_EXPORT_SQL,
        "parse_gtf_features": PARSE_GTF_FEATURES_SQL,
        "ribosomal_gene_list": RIBOSOMAL_GENE_LIST_SQL,
        "map_gene_names": MAP_GENE_NAMES_SQL,
        "flag_gene_sets": FLAG_GENE_SETS_SQL,
        "filter_guide_calls": FILTER_GUIDE_CALLS_SQL,
        "guide_calls_stream": FILTER_GUIDE_CALLS_SQL,
        "repeated_guide_calls": REPEATED_GUIDE_CALLS_SQL,
        "head_guide_calls": HEAD_GUIDE_CALLS_SQL,
        "guide_call_filter_report": GUIDE_CALL_FILTER_REPORT_SQL,
        "guides_per_cell": GUIDES_PER_CELL_SQL,
        "cells_per_guide_sample": CELLS_PER_GUIDE_SAMPLE_SQL,
        "locate_guides": LOCATE_GUIDES_SQL,
        "resolve_unique_hits": RESOLVE_UNIQUE_HITS_SQL,
        "overlap_guides_genes": OVERLAP_GUIDES_GENES_SQL,
        "guide_target_genes": GUIDE_TARGET_GENES_SQL,
        "split_targets_controls": SPLIT_TARGETS_CONTROLS_SQL,
        "assign_guides_by_id": ASSIGN_GUIDES_BY_ID_SQL,
        "assign_guides": ASSIGN_GUIDES_SQL,
        "select_target_assignments": SELECT_TARGET_ASSIGNMENTS_SQL,
        "cell_qc_metrics": CELL_QC_METRICS_SQL,
        "gene_qc_metrics": GENE_QC_METRICS_SQL,
        "filter_genes_min_cells": FILTER_GENES_MIN_CELLS_SQL,
        "filter_cells_min_genes": FILTER_CELLS_MIN_GENES_SQL,
        "gene_count_quantile_limit": GENE_COUNT_QUANTILE_LIMIT_SQL,
        "qc_filter_counts": QC_FILTER_COUNTS_SQL,
        "qc_distribution": QC_DISTRIBUTION_SQL,
        "normalize_log2": NORMALIZE_LOG2_SQL,
        "normalize_log1p": NORMALIZE_LOG1P_SQL,
        "build_perturbation_table": BUILD_PERTURBATION_TABLE_SQL,
        "drop_incomplete_genes": DROP_INCOMPLETE_GENES_SQL,
        "top_fraction_cells": TOP_FRACTION_CELLS_SQL,
        "group_mean_profile": GROUP_MEAN_PROFILE_SQL,
        "pseudobulk_counts": PSEUDOBULK_COUNTS_SQL,
        "knockdown_efficiency": KNOCKDOWN_EFFICIENCY_SQL,
        "target_coverage": TARGET_COVERAGE_SQL,
    }
