"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each constant is a complete query over the input tables registered as views
under their own names.  Tests run them next to the Spark jobs and compare
the results; the constants are built from shared common-table expressions
so each rule is written once.
"""

STANDARD = "('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22','X','Y')"

# Store rows (SSM) of the mutation export.
STORE_FROM_EXPORT = f"""
export_lines AS (
  SELECT icgc_donor_id AS donor_id, icgc_mutation_id AS mutation_id,
         regexp_replace(chromosome, '^chr', '') AS chromosome,
         CASE mutation_type WHEN 'single base substitution' THEN 'SBS'
              WHEN 'insertion of <=200bp' THEN 'INS' WHEN 'deletion of <=200bp' THEN 'DEL'
              WHEN 'multiple base substitution (>=2bp and <=200bp)' THEN 'MBS' END AS t,
         chromosome_start, mutated_from_allele AS f, mutated_to_allele AS a
  FROM somatic_mutations
),
export_variants AS (
  SELECT donor_id, mutation_id, chromosome, t,
         CASE WHEN t IN ('INS','DEL') THEN chromosome_start - 1 ELSE chromosome_start END AS position,
         CASE WHEN t = 'INS' THEN 'N' WHEN t = 'DEL' THEN 'N' || f ELSE f END AS ref,
         CASE WHEN t = 'INS' THEN 'N' || a WHEN t = 'DEL' THEN 'N' ELSE a END AS alt
  FROM export_lines WHERE chromosome IN {STANDARD}
),
export_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY donor_id, mutation_id
                                 ORDER BY chromosome, position, ref, alt, t) AS rn
    FROM export_variants) WHERE rn = 1
),
ssm AS (
  SELECT CAST(('0x' || substr(md5('0:' || donor_id || ':' || mutation_id), 1, 15)) AS BIGINT) AS ssm_id,
         false AS is_simulated, mutation_id, donor_id, chromosome,
         CAST(position AS BIGINT) AS start,
         CAST(CASE WHEN t IN ('MBS','DEL') THEN position + length(ref) - 1 ELSE position END AS BIGINT) AS "end",
         t AS mutation_type, substr(ref, 1, 200) AS reference_genome_allele,
         substr(ref, 1, 200) AS mutated_from_allele, substr(alt, 1, 200) AS mutated_to_allele
  FROM export_first
)"""

# Chromosome sequences of the FASTA genome lines.
GENOME = """
genome_marked AS (
  SELECT line_no, line,
         max(CASE WHEN line LIKE '>%' THEN line_no END) OVER (ORDER BY line_no) AS header_no
  FROM genome_lines
),
genome_names AS (
  SELECT line_no AS header_no,
         regexp_replace(regexp_extract(line, '^>\\s*(\\S*)', 1), '^chr', '') AS chromosome
  FROM genome_lines WHERE line LIKE '>%'
),
genome AS (
  SELECT n.chromosome, string_agg(regexp_replace(m.line, '\\s', '', 'g'), '' ORDER BY m.line_no) AS seq
  FROM genome_marked m JOIN genome_names n USING (header_no)
  WHERE m.line NOT LIKE '>%'
  GROUP BY n.chromosome
)"""

CONTEXTS = """
trio AS (
  SELECT s.ssm_id, upper(substr(g.seq, CAST(s.start - 1 AS INTEGER), 3)) AS t3, upper(s.mutated_to_allele) AS y
  FROM ssm s JOIN genome g ON g.chromosome = s.chromosome
  WHERE s.mutation_type = 'SBS' AND s.start >= 2
),
contexts AS (
  SELECT ssm_id,
         CASE WHEN substr(t3, 2, 1) IN ('C','T')
              THEN substr(t3, 1, 1) || '[' || substr(t3, 2, 1) || '>' || y || ']' || substr(t3, 3, 1)
              ELSE translate(substr(t3, 3, 1), 'ACGT', 'TGCA') || '[' || translate(substr(t3, 2, 1), 'ACGT', 'TGCA')
                   || '>' || translate(y, 'ACGT', 'TGCA') || ']' || translate(substr(t3, 1, 1), 'ACGT', 'TGCA') END AS context
  FROM trio
  WHERE length(t3) = 3 AND regexp_full_match(t3, '[ACGT]{3}') AND regexp_full_match(y, '[ACGT]')
        AND y <> substr(t3, 2, 1)
)"""

ALL_CONTEXTS = """
classes AS (
  SELECT l.b || '[' || x.b || '>' || y.b || ']' || r.b AS context
  FROM (VALUES ('A'),('C'),('G'),('T')) l(b), (VALUES ('C'),('T')) x(b),
       (VALUES ('A'),('C'),('G'),('T')) y(b), (VALUES ('A'),('C'),('G'),('T')) r(b)
  WHERE y.b <> x.b
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


POPULATE_FROM_ICGC = _with(STORE_FROM_EXPORT) + " SELECT * FROM ssm"

ANNOTATE_CONTEXT = _with(STORE_FROM_EXPORT, GENOME, CONTEXTS) + " SELECT ssm_id, context FROM contexts"

DONOR_SPECTRUM = _with(STORE_FROM_EXPORT, GENOME, CONTEXTS, ALL_CONTEXTS) + """,
totals AS (SELECT donor_id, count(*) AS n FROM ssm GROUP BY donor_id),
counts AS (SELECT s.donor_id, c.context, count(*) AS k FROM ssm s JOIN contexts c USING (ssm_id) GROUP BY 1, 2)
SELECT t.donor_id, cl.context, CAST(coalesce(k, 0) AS BIGINT) AS count,
       round(coalesce(k, 0) / t.n, 6) AS share
FROM totals t CROSS JOIN classes cl LEFT JOIN counts c ON c.donor_id = t.donor_id AND c.context = cl.context"""

ANNOTATE_FREQUENCY = _with(STORE_FROM_EXPORT) + """
SELECT ssm_id, CAST(count(*) OVER (PARTITION BY mutation_id) AS INTEGER) AS frequency FROM ssm"""

SELECT_COHORT = _with(STORE_FROM_EXPORT) + """
SELECT * FROM ssm WHERE NOT is_simulated AND donor_id IN
  (SELECT icgc_donor_id FROM donors WHERE primary_site = 'Liver')"""

ATTACH_DONOR_LABELS = _with(STORE_FROM_EXPORT) + """
SELECT d.donor_id, x.project_code, x.primary_site AS label
FROM (SELECT DISTINCT donor_id FROM ssm) d LEFT JOIN donors x ON x.icgc_donor_id = d.donor_id"""

INTERVALS = f"""
intervals AS (
  SELECT track, sub_track, regexp_replace(chromosome, '^chr', '') AS chromosome, start0, end0, name, score
  FROM track_intervals
  WHERE regexp_replace(chromosome, '^chr', '') IN {STANDARD} AND end0 > start0
)"""


def _hits(track: str) -> str:
    return f"""
hits AS (
  SELECT s.ssm_id, i.sub_track, i.start0, i.end0, i.name, i.score
  FROM ssm s JOIN intervals i ON i.chromosome = s.chromosome AND i.start0 < s."end" AND s.start - 1 < i.end0
  WHERE i.track = '{track}'
)"""


def _max_integer(track: str) -> str:
    return _with(STORE_FROM_EXPORT, INTERVALS, _hits(track)) + f"""
SELECT ssm_id, CAST(round(max(score)) AS INTEGER) AS {track} FROM hits WHERE score IS NOT NULL GROUP BY ssm_id"""


ANNOTATE_DNASE = _max_integer("dnase")
ANNOTATE_REMAP = _max_integer("remap")
ANNOTATE_TARGETSCANS = _max_integer("targetscans")


def _flag(track: str) -> str:
    return _with(STORE_FROM_EXPORT, INTERVALS, _hits(track)) + f"""
SELECT s.ssm_id, s.ssm_id IN (SELECT ssm_id FROM hits) AS {track} FROM ssm s"""


ANNOTATE_GWAS = _flag("gwas")
ANNOTATE_WGRNA = _flag("wgrna")

ANNOTATE_INTERVAL_SCORE_STRATEGIES = _with(STORE_FROM_EXPORT, INTERVALS, _hits("dnase")) + """,
agg AS (
  SELECT ssm_id, max(score) AS "max", min(score) AS "min", avg(score) AS mean, median(score) AS median,
         sum(score) AS "sum", CAST(count(score) AS DOUBLE) AS "count", stddev_pop(score) AS stdev, var_pop(score) AS variance
  FROM hits WHERE score IS NOT NULL GROUP BY ssm_id
)
SELECT ssm_id, strategy, round(value, 6) AS value FROM agg
UNPIVOT (value FOR strategy IN ("max", "min", mean, median, "sum", "count", stdev, variance))"""


def _multi(track: str, integer: bool) -> str:
    value = "CAST(round(max(score)) AS INTEGER)" if integer else "max(score)"
    return _with(STORE_FROM_EXPORT, INTERVALS, _hits(track)) + f"""
SELECT ssm_id, lower('{track}_' || regexp_replace(coalesce(sub_track, ''), '[^A-Za-z0-9]+', '_', 'g')) AS "column",
       {value} AS value
FROM hits WHERE score IS NOT NULL GROUP BY 1, 2"""


ANNOTATE_ENCODE_TRACKS = _multi("encode", True)
ANNOTATE_RFECS_TRACKS = _multi("rfecs", False)
ANNOTATE_DBSUPER = _multi("dbsuper", True)

ANNOTATE_SEGMENTATION = _with(STORE_FROM_EXPORT, INTERVALS, _hits("segmentation")) + """
SELECT ssm_id, lower('segmentation_' || regexp_replace(coalesce(sub_track, ''), '[^A-Za-z0-9]+', '_', 'g')) AS "column",
       string_agg(name, ';' ORDER BY start0, end0, name) AS value
FROM hits WHERE name IS NOT NULL GROUP BY 1, 2"""

ANNOTATE_COPY_NUMBER = _with(STORE_FROM_EXPORT) + """,
segments AS (
  SELECT icgc_donor_id AS donor_id, regexp_replace(chromosome, '^chr', '') AS chromosome,
         chromosome_start - 1 AS start0, chromosome_end AS end0, segment_mean
  FROM cnv_segments WHERE segment_mean IS NOT NULL AND segment_mean <> 0
)
SELECT s.ssm_id, round(avg(g.segment_mean), 6) AS copy_number
FROM ssm s JOIN segments g ON g.donor_id = s.donor_id AND g.chromosome = s.chromosome
     AND g.start0 < s."end" AND s.start - 1 < g.end0 AND g.end0 > g.start0
GROUP BY s.ssm_id"""

READ_BED_INTERVALS = _with(INTERVALS) + """
SELECT track, sub_track, chromosome, CAST(start0 AS BIGINT) AS start0, CAST(end0 AS BIGINT) AS end0, name,
       CAST(score AS DOUBLE) AS score FROM intervals"""

READ_COPY_NUMBER_SEGMENTS = """
SELECT icgc_donor_id AS donor_id, regexp_replace(chromosome, '^chr', '') AS chromosome,
       CAST(chromosome_start - 1 AS BIGINT) AS start0, CAST(chromosome_end AS BIGINT) AS end0, segment_mean
FROM cnv_segments WHERE segment_mean IS NOT NULL AND segment_mean <> 0"""

ICGC_TO_VARIANTS = """
WITH v AS (
  SELECT icgc_donor_id AS donor_id, icgc_mutation_id AS mutation_id, chromosome,
         CASE mutation_type WHEN 'single base substitution' THEN 'SBS'
              WHEN 'insertion of <=200bp' THEN 'INS' WHEN 'deletion of <=200bp' THEN 'DEL'
              WHEN 'multiple base substitution (>=2bp and <=200bp)' THEN 'MBS' END AS type,
         chromosome_start, mutated_from_allele AS f, mutated_to_allele AS a
  FROM somatic_mutations
), w AS (
  SELECT donor_id, mutation_id, chromosome,
         CASE WHEN type IN ('INS','DEL') THEN chromosome_start - 1 ELSE chromosome_start END AS position,
         CASE WHEN type = 'INS' THEN 'N' WHEN type = 'DEL' THEN 'N' || f ELSE f END AS ref,
         CASE WHEN type = 'INS' THEN 'N' || a WHEN type = 'DEL' THEN 'N' ELSE a END AS alt, type
  FROM v
)
SELECT donor_id, mutation_id, chromosome, CAST(position AS BIGINT) AS position, ref, alt, type FROM (
  SELECT *, row_number() OVER (PARTITION BY donor_id, mutation_id ORDER BY chromosome, position, ref, alt, type) AS rn
  FROM w) WHERE rn = 1"""

# Stored order of a single-file table is its row order.
STAGED_SCORES = """
staged AS (
  SELECT track, chromosome, position, ref, alt, score, phred FROM (
    SELECT *, row_number() OVER (PARTITION BY track, chromosome, position, ref, alt ORDER BY ord DESC) AS rn FROM (
      SELECT track, regexp_replace(chromosome, '^chr', '') AS chromosome, position, ref, alt,
             raw_score AS score, phred_score AS phred, row_number() OVER () AS ord FROM allele_scores
      UNION ALL
      SELECT track, regexp_replace(chromosome, '^chr', '') AS chromosome, end0, ref, NULL, score, NULL,
             row_number() OVER () FROM position_scores)) WHERE rn = 1
)"""

STAGE_SCORE_TRACKS = _with(STAGED_SCORES) + " SELECT * FROM staged"

ANNOTATE_ALLELE_SCORES = _with(STORE_FROM_EXPORT, STAGED_SCORES) + """
SELECT s.ssm_id, max(CASE WHEN t.track = 'cadd' THEN t.phred END) AS cadd,
       max(CASE WHEN t.track = 'cadd' THEN t.score END) AS cadd_raw,
       max(CASE WHEN t.track = 'dann' THEN t.score END) AS dann
FROM ssm s JOIN staged t ON t.chromosome = s.chromosome AND t.position = s.start
     AND upper(t.ref) = upper(s.mutated_from_allele) AND upper(t.alt) = upper(s.mutated_to_allele)
WHERE t.track IN ('cadd', 'dann')
GROUP BY s.ssm_id"""

ANNOTATE_FUNSEQ2 = _with(STORE_FROM_EXPORT, STAGED_SCORES) + """
SELECT s.ssm_id, t.score AS funseq2
FROM ssm s JOIN staged t ON t.track = 'funseq2' AND t.chromosome = s.chromosome AND t.position = s.start
     AND upper(t.ref) = upper(s.mutated_from_allele)"""

ANNOTATE_PHYLOP = _with(STORE_FROM_EXPORT) + """,
p AS (
  SELECT chromosome, end0, score FROM (
    SELECT regexp_replace(chromosome, '^chr', '') AS chromosome, end0, score,
           row_number() OVER (PARTITION BY regexp_replace(chromosome, '^chr', ''), end0 ORDER BY ord DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS ord FROM position_scores)
    WHERE track = 'phylop' AND end0 - start0 = 1) WHERE rn = 1
)
SELECT s.ssm_id, p.score AS phylop FROM ssm s JOIN p ON p.chromosome = s.chromosome AND p.end0 = s.start"""

# ------------------------------------------------------------------ VCF --

VCF_RECORDS = f"""
vcf_body AS (
  SELECT line_id, file_name, line_no, string_split(line, chr(9)) AS f
  FROM vcf_lines WHERE NOT starts_with(line, '#') AND NOT regexp_full_match(line, '\\s*')
),
records AS (
  SELECT line_id, file_name, line_no, f[1] AS chrom, CAST(f[2] AS BIGINT) AS pos, trim(f[3]) AS id,
         f[4] AS ref, f[5] AS alt, f[6] AS qual, f[7] AS filter, f[8] AS info,
         CASE WHEN len(f) >= 9 THEN f[9] END AS tags
  FROM vcf_body WHERE len(f) >= 8 AND regexp_full_match(f[2], '[0-9]+')
),
tagged AS (
  SELECT *,
    coalesce(nullif(regexp_extract(coalesce(tags, ''), '(?:^|;)REF_ALLELE=([^;]+);', 1), ''), ref) AS reference_genome_allele,
    coalesce(nullif(regexp_extract(coalesce(tags, ''), '(?:^|;)DONOR_ID=([^;]+);', 1), ''), 'DOXXXXXX') AS donor_id,
    nullif(regexp_extract(coalesce(tags, ''), '(?:^|;)TYPE=([^;]+);', 1), '') AS type
  FROM records
),
variants AS (
  SELECT line_id, file_name, line_no, regexp_replace(chrom, '^chr', '') AS chromosome, pos AS start, info,
         coalesce(type, CASE WHEN ref = '-' THEN 'INS' WHEN alt = '-' THEN 'DEL'
                             WHEN length(ref) = 1 AND length(alt) = 1 THEN 'SBS' ELSE 'MBS' END) AS mutation_type,
         donor_id, reference_genome_allele, ref AS mutated_from_allele, alt AS mutated_to_allele, id
  FROM tagged WHERE NOT starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'background_')
),
variants2 AS (
  SELECT *, CASE WHEN mutation_type IN ('MBS','DEL') THEN start + length(mutated_from_allele) - 1 ELSE start END AS "end"
  FROM variants WHERE chromosome IN {STANDARD}
),
variants3 AS (
  SELECT *, CASE WHEN id = '.' THEN chromosome || '_' || start || '_' || "end" ELSE id END AS mutation_id FROM variants2
),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY donor_id, mutation_id ORDER BY file_name, line_no) AS rn
                 FROM variants3) WHERE rn = 1
),
vcf_ssm AS (
  SELECT CAST(('0x' || substr(md5('0:' || donor_id || ':' || mutation_id), 1, 15)) AS BIGINT) AS ssm_id,
         false AS is_simulated, mutation_id, donor_id, chromosome, CAST(start AS BIGINT) AS start,
         CAST("end" AS BIGINT) AS "end", mutation_type, substr(reference_genome_allele, 1, 200) AS reference_genome_allele,
         substr(mutated_from_allele, 1, 200) AS mutated_from_allele, substr(mutated_to_allele, 1, 200) AS mutated_to_allele
  FROM kept
)"""

PARSE_VCF_RECORDS = _with(VCF_RECORDS) + """
SELECT line_id, file_name, chrom, pos, id, ref, alt, qual, filter, info, tags FROM records"""

EXTRACT_VARIANT_TAGS = _with(VCF_RECORDS) + " SELECT line_id, reference_genome_allele, donor_id, type FROM tagged"

CLASSIFY_VCF_MUTATIONS = _with(VCF_RECORDS) + """
SELECT line_id,
  coalesce(type, CASE WHEN ref = '-' THEN 'INS' WHEN alt = '-' THEN 'DEL'
                      WHEN length(ref) = 1 AND length(alt) = 1 THEN 'SBS' ELSE 'MBS' END) AS dash_type,
  coalesce(type, CASE WHEN length(alt) > length(ref) THEN 'INS' WHEN length(alt) < length(ref) THEN 'DEL'
                      WHEN length(ref) = 1 THEN 'SBS' ELSE 'MBS' END) AS length_type
FROM tagged"""

POPULATE_FROM_VCF = _with(VCF_RECORDS) + " SELECT * FROM vcf_ssm"

STREAM_PARSE_VCF = _with(VCF_RECORDS) + """
SELECT line_id, chromosome, CAST(start AS BIGINT) AS start, CAST("end" AS BIGINT) AS "end", mutation_id, donor_id,
       mutation_type, reference_genome_allele, mutated_from_allele, mutated_to_allele
FROM variants3"""

ACCEPTED = (
    "('3_prime_UTR_variant','5_prime_UTR_premature_start_codon_gain_variant','5_prime_UTR_variant',"
    "'downstream_gene_variant','exon_variant','initiator_codon_variant','intergenic_region','intragenic_variant',"
    "'intron_variant','missense_variant','splice_acceptor_variant','splice_donor_variant','splice_region_variant',"
    "'start_lost','stop_gained','stop_lost','stop_retained_variant','synonymous_variant','upstream_gene_variant')"
)

ENTRIES = f"""
ann AS (
  SELECT line_id, mutation_id, entry_no, string_split(a, ',')[entry_no] AS entry FROM (
    SELECT line_id, mutation_id, a, unnest(range(1, len(string_split(a, ',')) + 1)) AS entry_no
    FROM (SELECT line_id, mutation_id, regexp_extract(info, '(?:^|;)ANN=([^;]*)', 1) AS a FROM {{source}}
          WHERE regexp_matches(info, '(?:^|;)ANN=')))
),
fields AS (SELECT line_id, mutation_id, entry_no, string_split(entry, '|') AS f FROM ann),
entries AS (
  SELECT line_id, mutation_id, CAST(entry_no AS INTEGER) AS entry_no, nullif(f[2], '') AS consequence_type,
         nullif(f[3], '') AS impact,
         CASE WHEN f[2] = 'intergenic_region' THEN NULL ELSE nullif(f[4], '') END AS gene_name,
         CASE WHEN f[2] = 'intergenic_region' THEN NULL ELSE nullif(f[5], '') END AS gene_id,
         nullif(f[8], '') AS transcript_biotype, nullif(f[11], '') AS protein_change,
         TRY_CAST(nullif(string_split(f[13], '/')[1], '') AS BIGINT) AS cds_position
  FROM fields WHERE f[2] IN {ACCEPTED}
)"""

EXPLODE_CONSEQUENCES = _with(VCF_RECORDS, ENTRIES.replace("{source}", "variants3")) + """
SELECT line_id, entry_no, consequence_type, impact, gene_name, gene_id, transcript_biotype, protein_change, cds_position
FROM entries"""

# --------------------------------------------------------- evaluation --

SCORES = """
scores AS (SELECT DISTINCT sample_id, fold, actual, class, probability FROM class_scores),
preds AS (
  SELECT sample_id, min(fold) AS fold, min(actual) AS actual,
         arg_min(class, (-probability, class)) AS predicted, max(probability) AS probability
  FROM scores GROUP BY sample_id
),
names AS (SELECT actual AS c FROM scores UNION SELECT class FROM scores)"""

CLASS_PREDICTIONS = _with(SCORES) + " SELECT sample_id, CAST(fold AS INTEGER) AS fold, actual, predicted, probability FROM preds"

CONFUSION_MATRIX = _with(SCORES) + """,
counts AS (SELECT actual, predicted, count(*) AS k FROM preds GROUP BY 1, 2),
totals AS (SELECT actual, count(*) AS n FROM preds GROUP BY 1)
SELECT a.c AS actual, p.c AS predicted, CAST(coalesce(k, 0) AS BIGINT) AS count,
       CASE WHEN n > 0 THEN round(coalesce(k, 0) / n, 6) END AS share
FROM names a CROSS JOIN names p
LEFT JOIN counts k ON k.actual = a.c AND k.predicted = p.c
LEFT JOIN totals t ON t.actual = a.c"""

CLASSIFICATION_REPORT = _with(SCORES) + """,
per AS (
  SELECT n.c AS class,
         sum(CASE WHEN predicted = n.c AND actual <> n.c THEN 1 ELSE 0 END) AS FP,
         sum(CASE WHEN actual = n.c AND predicted <> n.c THEN 1 ELSE 0 END) AS FN,
         sum(CASE WHEN actual = n.c AND predicted = n.c THEN 1 ELSE 0 END) AS TP,
         sum(CASE WHEN actual <> n.c AND predicted <> n.c THEN 1 ELSE 0 END) AS TN
  FROM names n CROSS JOIN preds GROUP BY n.c
),
rates AS (
  SELECT class, CAST(FP AS DOUBLE) FP, CAST(FN AS DOUBLE) FN, CAST(TP AS DOUBLE) TP, CAST(TN AS DOUBLE) TN,
    CASE WHEN TP + FN <> 0 THEN TP / (TP + FN) END AS TPR, CASE WHEN FP + TN <> 0 THEN FP / (FP + TN) END AS FPR,
    CASE WHEN TP + FP <> 0 THEN TP / (TP + FP) END AS PPV, CASE WHEN TN + FN <> 0 THEN TN / (TN + FN) END AS NPV,
    CASE WHEN TP + FN <> 0 THEN FN / (TP + FN) END AS FNR, CASE WHEN TP + FP <> 0 THEN FP / (TP + FP) END AS FDR,
    (TP + TN) / (TP + TN + FP + FN) AS ACC
  FROM per
),
allrows AS (
  SELECT * FROM rates
  UNION ALL
  SELECT 'Mean', avg(FP), avg(FN), avg(TP), avg(TN), avg(TPR), avg(FPR), avg(PPV), avg(NPV), avg(FNR), avg(FDR), avg(ACC)
  FROM rates
)
SELECT class, CAST(round_even(FP, 0) AS BIGINT) FP, CAST(round_even(FN, 0) AS BIGINT) FN,
       CAST(round_even(TP, 0) AS BIGINT) TP, CAST(round_even(TN, 0) AS BIGINT) TN,
       round_even(TPR, 3) TPR, round_even(FPR, 3) FPR, round_even(PPV, 3) PPV, round_even(NPV, 3) NPV,
       round_even(FNR, 3) FNR, round_even(FDR, 3) FDR, round_even(ACC, 3) ACC
FROM allrows"""

MEAN_CONFIDENCE = """
SELECT class, round(avg(abs(probability - 0) + 0), 6) AS confidence
FROM (SELECT DISTINCT sample_id, fold, actual, class, probability FROM class_scores) GROUP BY class"""

PREDICTION_OUTCOMES = _with(SCORES) + """
SELECT s.sample_id, s.class, t.type, s.probability
FROM scores s JOIN preds p USING (sample_id),
LATERAL (SELECT unnest([
  CASE WHEN p.predicted = s.class THEN 'Positive' ELSE 'Negative' END,
  CASE WHEN p.predicted = s.class AND s.actual = s.class THEN 'True Positive'
       WHEN p.predicted = s.class THEN 'False Positive'
       WHEN s.actual = s.class THEN 'False Negative' ELSE 'True Negative' END]) AS type) t"""

PREDICTION_OUTCOME_QUARTILES = "WITH o AS (" + PREDICTION_OUTCOMES + """)
SELECT class, type, count(*) AS n, round(min(probability), 6) AS "min",
       round(quantile_cont(probability, 0.25), 6) AS q1, round(quantile_cont(probability, 0.5), 6) AS median,
       round(quantile_cont(probability, 0.75), 6) AS q3, round(max(probability), 6) AS "max"
FROM o GROUP BY class, type"""

CURVE_STEPS = """
scores AS (SELECT DISTINCT sample_id, fold, actual, class, probability FROM class_scores),
steps AS (
  SELECT class, fold, probability, sum(CASE WHEN actual = class THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN actual = class THEN 0 ELSE 1 END) AS neg
  FROM scores GROUP BY 1, 2, 3
),
totals AS (SELECT class, fold, sum(pos) AS P, sum(neg) AS N FROM steps GROUP BY 1, 2 HAVING sum(pos) > 0 AND sum(neg) > 0),
cum AS (
  SELECT s.*, t.P, t.N,
    sum(pos) OVER (PARTITION BY s.class, s.fold ORDER BY probability DESC ROWS UNBOUNDED PRECEDING) AS cpos,
    sum(neg) OVER (PARTITION BY s.class, s.fold ORDER BY probability DESC ROWS UNBOUNDED PRECEDING) AS cneg,
    row_number() OVER (PARTITION BY s.class, s.fold ORDER BY probability DESC) AS point
  FROM steps s JOIN totals t USING (class, fold)
)"""

ROC_CURVE = _with(CURVE_STEPS) + """,
auc AS (SELECT class, fold, sum((neg / N) * ((cpos / P) + ((cpos - pos) / P)) / 2) AS auc FROM cum GROUP BY 1, 2),
pts AS (
  SELECT class, fold, point, probability AS threshold, cneg / N AS fpr, cpos / P AS tpr FROM cum
  UNION ALL
  SELECT class, fold, 0, NULL, 0.0, 0.0 FROM totals
)
SELECT class, CAST(fold AS INTEGER) AS fold, CAST(point AS INTEGER) AS point, threshold,
       round(fpr, 6) AS fpr, round(tpr, 6) AS tpr, round(auc, 6) AS auc
FROM pts JOIN auc USING (class, fold)"""

PR_CURVE = _with(CURVE_STEPS) + """,
ap AS (SELECT class, fold, sum((pos / P) * (cpos / (cpos + cneg))) AS ap FROM cum GROUP BY 1, 2)
SELECT class, CAST(fold AS INTEGER) AS fold, CAST(point AS INTEGER) AS point, probability AS threshold,
       round(cpos / P, 6) AS recall, round(cpos / (cpos + cneg), 6) AS precision, round(ap, 6) AS average_precision
FROM cum JOIN ap USING (class, fold)"""

# ------------------------------------------------------------- exports --

CHROM_RANK = "CASE WHEN chromosome = 'X' THEN 23 WHEN chromosome = 'Y' THEN 24 ELSE CAST(chromosome AS INTEGER) END"

EXPORT_BED_REGIONS = _with(STORE_FROM_EXPORT) + f"""
SELECT row_number() OVER (ORDER BY {CHROM_RANK}, start - 1, "end", CAST(ssm_id AS VARCHAR)) AS rank,
       'chr' || chromosome AS chrom, start - 1 AS start0, "end" AS end0, CAST(ssm_id AS VARCHAR) AS name
FROM ssm"""

EXPORT_TABIX_REGIONS = _with(STORE_FROM_EXPORT) + f"""
SELECT row_number() OVER (ORDER BY {CHROM_RANK}, start, "end", ssm_id) AS rank, chromosome, start, "end",
       mutated_from_allele AS ref, mutated_to_allele AS alt, ssm_id
FROM ssm"""

EXPORT_ICGC_BED_REGIONS = f"""
WITH d AS (
  SELECT DISTINCT chromosome, chromosome_start, icgc_mutation_id AS mutation_id FROM somatic_mutations
  WHERE chromosome IN {STANDARD}
)
SELECT row_number() OVER (ORDER BY {CHROM_RANK}, chromosome_start - 1, mutation_id) AS rank, chromosome,
       CAST(chromosome_start - 1 AS BIGINT) AS start0, CAST(chromosome_start AS BIGINT) AS end0, mutation_id
FROM d"""

# ------------------------------------------------------------ pathways --

GENES = """
links AS (
  SELECT entry AS gene_entry, regexp_replace(trim(body), '^path:', '') AS kegg_pathway_id, record_id
  FROM pathway_records WHERE kind = 'link'
),
gene_records AS (SELECT entry, arg_min(body, record_id) AS body FROM pathway_records WHERE kind = 'gene' GROUP BY entry),
genes AS (
  SELECT l.gene_entry, g.body,
         regexp_matches(coalesce(g.body, ''), '(?m)^NAME') AS has_name,
         string_split(regexp_extract(coalesce(g.body, ''), '(?m)^NAME[ \\t]*([^\\n]*)', 1), ',') AS items,
         regexp_replace(regexp_extract(coalesce(g.body, ''), 'Ensembl: (\\S+)', 1), '[^A-Za-z0-9 ]', '', 'g') AS ens
  FROM (SELECT DISTINCT gene_entry FROM links) l LEFT JOIN gene_records g ON g.entry = l.gene_entry
),
named AS (
  SELECT gene_entry, items, has_name, ens,
         CASE WHEN has_name AND regexp_replace(replace(items[1], ' ', ''), '[^A-Za-z0-9 ]', '', 'g') <> ''
              THEN regexp_replace(replace(items[1], ' ', ''), '[^A-Za-z0-9 ]', '', 'g') ELSE 'NOGENE' END AS gene_name
  FROM genes
),
linked_genes AS (
  SELECT gene_entry, CASE WHEN ens <> '' THEN ens ELSE 'NOID_' || gene_name END AS ensembl_id, gene_name, items, has_name
  FROM named
)"""

PATHWAY_GENE_NAMES = _with(GENES) + " SELECT DISTINCT ensembl_id, gene_name FROM linked_genes"

PATHWAY_GENE_ALIASES = _with(GENES) + """
SELECT DISTINCT ensembl_id, gene_alias FROM (
  SELECT ensembl_id, regexp_replace(unnest(items[2:]), '[^A-Za-z0-9]', '', 'g') AS gene_alias
  FROM linked_genes WHERE has_name) WHERE gene_alias <> ''"""

PATHWAY_NAMES = _with(GENES) + """,
first_link AS (SELECT kegg_pathway_id, min(record_id) AS first_link FROM links GROUP BY 1),
pw AS (SELECT regexp_replace(entry, '^path:', '') AS kegg_pathway_id, arg_min(body, record_id) AS body
       FROM pathway_records WHERE kind = 'pathway' GROUP BY 1)
SELECT f.kegg_pathway_id,
  CASE WHEN coalesce(regexp_matches(p.body, '(?m)^NAME'), false)
       THEN regexp_replace(replace(ltrim(regexp_extract(p.body, '(?m)^NAME[ \\t]*([^\\n]*)', 1)), ' - Homo sapiens (human)', ''),
                           '[^A-Za-z0-9 ]', '', 'g')
       ELSE 'NOPATH' || f.first_link END AS pathway_name
FROM first_link f LEFT JOIN pw p USING (kegg_pathway_id)"""

CANCER_IDS = (
    "('hsa05200','hsa05230','hsa05231','hsa05202','hsa05206','hsa05205','hsa05204','hsa05203','hsa05210','hsa05212',"
    "'hsa05214','hsa05216','hsa05221','hsa05220','hsa05217','hsa05218','hsa05211','hsa05219','hsa05215','hsa05213',"
    "'hsa05222','hsa05223')"
)

POPULATE_PATHWAYS = _with(GENES) + f"""
SELECT DISTINCT l.kegg_pathway_id, coalesce(g.ensembl_id, 'NOID_NOGENE') AS ensembl_id,
       l.kegg_pathway_id IN {CANCER_IDS} AS is_cancer
FROM links l LEFT JOIN linked_genes g USING (gene_entry)"""

# ------------------------------------------------------ consequences --

PROTEIN = """
residues(code, letter) AS (VALUES ('Ala','A'),('Arg','R'),('Asn','N'),('Asp','D'),('Asx','B'),('Cys','C'),
  ('Glu','E'),('Gln','Q'),('Glx','Z'),('Gly','G'),('His','H'),('Ile','I'),('Leu','L'),('Lys','K'),('Met','M'),
  ('Phe','F'),('Pro','P'),('Ser','S'),('Thr','T'),('Trp','W'),('Tyr','Y'),('Val','V'),('*','*'),('?','?')),
aa_classes(letter, cls) AS (VALUES ('G','Aliphatic'),('A','Aliphatic'),('V','Aliphatic'),('L','Aliphatic'),
  ('M','Aliphatic'),('I','Aliphatic'),('S','Polar'),('T','Polar'),('C','Polar'),('P','Polar'),('N','Polar'),
  ('Q','Polar'),('K','Positive'),('R','Positive'),('H','Positive'),('D','Negative'),('E','Negative'),
  ('F','Aromatic'),('Y','Aromatic'),('W','Aromatic'),('*','Stop')),
changes AS (
  SELECT DISTINCT protein_change AS pc,
         regexp_full_match(protein_change, 'p\\.([A-Za-z]+|\\*)([0-9]+)([A-Za-z]+|\\*|\\?)') AS ok
  FROM entries WHERE protein_change IS NOT NULL
),
protein AS (
  SELECT p.pc AS protein_change,
    CASE WHEN ok THEN TRY_CAST(regexp_extract(pc, '^p\\.([A-Za-z]+|\\*)([0-9]+)([A-Za-z]+|\\*|\\?)$', 2) AS BIGINT) END AS aa_position,
    f.letter AS aa_from_allele, t.letter AS aa_to_allele, fc.cls AS aa_from_class, tc.cls AS aa_to_class,
    CASE WHEN fc.cls = tc.cls THEN 'Unchanged'
         WHEN fc.cls IS NOT NULL AND tc.cls IS NOT NULL THEN fc.cls || ' => ' || tc.cls END AS aa_class_change
  FROM changes p
  LEFT JOIN residues f ON p.ok AND f.code = regexp_extract(pc, '^p\\.([A-Za-z]+|\\*)([0-9]+)([A-Za-z]+|\\*|\\?)$', 1)
  LEFT JOIN residues t ON p.ok AND t.code = regexp_extract(pc, '^p\\.([A-Za-z]+|\\*)([0-9]+)([A-Za-z]+|\\*|\\?)$', 3)
  LEFT JOIN aa_classes fc ON fc.letter = f.letter
  LEFT JOIN aa_classes tc ON tc.letter = t.letter
),
cons AS (
  SELECT DISTINCT e.mutation_id, e.impact, e.gene_id, e.gene_name, e.transcript_biotype, e.consequence_type,
         e.cds_position, p.aa_position, p.aa_from_allele, p.aa_to_allele, p.aa_from_class, p.aa_to_class, p.aa_class_change
  FROM entries e LEFT JOIN protein p USING (protein_change)
)"""

CONSEQUENCES = [VCF_RECORDS, ENTRIES.replace("{source}", "kept"), PROTEIN]

POPULATE_CONSEQUENCES = _with(*CONSEQUENCES) + " SELECT * FROM cons"

PROTEIN_CHANGE_CLASSES = (
    _with(VCF_RECORDS, ENTRIES.replace("{source}", "variants3"), PROTEIN)
    + " SELECT protein_change, aa_position, aa_from_allele, aa_to_allele, aa_from_class, aa_to_class, aa_class_change FROM protein"
)


def _from_consequences(column: str) -> str:
    return _with(*CONSEQUENCES) + f"""
SELECT DISTINCT s.ssm_id, c.{column} FROM vcf_ssm s JOIN cons c USING (mutation_id) WHERE c.{column} IS NOT NULL"""


ANNOTATE_CONSEQUENCE_TYPE = _from_consequences("consequence_type")
ANNOTATE_IMPACT = _from_consequences("impact")
ANNOTATE_TRANSCRIPT_BIOTYPE = _from_consequences("transcript_biotype")
ANNOTATE_AA_CLASS_CHANGE = _from_consequences("aa_class_change")

PATHWAY_TABLES = GENES + f""",
first_link AS (SELECT kegg_pathway_id, min(record_id) AS first_link FROM links GROUP BY 1),
pw AS (SELECT regexp_replace(entry, '^path:', '') AS kegg_pathway_id, arg_min(body, record_id) AS body
       FROM pathway_records WHERE kind = 'pathway' GROUP BY 1),
pathway_names AS (
  SELECT f.kegg_pathway_id,
    CASE WHEN coalesce(regexp_matches(p.body, '(?m)^NAME'), false)
         THEN regexp_replace(replace(ltrim(regexp_extract(p.body, '(?m)^NAME[ \\t]*([^\\n]*)', 1)), ' - Homo sapiens (human)', ''),
                             '[^A-Za-z0-9 ]', '', 'g')
         ELSE 'NOPATH' || f.first_link END AS pathway_name
  FROM first_link f LEFT JOIN pw p USING (kegg_pathway_id)
),
gene_pathway AS (
  SELECT DISTINCT l.kegg_pathway_id, coalesce(g.ensembl_id, 'NOID_NOGENE') AS ensembl_id,
         l.kegg_pathway_id IN {CANCER_IDS} AS is_cancer
  FROM links l LEFT JOIN linked_genes g USING (gene_entry)
),
bridge AS (
  SELECT DISTINCT c.mutation_id, c.gene_id, gp.kegg_pathway_id, n.pathway_name
  FROM cons c JOIN gene_pathway gp ON gp.ensembl_id = c.gene_id AND gp.is_cancer
  LEFT JOIN pathway_names n ON n.kegg_pathway_id = gp.kegg_pathway_id
  WHERE c.gene_id IS NOT NULL
)"""

LINK_CANCER_PATHWAYS = _with(*CONSEQUENCES, PATHWAY_TABLES) + " SELECT * FROM bridge"

ANNOTATE_KEGG_PATHWAYS = _with(*CONSEQUENCES, PATHWAY_TABLES) + """
SELECT DISTINCT s.ssm_id, b.pathway_name FROM vcf_ssm s JOIN bridge b USING (mutation_id) WHERE b.pathway_name IS NOT NULL"""

ANNOTATE_CANCER_GENE = _with(*CONSEQUENCES, PATHWAY_TABLES) + """
SELECT s.ssm_id, s.mutation_id IN (SELECT mutation_id FROM bridge) AS is_cancer_gene FROM vcf_ssm s"""

COHORT_COUNTS = _with(*CONSEQUENCES) + """,
per AS (SELECT donor_id, count(*) AS n FROM vcf_ssm WHERE NOT is_simulated GROUP BY donor_id)
SELECT 'ssm_rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM vcf_ssm
UNION ALL SELECT 'consequence_rows', CAST(count(*) AS BIGINT) FROM cons
UNION ALL SELECT 'donors', CAST(count(*) AS BIGINT) FROM per
UNION ALL SELECT 'real_mutations', CAST(coalesce(sum(n), 0) AS BIGINT) FROM per
UNION ALL SELECT 'mean_per_donor', CAST(CASE WHEN count(*) > 0 THEN floor(sum(n) / count(*)) ELSE 0 END AS BIGINT) FROM per
UNION ALL SELECT 'max_per_donor', CAST(coalesce(max(n), 0) AS BIGINT) FROM per"""

STANDARDIZE_BACKGROUND = f"""
WITH b AS (
  SELECT line_id, file_name, line_no, string_split(line, chr(9)) AS f
  FROM vcf_lines WHERE starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'background_')
       AND NOT starts_with(line, '#') AND NOT regexp_full_match(line, '\\s*')
), r AS (
  SELECT line_id, file_name, line_no, regexp_replace(f[1], '^chr', '') AS chromosome, CAST(f[2] AS BIGINT) AS position,
         f[4] AS ref, f[5] AS alt, f[8] AS info
  FROM b WHERE len(f) >= 8 AND regexp_full_match(f[2], '[0-9]+')
)
SELECT line_id, chromosome, position, 'S' || substr(md5(file_name || ':' || line_no), 1, 12) AS id, ref, alt,
       replace(info, 'CpG;', '') AS info, '.' AS filter, 'DOXXXXXX' AS donor_id, true AS is_simulated,
       CASE WHEN length(alt) > length(ref) THEN 'INS' WHEN length(alt) < length(ref) THEN 'DEL'
            WHEN length(ref) = 1 THEN 'SBS' ELSE 'MBS' END AS mutation_type
FROM r WHERE chromosome IN {STANDARD}"""

EFFECTS_TO_ICGC = _with(VCF_RECORDS) + f""",
eff AS (
  SELECT line_id, regexp_replace(chrom, '^chr', '') AS chromosome, pos, ref, alt,
         substr(ref, 1, 1) = substr(alt, 1, 1) AND length(ref) <> length(alt) AS anchored,
         regexp_extract(info, '(?:^|;)EFF=([^;]*)', 1) AS e
  FROM records WHERE ends_with(regexp_extract(file_name, '([^/]*)$', 1), '.eff.vcf')
),
norm AS (
  SELECT line_id, chromosome, CASE WHEN anchored THEN pos + 1 ELSE pos END AS position,
         CASE WHEN anchored THEN CASE WHEN substr(ref, 2) = '' THEN '-' ELSE substr(ref, 2) END ELSE ref END AS ref,
         CASE WHEN anchored THEN CASE WHEN substr(alt, 2) = '' THEN '-' ELSE substr(alt, 2) END ELSE alt END AS alt, e
  FROM eff WHERE chromosome IN {STANDARD} AND e <> ''
),
entries AS (
  SELECT line_id, chromosome, position, ref, alt, entry_no, string_split(e, ',')[entry_no] AS entry FROM (
    SELECT *, unnest(range(1, len(string_split(e, ',')) + 1)) AS entry_no FROM norm)
),
f AS (SELECT *, string_split(regexp_extract(entry, '^[^(]*\\((.*?)\\)?$', 1), '|') AS x FROM entries)
SELECT line_id, CAST(entry_no AS INTEGER) AS entry_no, chromosome, position, ref, alt,
       nullif(regexp_extract(entry, '^([^(]*)', 1), '') AS effect,
       nullif(regexp_replace(string_split(nullif(x[4], ''), '/')[1], '^p\\.', ''), '') AS aa_mutation,
       coalesce(nullif(x[5], ''), '') || ref || '>' || alt AS cds_mutation,
       nullif(x[6], '') AS gene, nullif(x[9], '') AS transcript
FROM f"""

# ------------------------------------------------------------ encoders --

CONTEXT_OF_ALL = _with(STORE_FROM_EXPORT, GENOME, CONTEXTS) + """,
all_rows AS (SELECT s.ssm_id, c.context FROM ssm s LEFT JOIN contexts c USING (ssm_id))"""

ONE_HOT_ENCODE = CONTEXT_OF_ALL + """,
vocab AS (SELECT DISTINCT lower(replace(context, ' ', '_')) AS v FROM all_rows WHERE context IS NOT NULL)
SELECT a.ssm_id, 'context|' || v AS "column",
       CAST(coalesce(lower(replace(a.context, ' ', '_')) = v, false) AS INTEGER) AS value
FROM all_rows a CROSS JOIN vocab"""

LABEL_ENCODE = CONTEXT_OF_ALL + """,
vocab AS (SELECT context, CAST(row_number() OVER (ORDER BY context) - 1 AS INTEGER) AS i
          FROM (SELECT DISTINCT context FROM all_rows WHERE context IS NOT NULL))
SELECT a.ssm_id, CAST(coalesce(v.i, (SELECT count(*) FROM vocab)) AS INTEGER) AS context_index
FROM all_rows a LEFT JOIN vocab v USING (context)"""

BINARY_ENCODE = CONTEXT_OF_ALL + """,
vocab AS (SELECT context, row_number() OVER (ORDER BY context) - 1 AS i
          FROM (SELECT DISTINCT context FROM all_rows WHERE context IS NOT NULL)),
n AS (SELECT count(*) AS k FROM vocab),
bits AS (SELECT CAST(greatest(1, ceil(log2(k + 1))) AS INTEGER) AS b FROM n),
idx AS (SELECT a.ssm_id, coalesce(v.i, (SELECT k FROM n)) AS i FROM all_rows a LEFT JOIN vocab v USING (context))
SELECT ssm_id, 'context|bit' || CAST(j AS VARCHAR) AS "column",
       CAST((i >> (b - 1 - j)) & 1 AS INTEGER) AS value
FROM idx, bits, range(0, 64) r(j) WHERE j < b"""

RARITY_ENCODE = CONTEXT_OF_ALL + """,
counts AS (SELECT context, count(*) AS k FROM all_rows WHERE context IS NOT NULL GROUP BY 1)
SELECT a.ssm_id, round(coalesce(c.k, 0) / (SELECT count(*) FROM all_rows), 6) AS context_rarity
FROM all_rows a LEFT JOIN counts c USING (context)"""

# ------------------------------------------------------------ tracks --

GENOME_TILES = _with(GENOME) + """
SELECT chromosome, CAST(k * 1000 + 1 AS BIGINT) AS tile_start, substr(seq, CAST(k * 1000 + 1 AS INTEGER), 1001) AS sequence
FROM genome, range(0, 100000) r(k) WHERE k * 1000 < length(seq)"""

EXPAND_WIG_INTERVALS = """
WITH l AS (
  SELECT file_name, line_no, trim(line) AS t FROM wig_lines
), k AS (
  SELECT *, regexp_matches(t, '^fixedStep(\\s|$)') AS fixed, regexp_matches(t, '^variableStep(\\s|$)') AS variable,
         regexp_matches(t, '^(track(\\s|$)|#)') OR t = '' AS ignored
  FROM l
), h AS (
  SELECT *, fixed OR variable AS header, NOT (fixed OR variable) AND NOT ignored AS is_value,
         max(CASE WHEN fixed OR variable THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no) AS hno
  FROM k
), v AS (
  SELECT h.file_name, h.line_no, h.t,
         (SELECT count(*) FROM h h2 WHERE h2.file_name = h.file_name AND h2.is_value AND h2.line_no > h.hno AND h2.line_no < h.line_no) AS i,
         hd.fixed AS hfixed, regexp_replace(regexp_extract(hd.t, 'chrom=(\\S+)', 1), '^chr', '') AS chromosome,
         TRY_CAST(nullif(regexp_extract(hd.t, 'start=(\\d+)', 1), '') AS BIGINT) AS hstart,
         TRY_CAST(nullif(regexp_extract(hd.t, 'step=(\\d+)', 1), '') AS BIGINT) AS step,
         coalesce(TRY_CAST(nullif(regexp_extract(hd.t, 'span=(\\d+)', 1), '') AS BIGINT), 1) AS span
  FROM h JOIN h hd ON hd.file_name = h.file_name AND hd.line_no = h.hno
  WHERE h.is_value
), s AS (
  SELECT file_name, line_no, chromosome,
         CASE WHEN hfixed THEN hstart - 1 + i * step ELSE TRY_CAST(regexp_split_to_array(t, '\\s+')[1] AS BIGINT) - 1 END AS start0,
         span,
         CASE WHEN hfixed THEN TRY_CAST(t AS DOUBLE) ELSE TRY_CAST(regexp_split_to_array(t, '\\s+')[2] AS DOUBLE) END AS score
  FROM v
)
SELECT file_name, line_no, chromosome, start0, start0 + span AS end0, score FROM s
WHERE start0 IS NOT NULL AND score IS NOT NULL"""

ANNOTATE_WIG_SCORES = "WITH wig AS (" + EXPAND_WIG_INTERVALS + "), " + STORE_FROM_EXPORT + """
SELECT s.ssm_id, max(w.score) AS wig_example
FROM ssm s JOIN wig w ON w.chromosome = s.chromosome AND w.start0 < s."end" AND s.start - 1 < w.end0 AND w.end0 > w.start0
GROUP BY s.ssm_id"""

# ------------------------------------------------------------- cohort --

ASSIGN_FOLDS = _with(STORE_FROM_EXPORT) + """,
lab AS (
  SELECT d.donor_id, x.primary_site AS label
  FROM (SELECT DISTINCT donor_id FROM ssm) d JOIN donors x ON x.icgc_donor_id = d.donor_id
  WHERE x.primary_site IS NOT NULL
)
SELECT donor_id, label, CAST(ntile(10) OVER (PARTITION BY label ORDER BY donor_id) AS INTEGER) AS fold FROM lab"""

# ------------------------------------------------------------ profiles --

MATRIX = [VCF_RECORDS, ENTRIES.replace("{source}", "kept"), PROTEIN, GENOME, """
ssm AS (SELECT * FROM vcf_ssm)""", CONTEXTS, """
matrix AS (
  SELECT s.ssm_id, s.donor_id, c.context, i.impact, s.frequency
  FROM (SELECT *, CAST(count(*) OVER (PARTITION BY mutation_id) AS INTEGER) AS frequency FROM vcf_ssm) s
  LEFT JOIN contexts c USING (ssm_id)
  LEFT JOIN (SELECT DISTINCT s2.ssm_id, c2.impact FROM vcf_ssm s2 JOIN cons c2 USING (mutation_id)
             WHERE c2.impact IS NOT NULL) i USING (ssm_id)
)"""]

MUTATION_FEATURE_MATRIX = _with(*MATRIX) + " SELECT ssm_id, donor_id, context, impact, frequency FROM matrix"


def _profile(how: str) -> str:
    one_hot = {
        "mean": "avg(CASE WHEN lower(replace({c}, ' ', '_')) = v THEN 1.0 ELSE 0.0 END)",
        "median": "median(CASE WHEN lower(replace({c}, ' ', '_')) = v THEN 1.0 ELSE 0.0 END)",
    }[how]
    numeric = {"mean": "avg(frequency)", "median": "median(frequency)"}[how]
    return _with(*MATRIX) + f""",
vc AS (SELECT DISTINCT lower(replace(context, ' ', '_')) AS v FROM matrix WHERE context IS NOT NULL),
vi AS (SELECT DISTINCT lower(replace(impact, ' ', '_')) AS v FROM matrix WHERE impact IS NOT NULL),
p AS (
  SELECT donor_id, 'context|' || v AS feature, {one_hot.format(c='context')} AS value FROM matrix, vc GROUP BY 1, 2
  UNION ALL
  SELECT donor_id, 'impact|' || v, {one_hot.format(c='impact')} FROM matrix, vi GROUP BY 1, 2
  UNION ALL
  SELECT donor_id, 'frequency', CAST({numeric} AS DOUBLE) FROM matrix GROUP BY 1
)
SELECT donor_id, feature, round(value, 6) AS value FROM p"""


DONOR_FEATURE_PROFILES = _profile("mean")
DONOR_FEATURE_MEDIANS = _profile("median")

# ---------------------------------------------------- export text forms --

READ_ICGC_MUTATIONS = """
SELECT icgc_mutation_id AS mutation_id, icgc_donor_id AS donor_id, chromosome, chromosome_start AS start,
       chromosome_end AS "end", assembly_version AS assembly, mutation_type, reference_genome_allele,
       mutated_from_allele, mutated_to_allele, coalesce(CAST(quality_score AS VARCHAR), '.') AS quality
FROM somatic_mutations"""

ICGC_TO_VCF_TEXT = _with(STORE_FROM_EXPORT) + f""",
quality AS (
  SELECT icgc_donor_id AS donor_id, icgc_mutation_id AS mutation_id,
         arg_max(quality_score, (data_release, quality_score)) AS q
  FROM somatic_mutations
  WHERE quality_score IS NOT NULL AND regexp_replace(chromosome, '^chr', '') IN {STANDARD}
  GROUP BY 1, 2
),
rec AS (
  SELECT v.*, q.q FROM export_first v LEFT JOIN quality q USING (donor_id, mutation_id)
),
body AS (
  SELECT row_number() OVER (ORDER BY {CHROM_RANK}, position, mutation_id, donor_id) + 2 AS line_no,
         chromosome || chr(9) || CAST(position AS VARCHAR) || chr(9) || mutation_id || chr(9) || ref || chr(9) || alt
         || chr(9) || coalesce(CAST(q AS VARCHAR), '.') || chr(9) || '.' || chr(9) || '.' || chr(9)
         || 'DONOR_ID=' || donor_id || ';TYPE=' || t || ';REF_ALLELE=' || ref || ';' AS line
  FROM rec
)
SELECT CAST(1 AS BIGINT) AS line_no, '##fileformat=VCFv4.0' AS line
UNION ALL SELECT 2, '#CHROM' || chr(9) || 'POS' || chr(9) || 'ID' || chr(9) || 'REF' || chr(9) || 'ALT' || chr(9)
                 || 'QUAL' || chr(9) || 'FILTER' || chr(9) || 'INFO' || chr(9) || 'FORMAT'
UNION ALL SELECT line_no, line FROM body"""

# ------------------------------------------------- numeric feature matrix --

NUMERIC_MATRIX = [STORE_FROM_EXPORT, STAGED_SCORES, INTERVALS, _hits("dnase"), """
num AS (
  SELECT s.ssm_id, a.cadd, d.dnase, c.copy_number, f.funseq2 FROM ssm s
  LEFT JOIN (SELECT s.ssm_id, max(t.phred) AS cadd FROM ssm s JOIN staged t ON t.track = 'cadd'
             AND t.chromosome = s.chromosome AND t.position = s.start AND upper(t.ref) = upper(s.mutated_from_allele)
             AND upper(t.alt) = upper(s.mutated_to_allele) GROUP BY 1) a USING (ssm_id)
  LEFT JOIN (SELECT ssm_id, CAST(round(max(score)) AS INTEGER) AS dnase FROM hits WHERE score IS NOT NULL GROUP BY 1) d
       USING (ssm_id)
  LEFT JOIN (SELECT s.ssm_id, round(avg(g.segment_mean), 6) AS copy_number FROM ssm s JOIN cnv_segments g
             ON g.icgc_donor_id = s.donor_id AND regexp_replace(g.chromosome, '^chr', '') = s.chromosome
             AND g.chromosome_start - 1 < s."end" AND s.start - 1 < g.chromosome_end
             AND g.chromosome_end > g.chromosome_start - 1
             WHERE g.segment_mean IS NOT NULL AND g.segment_mean <> 0 GROUP BY 1) c USING (ssm_id)
  LEFT JOIN (SELECT s.ssm_id, t.score AS funseq2 FROM ssm s JOIN staged t ON t.track = 'funseq2'
             AND t.chromosome = s.chromosome AND t.position = s.start AND upper(t.ref) = upper(s.mutated_from_allele)) f
       USING (ssm_id)
),
long AS (
  SELECT ssm_id, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM (
    SELECT ssm_id, CAST(cadd AS DOUBLE) AS cadd, CAST(dnase AS DOUBLE) AS dnase,
           CAST(copy_number AS DOUBLE) AS copy_number, CAST(funseq2 AS DOUBLE) AS funseq2 FROM num)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (cadd, dnase, copy_number, funseq2))
),
fills AS (SELECT feature, coalesce(median(value), 0.0) AS fill FROM long GROUP BY feature),
imputed AS (SELECT l.ssm_id, l.feature, coalesce(l.value, f.fill) AS value FROM long l JOIN fills f USING (feature))"""]

IMPUTE_FEATURES = _with(*NUMERIC_MATRIX) + " SELECT ssm_id, feature, round(value, 6) AS value FROM imputed"

SCALE_FEATURES = _with(*NUMERIC_MATRIX) + """,
stats AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS sd, min(value) = max(value) AS k FROM imputed GROUP BY 1)
SELECT i.ssm_id, i.feature, round(CASE WHEN k OR sd = 0 THEN 0.0 ELSE (i.value - m) / sd END, 6) AS value
FROM imputed i JOIN stats USING (feature)"""

REANNOTATE_FEATURE_UPSERT = f"""
WITH lines AS (
  SELECT icgc_donor_id AS donor_id, icgc_mutation_id AS mutation_id, data_release, quality_score AS quality,
         CAST(('0x' || substr(md5('0:' || icgc_donor_id || ':' || icgc_mutation_id), 1, 15)) AS BIGINT) AS ssm_id
  FROM somatic_mutations WHERE regexp_replace(chromosome, '^chr', '') IN {STANDARD}
),
early AS (
  SELECT ssm_id, CAST(count(*) OVER (PARTITION BY mutation_id) AS INTEGER) AS frequency
  FROM (SELECT DISTINCT ssm_id, mutation_id FROM lines WHERE data_release < TIMESTAMP '2018-01-01')
),
updates AS (
  SELECT ssm_id, quality FROM (
    SELECT ssm_id, quality, row_number() OVER (PARTITION BY ssm_id
           ORDER BY data_release DESC, quality IS NOT NULL DESC, quality DESC) AS rn FROM lines) WHERE rn = 1
)
SELECT coalesce(e.ssm_id, u.ssm_id) AS ssm_id, e.frequency, u.quality
FROM early e FULL OUTER JOIN updates u ON u.ssm_id = e.ssm_id"""

FEATURE_DISTANCES = "WITH sp AS (" + DONOR_SPECTRUM + """),
st AS (SELECT context, avg(share) AS m, stddev_pop(share) AS sd, min(share) = max(share) AS k FROM sp GROUP BY 1),
z AS (SELECT sp.donor_id, sp.context AS feature,
             CASE WHEN k OR sd = 0 THEN 0.0 ELSE (share - m) / sd END AS z FROM sp JOIN st USING (context))
SELECT a.feature AS feature_a, b.feature AS feature_b, round(sqrt(sum((a.z - b.z) * (a.z - b.z))), 6) AS distance
FROM z a JOIN z b ON a.donor_id = b.donor_id AND a.feature < b.feature
GROUP BY 1, 2"""

SAVE_AND_RELOAD_PROFILES = "WITH sp AS (" + DONOR_SPECTRUM + """)
SELECT donor_id, context, share, 'feature' AS role FROM sp"""

SITE_SPECTRUM = _with(STORE_FROM_EXPORT, GENOME, CONTEXTS, ALL_CONTEXTS) + """,
labelled AS (
  SELECT s.ssm_id, d.primary_site FROM ssm s JOIN donors d ON d.icgc_donor_id = s.donor_id
  WHERE d.primary_site IS NOT NULL
),
totals AS (SELECT primary_site, count(*) AS n FROM labelled GROUP BY 1),
counts AS (SELECT l.primary_site, c.context, count(*) AS k FROM labelled l JOIN contexts c USING (ssm_id) GROUP BY 1, 2)
SELECT t.primary_site, cl.context, CAST(coalesce(k, 0) AS BIGINT) AS count, round(coalesce(k, 0) / t.n, 6) AS share
FROM totals t CROSS JOIN classes cl LEFT JOIN counts c ON c.primary_site = t.primary_site AND c.context = cl.context"""

# ------------------------------------------------------------- imports --

# Store rows of lines with the columns donor_id, mutation_id, chromosome, t, chromosome_start, f, a, file_name and line_no.
FIRST_EXPORT_ROWS = """
file_variants AS (
  SELECT *, CASE WHEN t IN ('INS','DEL') THEN chromosome_start - 1 ELSE chromosome_start END AS position,
         CASE WHEN t = 'INS' THEN 'N' WHEN t = 'DEL' THEN 'N' || f ELSE f END AS ref,
         CASE WHEN t = 'INS' THEN 'N' || a WHEN t = 'DEL' THEN 'N' ELSE a END AS alt,
         row_number() OVER (PARTITION BY donor_id, mutation_id ORDER BY file_name, line_no) AS rn
  FROM file_rows
)
SELECT CAST(('0x' || substr(md5('0:' || donor_id || ':' || mutation_id), 1, 15)) AS BIGINT) AS ssm_id,
       false AS is_simulated, mutation_id, donor_id, chromosome, CAST(position AS BIGINT) AS start,
       CAST(CASE WHEN t IN ('MBS','DEL') THEN position + length(ref) - 1 ELSE position END AS BIGINT) AS "end",
       t AS mutation_type, substr(ref, 1, 200) AS reference_genome_allele,
       substr(ref, 1, 200) AS mutated_from_allele, substr(alt, 1, 200) AS mutated_to_allele
FROM file_variants WHERE rn = 1"""

IMPORT_EXPORT_FILES = f"""
WITH readable AS (
  SELECT file_name, line_no, f, TRY_CAST(f[10] AS BIGINT) AS start
  FROM (SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM export_lines
        WHERE line_no > 1 AND line NOT LIKE '#%' AND trim(line, ' ' || chr(9) || chr(10) || chr(13)) <> '')
  WHERE len(f) >= 18 AND regexp_full_match(f[10], '-?[0-9]+')
),
file_rows AS (
  SELECT f[2] AS donor_id, f[1] AS mutation_id, regexp_replace(f[9], '^chr', '') AS chromosome,
         CASE f[14] WHEN 'single base substitution' THEN 'SBS'
              WHEN 'insertion of <=200bp' THEN 'INS' WHEN 'deletion of <=200bp' THEN 'DEL'
              WHEN 'multiple base substitution (>=2bp and <=200bp)' THEN 'MBS' END AS t,
         start AS chromosome_start, f[16] AS f, f[17] AS a, file_name, line_no
  FROM readable
  WHERE file_name NOT IN (SELECT file_name FROM readable WHERE f[13] <> 'GRCh37')
    AND regexp_replace(f[9], '^chr', '') IN {STANDARD}
),""" + FIRST_EXPORT_ROWS

CALLS = f"""
call_heads AS (
  SELECT file_name,
         substr(arg_min(line, line_no) FILTER (line LIKE '##reference=%'), 13) AS reference,
         string_split(arg_min(line, line_no) FILTER (line LIKE '#CHROM%'), chr(9)) AS cols
  FROM call_lines GROUP BY file_name
),
call_fields AS (
  SELECT l.file_name, string_split(l.line, chr(9)) AS f, h.cols
  FROM call_lines l JOIN call_heads h USING (file_name)
  WHERE h.reference = 'GRCh37' AND h.cols IS NOT NULL AND l.line NOT LIKE '#%' AND trim(l.line, ' ' || chr(9) || chr(13)) <> ''
),
sample_calls AS (
  SELECT file_name, f, cols[k] AS donor_id, string_split(f[k], ':')[1] AS gt
  FROM (SELECT *, unnest(range(10, len(cols) + 1)) AS k FROM call_fields
        WHERE len(f) = len(cols) AND regexp_full_match(f[2], '[0-9]+') AND f[7] IN ('PASS', '.'))
),
called AS (
  SELECT DISTINCT donor_id, regexp_replace(f[1], '^chr', '') AS chromosome, CAST(f[2] AS BIGINT) AS start, upper(f[4]) AS ref,
         upper(string_split(f[5], ',')[TRY_CAST(number AS INTEGER)]) AS alt
  FROM (SELECT *, unnest(string_split(replace(gt, '|', '/'), '/')) AS number FROM sample_calls)
  WHERE TRY_CAST(number AS INTEGER) > 0
    AND (file_name, donor_id) NOT IN (SELECT (file_name, substr(line, 17)) FROM call_lines WHERE line LIKE '##normal_sample=%')
),
typed AS (
  SELECT *, CASE WHEN length(alt) > length(ref) THEN 'INS' WHEN length(alt) < length(ref) THEN 'DEL'
                 WHEN length(ref) = 1 THEN 'SBS' ELSE 'MBS' END AS t
  FROM called WHERE regexp_full_match(alt, '[ACGTN]+') AND chromosome IN {STANDARD}
),
call_rows AS (
  SELECT *, CASE WHEN t IN ('MBS','DEL') THEN start + length(ref) - 1 ELSE start END AS stop FROM typed
),
call_ssm AS (
  SELECT *, concat_ws('_', chromosome, start, stop, ref, alt) AS mutation_id FROM call_rows
)"""

IMPORT_CALL_FILES = _with(CALLS) + """
SELECT CAST(('0x' || substr(md5('0:' || donor_id || ':' || mutation_id), 1, 15)) AS BIGINT) AS ssm_id,
       false AS is_simulated, mutation_id, donor_id, chromosome, start, stop AS "end", t AS mutation_type,
       substr(ref, 1, 200) AS reference_genome_allele, substr(ref, 1, 200) AS mutated_from_allele,
       substr(alt, 1, 200) AS mutated_to_allele
FROM call_ssm"""

FIND_DUPLICATE_DONORS = _with(CALLS) + """,
sizes AS (SELECT donor_id, count(*) AS n FROM call_ssm GROUP BY 1),
shared AS (
  SELECT a.donor_id AS donor_a, b.donor_id AS donor_b, count(*) AS shared
  FROM call_ssm a JOIN call_ssm b ON a.mutation_id = b.mutation_id AND a.donor_id < b.donor_id GROUP BY 1, 2
)
SELECT donor_a, donor_b, a.n AS mutations_a, b.n AS mutations_b, shared, round(shared / least(a.n, b.n), 6) AS share
FROM shared JOIN sizes a ON a.donor_id = donor_a JOIN sizes b ON b.donor_id = donor_b
WHERE shared / least(a.n, b.n) >= 0.5"""

AUDIT_VCF_INGEST = _with(VCF_RECORDS) + f""",
split_lines AS (
  SELECT line_id, file_name, line, string_split(line, chr(9)) AS f FROM vcf_lines
  WHERE regexp_extract(file_name, '([^/]*)$', 1) NOT LIKE 'background\\_%' ESCAPE '\\'
),
outcomes AS (
  SELECT s.file_name, CASE
    WHEN line LIKE '#%' THEN 'header'
    WHEN regexp_full_match(line, '\\s*') THEN 'blank'
    WHEN len(f) < 8 THEN 'short'
    WHEN NOT regexp_full_match(f[2], '[0-9]+') THEN 'bad_position'
    WHEN regexp_replace(f[1], '^chr', '') NOT IN {STANDARD} THEN 'other_chromosome'
    WHEN k.line_id IS NOT NULL THEN 'stored' ELSE 'repeat' END AS outcome
  FROM split_lines s LEFT JOIN kept k USING (line_id)
)
SELECT file_name, outcome, count(*) AS lines FROM outcomes GROUP BY 1, 2"""

IMPORT_ANNOTATOR_FEATURES = _with(STORE_FROM_EXPORT, ALL_CONTEXTS) + """,
records AS (
  SELECT h.file_name, v.line_no, trim(split_part(substr(h.line, 2), '::', 1)) AS key, v.line AS value
  FROM annotator_lines h JOIN annotator_lines v ON v.file_name = h.file_name AND v.line_no = h.line_no + 1
  WHERE h.file_name LIKE 'motif.%.fa' AND h.line LIKE '>%'
  UNION ALL
  SELECT file_name, line_no, CASE WHEN file_name LIKE 'motif.%' THEN trim(split_part(f[1], '::', 1)) ELSE trim(f[1]) END, f[2]
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM annotator_lines WHERE file_name NOT LIKE '%.fa')
),
latest AS (
  SELECT key,
    arg_max(upper(trim(value)), (file_name, line_no)) FILTER (file_name LIKE 'motif.%' AND upper(trim(value)) IN (SELECT context FROM classes)) AS motif,
    arg_max(TRY_CAST(trim(value) AS DOUBLE), (file_name, line_no))
      FILTER (file_name LIKE 'folding.%' AND isfinite(TRY_CAST(trim(value) AS DOUBLE))) AS folding,
    arg_max(CAST(round(TRY_CAST(trim(value) AS DOUBLE)) AS INTEGER), (file_name, line_no))
      FILTER (file_name LIKE 'network.%' AND isfinite(TRY_CAST(trim(value) AS DOUBLE))) AS network
  FROM records GROUP BY key
)
SELECT ssm_id, motif, folding, network FROM ssm JOIN latest ON key = mutation_id
WHERE motif IS NOT NULL OR folding IS NOT NULL OR network IS NOT NULL"""

# --------------------------------------------------------------- genes --

MUTATED_GENES = [*CONSEQUENCES, """
mutated AS (
  SELECT DISTINCT s.donor_id, c.gene_id FROM vcf_ssm s JOIN cons c USING (mutation_id)
  WHERE c.impact IN ('HIGH', 'MODERATE') AND c.gene_id IS NOT NULL
)"""]

RECURRENT_GENES_BY_SITE = _with(*MUTATED_GENES) + """,
placed AS (
  SELECT DISTINCT s.donor_id, d.primary_site FROM vcf_ssm s JOIN donors d ON d.icgc_donor_id = s.donor_id
  WHERE d.primary_site IS NOT NULL
),
sites AS (SELECT primary_site, count(*) AS site_donors FROM placed GROUP BY 1)
SELECT primary_site, gene_id, count(*) AS mutated_donors, any_value(site_donors) AS site_donors,
       round(count(*) / any_value(site_donors), 6) AS share
FROM mutated JOIN placed USING (donor_id) JOIN sites USING (primary_site) GROUP BY 1, 2"""

SURVIVAL_BY_GENE = _with(*MUTATED_GENES) + """,
followed AS (
  SELECT icgc_donor_id AS donor_id, primary_site AS site, donor_survival_time AS t, donor_vital_status = 'deceased' AS died
  FROM donors WHERE primary_site IS NOT NULL AND donor_survival_time IS NOT NULL
    AND donor_vital_status IN ('deceased', 'alive') AND icgc_donor_id IN (SELECT donor_id FROM vcf_ssm)
),
hits AS (SELECT gene_id, f.* FROM mutated JOIN followed f USING (donor_id)),
deaths AS (
  SELECT e.site, e.t, e.d, count(*) AS n
  FROM (SELECT site, t, count(*) AS d FROM followed WHERE died GROUP BY 1, 2) e JOIN followed f ON f.site = e.site AND f.t >= e.t
  GROUP BY 1, 2, 3
),
tables AS (
  SELECT h.gene_id, e.d, e.n, count(*) AS m FROM hits h JOIN deaths e ON e.site = h.site AND h.t >= e.t GROUP BY h.gene_id, e.site, e.t, e.d, e.n
),
tests AS (
  SELECT gene_id, sum(d * m / n) AS expected,
         sum(CASE WHEN n = 1 OR m = n THEN 0 ELSE d * (m / n) * (1 - m / n) * (n - d) / (n - 1) END) AS variance
  FROM tables GROUP BY 1
)
SELECT h.gene_id, count(*) AS mutated_donors, CAST(sum(died::INT) AS BIGINT) AS observed,
       round(coalesce(any_value(expected), 0), 6) AS expected,
       round(CASE WHEN any_value(variance) > 0 THEN (sum(died::INT) - any_value(expected)) ** 2 / any_value(variance) END, 6) AS chi_square
FROM hits h LEFT JOIN tests USING (gene_id) GROUP BY 1"""

# ------------------------------------------------------ encoded profile --

ENCODED_MATRIX = [*CONSEQUENCES, GENOME, """
ssm AS (SELECT * FROM vcf_ssm)""", CONTEXTS, INTERVALS, _hits("dnase"), """
conserved AS (
  SELECT s.ssm_id, arg_max(p.score, p.ord) AS phylop
  FROM ssm s JOIN (SELECT *, row_number() OVER () AS ord FROM position_scores) p
    ON regexp_replace(p.chromosome, '^chr', '') = s.chromosome AND p.end0 = s.start
  WHERE p.track = 'phylop' AND p.end0 - p.start0 = 1 GROUP BY 1
),
open_regions AS (SELECT ssm_id, CAST(round(max(score)) AS INTEGER) AS dnase FROM hits WHERE score IS NOT NULL GROUP BY 1),
full_matrix AS (
  SELECT s.donor_id, c.context, t.consequence_type, i.impact, b.transcript_biotype, dnase, phylop,
         s.frequency
  FROM (SELECT *, count(*) OVER (PARTITION BY mutation_id) AS frequency FROM ssm) s
  LEFT JOIN contexts c USING (ssm_id) LEFT JOIN open_regions USING (ssm_id) LEFT JOIN conserved USING (ssm_id)
  LEFT JOIN (SELECT DISTINCT mutation_id, consequence_type FROM cons WHERE consequence_type IS NOT NULL) t USING (mutation_id)
  LEFT JOIN (SELECT DISTINCT mutation_id, impact FROM cons WHERE impact IS NOT NULL) i USING (mutation_id)
  LEFT JOIN (SELECT DISTINCT mutation_id, transcript_biotype FROM cons WHERE transcript_biotype IS NOT NULL) b USING (mutation_id)
)"""]

ENCODED_DONOR_MATRIX = _with(*ENCODED_MATRIX) + """,
rarity AS (SELECT consequence_type, count(*) / (SELECT count(*) FROM full_matrix) AS share FROM full_matrix WHERE consequence_type IS NOT NULL GROUP BY 1),
impacts AS (SELECT impact, row_number() OVER (ORDER BY impact) - 1 AS k FROM (SELECT DISTINCT impact FROM full_matrix WHERE impact IS NOT NULL)),
biotypes AS (
  SELECT transcript_biotype, row_number() OVER (ORDER BY transcript_biotype) - 1 AS k
  FROM (SELECT DISTINCT transcript_biotype FROM full_matrix WHERE transcript_biotype IS NOT NULL)
),
bits AS (SELECT greatest(1, length(bin((SELECT count(*) FROM biotypes)))) AS n),
numbered AS (
  SELECT m.*, coalesce(r.share, 0) AS rarity, coalesce(i.k, (SELECT count(*) FROM impacts)) AS impact_index,
         coalesce(b.k, (SELECT count(*) FROM biotypes)) AS biotype_index
  FROM full_matrix m LEFT JOIN rarity r USING (consequence_type) LEFT JOIN impacts i USING (impact) LEFT JOIN biotypes b USING (transcript_biotype)
),
profile AS (
  SELECT donor_id, 'context|' || v AS feature, avg(CASE WHEN lower(context) = v THEN 1.0 ELSE 0.0 END) AS value
  FROM numbered, (SELECT DISTINCT lower(context) AS v FROM full_matrix WHERE context IS NOT NULL) GROUP BY donor_id, v
  UNION ALL SELECT donor_id, 'consequence_type', avg(rarity) FROM numbered GROUP BY 1
  UNION ALL SELECT donor_id, 'impact', avg(impact_index) FROM numbered GROUP BY 1
  UNION ALL SELECT donor_id, 'transcript_biotype|bit' || b, avg((biotype_index >> CAST(n - 1 - b AS BIGINT)) & 1)
  FROM numbered, (SELECT n, unnest(range(0, n)) AS b FROM bits) GROUP BY donor_id, b
  UNION ALL SELECT donor_id, 'dnase', avg(dnase) FROM numbered GROUP BY 1
  UNION ALL SELECT donor_id, 'phylop', avg(phylop) FROM numbered GROUP BY 1
  UNION ALL SELECT donor_id, 'frequency', avg(frequency) FROM numbered GROUP BY 1
)
SELECT p.donor_id, d.primary_site AS label, feature, round(value, 6) AS value
FROM profile p LEFT JOIN donors d ON d.icgc_donor_id = p.donor_id"""
