"""Named jobs: every job reads a data folder and returns a DataFrame.

Used by the command line (``python -m hitroll``) and by anyone who wants to pick a
job by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitroll.plans import analytics, audits, database, parse, pipeline, reports, sequences
from hitroll.streaming import align_stream
from hitroll.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Loads and the seven analysis tables.
    "load_blast_hits": database.load_blast_hits,
    "gene_hit_table": database.gene_hit_table,
    "load_gene_descriptions": database.load_gene_descriptions,
    "load_gene_ko_list": database.load_gene_ko_list,
    "gene_ko_table": database.gene_ko_table,
    "load_ko_descriptions": database.load_ko_descriptions,
    "ko_hit_table": database.ko_hit_table,
    "load_ko_pathways": database.load_ko_pathways,
    "rebuild_database": database.rebuild_database,
    "refresh_annotations": database.refresh_annotations,
    # Parse outputs.
    "raw_hit_count_file": parse.raw_hit_count_file,
    "hits_tsv_file": parse.hits_tsv_file,
    "parse_alignment_output": parse.parse_alignment_output_job,
    # Reports.
    "ko_pathway_pairs": reports.ko_pathway_pairs,
    "keyword_kos": reports.keyword_kos,
    "top_genes_full": reports.top_genes_full,
    "top_kos_full": reports.top_kos_full,
    "ko_pathways_full": reports.ko_pathways_full,
    "top_genes": reports.top_genes,
    "top_kos": reports.top_kos,
    "top_pathways": reports.top_pathways,
    "ko_pathways": reports.ko_pathways,
    "keyword_ko_pathways": reports.keyword_ko_pathways,
    "keyword_ko_pathways_full": reports.keyword_ko_pathways_full,
    "table_row_counts": reports.table_row_counts,
    "ko_correlation": reports.ko_correlation,
    "all_gene_counts": reports.all_gene_counts,
    "all_hits": reports.all_hits,
    # Sequences and alignment.
    "read_gene_fasta": audits.gene_sequences,
    "read_read_fasta": audits.read_sequences,
    "similarity_join_ungapped": sequences.similarity_join_ungapped,
    "similarity_join_gapped": sequences.similarity_join_gapped,
    "read_substitutions": sequences.read_substitutions,
    "tumour_coding_sequences": sequences.tumour_coding_sequences,
    "artificial_duplicate_reads": sequences.artificial_duplicate_reads,
    "unaligned_reads": sequences.unaligned_reads,
    "assemble_unaligned_reads": sequences.assemble_unaligned_reads,
    "nonredundant_gene_catalog": sequences.nonredundant_gene_catalog,
    "short_read_places": sequences.short_read_places,
    "sequences_to_enriched_pathways": sequences.sequences_to_enriched_pathways,
    # Audits and analyses.
    "sequence_quality_audit": audits.sequence_quality_audit,
    "alignment_line_audit": audits.alignment_line_audit,
    "quarantine_bad_lines": audits.quarantine_bad_lines,
    "short_line_discrepancy": audits.short_line_discrepancy,
    "truncated_id_collisions": audits.truncated_id_collisions,
    "duplicate_delivery_report": audits.duplicate_delivery_report,
    "late_file_audit": audits.late_file_audit,
    "daily_hit_volume": audits.daily_hit_volume,
    "run_gene_counts": audits.run_gene_counts,
    "gene_strand_balance": audits.gene_strand_balance,
    "gene_coverage_breadth": audits.gene_coverage_breadth,
    "gene_coverage_depth": audits.gene_coverage_depth,
    "gene_abundance_tpm": audits.gene_abundance_tpm,
    "best_hit_ko_profile": audits.best_hit_ko_profile,
    "saved_table_reports": pipeline.saved_table_reports,
    "distinct_reads_per_gene": audits.distinct_reads_per_gene,
    "multi_mapping_reads": audits.multi_mapping_reads,
    "gene_score_summary": audits.gene_score_summary,
    "genes_without_hits": audits.genes_without_hits,
    "kos_without_pathway": audits.kos_without_pathway,
    "multi_ko_genes": audits.multi_ko_genes,
    "top_genes_per_ko": audits.top_genes_per_ko,
    "pathway_hit_totals": audits.pathway_hit_totals,
    "ko_hits_linear_fit": audits.ko_hits_linear_fit,
    "ko_description_conflicts": audits.ko_description_conflicts,
    "gene_description_conflicts": audits.gene_description_conflicts,
    "annotation_orphans": audits.annotation_orphans,
    "gene_pathway_membership": audits.gene_pathway_membership,
    "run_gene_count_drift": audits.run_gene_count_drift,
    "pathway_enrichment": audits.pathway_enrichment,
    "minimal_pathway_set": audits.minimal_pathway_set,
    "chained_alignments": audits.chained_alignments,
    "ko_hit_ranges": audits.ko_hit_ranges,
    "gene_fusion_reads": audits.gene_fusion_reads,
    "gene_discovery_curve": audits.gene_discovery_curve,
    # Estimates, graphs, EM.
    "approx_distinct_reads_per_gene": analytics.approx_distinct_reads_per_gene,
    "approx_distinct_subjects": analytics.approx_distinct_subjects,
    "approx_score_quantiles": analytics.approx_score_quantiles,
    "approx_heavy_hitter_genes": analytics.approx_heavy_hitter_genes,
    "gene_read_components": analytics.gene_read_components,
    "multimap_read_em": analytics.multimap_read_em,
    # Streaming and incremental.
    "stream_ingest_hit_lines": streams.ingest_hit_lines,
    "stream_gene_hit_counts": streams.stream_gene_hit_counts,
    "stream_hourly_gene_hits": streams.stream_hourly_gene_hits,
    "stream_hourly_gene_hits_watermark": streams.stream_hourly_gene_hits_watermark,
    "stream_gene_share_alarms": streams.stream_gene_share_alarms,
    "upsert_gene_counts": streams.upsert_gene_counts,
    "incremental_ko_hits_refresh": streams.incremental_ko_hits_refresh,
    "stream_align_reads": align_stream.stream_align_reads,
    # Whole runs.
    "dashboard_report_data": pipeline.dashboard_report_data,
    "alignment_text_to_reports": pipeline.alignment_text_to_reports,
    "align_reads_to_reports": pipeline.align_reads_to_reports,
}
