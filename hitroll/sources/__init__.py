"""Sources and sinks: stored tables, aligner text, annotation lists, FASTA, files."""
