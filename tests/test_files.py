"""File sources and sinks: round trips and load rules."""

from __future__ import annotations


from hitroll.operators import tables as ops
from hitroll.plans.parse import raw_hit_counts
from hitroll.sources import annotations as ann
from hitroll.sources.catalog import ensure_database, save_table
from hitroll.sources.files import load_hits_tsv, read_alignment_text, write_count_file, write_hits_tsv
from hitroll.sources.hit_lines import hits_tsv_rows, load_blast_hits
from hitroll.sources.tables import hit_lines


def test_hits_tsv_round_trip(spark, sf_small, tmp_path):
    lines = hit_lines(spark, sf_small)
    out = str(tmp_path / "hits")
    write_hits_tsv(hits_tsv_rows(lines), out)
    loaded = load_hits_tsv(spark, out).drop("file", "line_no")
    direct = load_blast_hits(lines).drop("file", "line_no")
    assert loaded.exceptAll(direct).count() == 0 and direct.exceptAll(loaded).count() == 0


def test_count_file_in_rank_order(spark, sf_small, tmp_path):
    counts = raw_hit_counts(hit_lines(spark, sf_small))
    out = str(tmp_path / "counts")
    write_count_file(counts, out)
    import glob

    text = "".join(open(f).read() for f in sorted(glob.glob(out + "/part-*")))
    want = [f"{r.hits} {r.cds}" for r in counts.orderBy("rank").collect()]
    assert text.splitlines() == want


def test_alignment_text_matches_table_lines(spark, tmp_path):
    # Made-up aligner output with a comment, a blank and a CRLF line.
    p = tmp_path / "run" / "chunk.tab"
    p.parent.mkdir()
    p.write_bytes(b"# header\ng1 r1 99.0 100 1 0 1 100 1 100 1e-5 150\n\ng2 r2 98.0 100 2 0 1 100 100 1 2e-9 140.5\r\n")
    hits = load_blast_hits(read_alignment_text(spark, str(p.parent)))
    got = sorted((r.line_no, r.cds, r.score) for r in hits.collect())
    assert got == [(2, "g1", 150), (4, "g2", 141)]


def test_annotation_files_and_column_default(spark, tmp_path):
    # Made-up annotation lists exercising \N, missing fields and CRLF.
    gk = tmp_path / "gene_ko.tsv"
    gk.write_bytes(b"hsa:1\tKO1\nhsa:2\tKO2\t7\nhsa:3\tKO3\t\\N\nhsa:4\tKO4\r\n")
    loaded = {r.cds: (r.ko, r.hits) for r in ann.read_gene_ko_list(spark, str(gk)).collect()}
    assert loaded == {"hsa:1": ("KO1", 0), "hsa:2": ("KO2", 7), "hsa:3": ("KO3", None), "hsa:4": ("KO4", 0)}
    counts = spark.createDataFrame([("hsa:1", 5)], "cds string, hits bigint")
    kept = {r.cds: r.hits for r in ops.gene_ko_table(ann.read_gene_ko_list(spark, str(gk)), counts).collect()}
    assert kept == {"hsa:1": 5, "hsa:2": 7, "hsa:3": None}
    kd = tmp_path / "ko_desc.tsv"
    kd.write_text("KO1\tfirst\nKO1\tsecond\nKO2\t\\N\n")
    assert {r.ko: r.description for r in ann.read_ko_descriptions(spark, str(kd)).collect()} == {"KO1": "first", "KO2": None}
    km = tmp_path / "ko2map.tsv"
    km.write_text("map1\tKO1\tCell cycle\nmap2\tKO1\n")
    assert sorted((r.path, r.path_desc) for r in ann.read_ko_pathways(spark, str(km)).collect()) == [
        ("map1", "Cell cycle"), ("map2", None)
    ]
    gd = tmp_path / "gene_desc.tsv"
    gd.write_text("hsa:1\talpha\nhsa:1\t\n")
    assert sorted(r.description for r in ann.read_gene_descriptions(spark, str(gd)).collect()) == ["", "alpha"]


def test_save_table_overwrite_and_append(spark, tmp_path):
    from hitroll.plans.database import database_location

    ensure_database(spark, database_location(spark))
    df = spark.createDataFrame([(1, "a", "d")], "line_no bigint, cds string, description string")
    save_table(df, "hsa_description")
    save_table(df, "hsa_description", mode="append")
    assert spark.table("hitroll.hsa_description").count() == 2
    assert save_table(df, "hsa_description").count() == 1


def test_list_over_several_files_with_escapes(spark, tmp_path):
    # Made-up list values with escaped tabs, newlines and backslashes.
    one, several = tmp_path / "one", tmp_path / "several"
    rows = ["g1\ta\\tb", "g2\tc\\\\td", "g3\t\\N", "g4\te\\nf", "g5\t\\\\\\\\N", "g6\tC:\\\\\\n"]
    one.mkdir()
    several.mkdir()
    (one / "list.tsv").write_text("\n".join(rows) + "\n")
    for i in range(3):
        (several / f"part-{i}.tsv").write_text("\n".join(rows[2 * i : 2 * i + 2]) + "\n")
    want = [(1, "g1", "a\tb"), (2, "g2", "c\\td"), (3, "g3", None), (4, "g4", "e\nf"), (5, "g5", "\\\\N"), (6, "g6", "C:\\\n")]
    for path in (one, several):
        got = ann.read_gene_descriptions(spark, str(path)).orderBy("line_no").collect()
        assert [tuple(r) for r in got] == want


def test_gene_ko_list_over_several_files_keeps_each_row_once(spark, tmp_path):
    for i in range(4):
        (tmp_path / f"part-{i}.tsv").write_text(f"g{i}\tK{i}\n")
    got = ann.read_gene_ko_list(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [(i + 1, f"g{i}", f"K{i}", 0) for i in range(4)]


def test_hit_rows_of_several_files_have_keys_of_their_own(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.tsv").write_text("g1\tr1\t99.0\t1e-5\t150\ng2\tr\\t\t98.0\t1e-5\t90\n")
    got = load_hits_tsv(spark, str(tmp_path))
    assert got.count() == got.select("file", "line_no").distinct().count() == 4
    assert {r.subject for r in got.collect()} == {"r1", "r\\t"}
