"""Encoding, packing, language, benchmark overlap, personal data, page text and scores on small rows."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hitroll.llm import decontamination, language, packing, page_text, personal_data, suffix_tree, token_store
from hitroll.llm.encoder import Encoder, default_tokenizer, definition

DOCS = "doc_id long, text string"
#: Null, empty and repeated rows, odd white space, and a long text.
ODD = [
    (1, "The first one."), (2, None), (3, ""), (4, "  two  spaces\n\tand a tab "), (5, "word " * 3000),
    (6, "The first one."), (6, "The first one."), (None, "no id"), (8, "\n"), (9, "日本語のテキスト é"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _ids(text):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_encoder_equals_whole_text_encoding():
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "b.", "'s", "é", "12", "\r\n", "<|endoftext|>", "日本", " ", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
    encoder = Encoder(definition())
    assert encoder.encode(texts) == encoder._alone(texts)


def test_token_store_round_trip(spark, odd, tmp_path):
    token_store.write_store(odd, str(tmp_path))
    got = token_store.fetch(spark, str(tmp_path), odd.select("doc_id")).collect()
    want, start = [], 0
    for key, text in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0)):
        want.append((key, start, _ids(text)))
        start += len(want[-1][2])
    assert sorted(((r.key, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=lambda r: r[1]) == want
    assert token_store.locate(spark, str(tmp_path), spark.range(1000, 1100)).count() == 0


def test_token_store_of_nothing(spark, none, tmp_path):
    token_store.write_store(none, str(tmp_path))
    assert token_store.fetch(spark, str(tmp_path), none.select("doc_id")).count() == 0


def test_every_id_is_packed_once(odd, none):
    got = packing.pack_documents(odd, capacity=64).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for pieces in sequences.values():
        offset = 0
        for at, length in sorted(pieces):
            assert at == offset
            offset += length
        assert offset <= 64
    whole = Counter((k, i, t) for k, text in ODD for i, t in enumerate(_ids(text)))
    assert whole == Counter(
        (r.doc_id, r.start + i, t) for r in got for i, t in enumerate(np.frombuffer(r.ids, "<u4").tolist())
    )
    assert packing.pack_documents(none).count() == 0


def test_cuts_leave_little_padding():
    for tokens in range(1, 5000, 7):
        lengths = packing.cut(tokens)
        assert sum(lengths) == tokens
        assert all(1024 % n <= 32 for n in lengths)  # what a sequence of such pieces leaves empty


def test_language_of_held_out_sentences(spark, odd, none):
    words = {"en": "the and with this that have from were which their", "de": "der und mit diese nicht haben werden einer auch sich",
             "fr": "les des avec cette pour dans sont une leur plus"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i in range(90) for lang in words]
    labelled = spark.createDataFrame(rows, DOCS + ", lang string")
    model = language.train(labelled.filter("doc_id < 60"))
    told = language.identify(labelled.filter("doc_id >= 60").withColumn("score", F.lit("clash")), model)
    assert told.filter("lang != lang_pred").count() == 0 and told.columns.count("score") == 1
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd, model).collect()}
    assert got[2] == got[3] == got[8] == ("und", 0.0) and got[1][0] == "en"
    empty = language.train(labelled.filter("false"))
    assert {r.lang_pred for r in language.identify(odd, empty).collect()} == {"und"}
    assert language.identify(none, model).count() == 0


def test_texts_are_kept_if_no_language_is_known(spark, odd):
    docs = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, "")
    lettered = [t for _, t in ODD if any(map(str.isalpha, t or ""))]
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == sorted(lettered)


@pytest.mark.parametrize("n", [1, 2, 4, 7, 30])
def test_codewords_are_apart(n):
    code = language.codewords(n)
    distance = (code[:, None] != code[None]).sum(axis=2)
    assert len(code) == n and (distance[~np.eye(n, dtype=bool)] >= (1 if n < 4 else 3)).all()


def test_reordered_items_are_found_and_chance_runs_are_not(spark, odd):
    item = [f"w{i}" for i in range(40)]
    text = lambda words: " ".join(words)
    docs = spark.createDataFrame(
        [(1, text(["x"] * 9 + item)), (2, text(item[20:] + ["y"] * 50 + item[:20]).upper()), (3, text(item[:20])),
         (4, text(w for pair in zip(item, item[::-1]) for w in pair)), (5, None)], DOCS)
    items = spark.createDataFrame([(7, text(item)), (8, None), (9, "too short"), (10, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_items(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert sorted(t.words for t in found[2, 7].tiles) == [20, 20] and found[2, 7].covered == 1.0
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {3, 4, 5}
    assert decontamination.find_items(odd, items.filter("false")).count() == 0


def test_tiles_equal_a_plain_greedy_search():
    rng = random.Random(2)
    for _ in range(100):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(5, 30))] for _ in range(2))
        seeds = [(i, j) for i in range(len(a) - 2) for j in range(len(b) - 2) if a[i : i + 3] == b[j : j + 3]]
        if not seeds:
            continue
        got = decontamination.tiles(np.array(a), np.array(b), tuple(map(np.array, zip(*seeds))), 3)
        free_a, free_b, want = [True] * len(a), [True] * len(b), []
        while True:
            best = (0, 0, 0)
            for i in range(len(a)):
                for j in range(len(b)):
                    n = 0
                    while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free_a[i + n] and free_b[j + n]:
                        n += 1
                    best = max(best, (n, -i, -j))
            n, i, j = best[0], -best[1], -best[2]
            if n < 3:
                break
            want.append((i, j, n))
            free_a[i : i + n] = free_b[j : j + n] = [False] * n
        assert got == want


def test_repetitive_texts_need_little_memory():
    """A megabyte of one phrase agrees with a repetitive item at hundreds of millions of pairs of places."""
    phrase = "so it goes on and "
    known = decontamination._Items([(1, phrase * 400 + "to an end"), (2, "so " * 1600)], 5)
    tracemalloc.start()
    try:
        found = list(decontamination._found([phrase * 30_000 + "so " * 100_000], known, 5, 0.8))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [f[1] for f in found] == [0, 1] and peak < 500e6


def test_benchmark_in_parts_finds_the_same(spark, monkeypatch):
    texts = [" ".join(f"{n}w{i}" for i in range(30)) for n in range(12)]
    docs = spark.createDataFrame([(n, f"x {t} y" if n % 3 else "x y") for n, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    monkeypatch.setattr(decontamination, "PART_CHARACTERS", 400)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(n, n) for n in range(12) if n % 3}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {0, 3, 6, 9}


def test_fixed_forms_equal_the_plain_patterns():
    # Made-up addresses and numbers.
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(4)
    parts = ["a", "b.c", "@", ".", "_", "1", "23", "999", " ", "-", "+", "é", "x@y.z"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        got = personal_data.fixed_forms(text)
        for kind, pattern in plain.items():
            want = [m.span() for m in re.finditer(pattern, text)]
            if kind == "ip":
                want = [(a, b) for a, b in want if all(int(p) <= 255 for p in text[a:b].split("."))]
            assert [(a, b) for k, a, b in got if k == kind] == want, text


def test_patterns_find_numbers_without_the_usual_form(spark, odd):
    # Made-up phone numbers.
    rows = [(i, f"If lost call me at +1 (555) 010-{1000 + i} soon") for i in range(12)]
    rows += [(20, "Please call me at 555 010 7788 today"), (21, "part 555 010 7788 of 9"), (22, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [s.kind for s in got[20].spans] == ["phone"] and not got[20].fixed
    assert rows[12][1][got[20].spans[0].start : got[20].spans[0].end] == "555 010 7788"
    assert not got[21].spans and not got[22].spans and len(got[0].spans) == 1
    assert personal_data.find_personal_data(odd).filter("size(spans) > 0").count() == 0
    spans = F.expr("array(struct('phone' as kind, 2 as start, 4 as end), struct('ip' as kind, 3 as start, 5 as end))")
    assert spark.range(1).select(personal_data.redacted(F.lit("abcdefg"), spans)).first()[0] == "ab[PHONE]fg"


def test_labels_after_changing_words_are_learned(spark):
    # Made-up names, phone numbers and addresses.
    rows = [(i, f"Name{i} phone: +1 (555) 010-{1000 + i}, Host{i} address 10.0.0.{i}") for i in range(12)]
    rows += [(20, "Jones phone: 555 010 7788"), (21, "Spare address 10.0.0[.]77 and"), (22, "Other address 2001:db8::7, up"),
             (23, "at 12:30:45 or 10[.]0[.]0[.]9")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS)).filter("doc_id >= 20").collect()
    texts = dict(rows)
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in found}
    assert got == {20: [("phone", "555 010 7788")], 21: [("ip", "10.0.0[.]77")], 22: [("ip", "2001:db8::7")], 23: []}


def test_found_identifiers_teach_further_patterns(spark):
    # Made-up phone numbers and order numbers.
    number = lambda i: f"555 010 {2000 + i}"
    rows = [(i, f"my phone +1 (555) 010-{1000 + i} ok") for i in range(60)]
    rows += [(100 + i, f"her phone {number(i)} ok") for i in range(12)]
    rows += [(200 + i, f"then dial {number(i)} ok") for i in range(13)]
    rows += [(300 + i, f"an order {number(i if i < 6 else 500 + i)} ok") for i in range(30)]
    got = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[100] == got[200] == got[212] == ["phone"]
    assert got[300] == got[329] == []


def test_cards_and_phones_equal_the_plain_patterns():
    # Made-up digits.
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rng = random.Random(6)
    parts = ["4111 1111 1111 1111", "5500-0000-0000-0004", "+1 (555) 010-1234", "+49.30.1234567", *"0123456789", " ", "-", "+", "(", ".", "x"]
    found = 0
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        digits = lambda m: re.sub("[^0-9]", "", m.group())
        cards = [m.span() for m in re.finditer("[0-9]([ -]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
        phones = [m.span() for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        got = personal_data.fixed_forms(text)
        assert [(a, b) for k, a, b in got if k == "card"] == cards and [(a, b) for k, a, b in got if k == "phone"] == phones, text
        found += len(cards) + len(phones)
    assert found > 500


def test_main_text_is_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><nav><a href=/>Home</a><li>News</nav>
    <div class="ad">Buy &amp; save now, today only, all of it must go</div><article><h1>Head&shy;line</h1><p>First   <b>bold</b>
    text<br>goes on.<p>Tom &amp; Ann.<div id=comments><p>I agree with this, very much so indeed</div><p>End.</article>
    <script>var t="</p><p>no";</script><footer>&copy; someone</footer></body></html>"""
    assert page_text.main_text(page) == "Head\xadline\n\nFirst bold text goes on.\n\nTom & Ann.\n\nEnd."
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<!-- open") == ""
    assert page_text.main_text("<p>unclosed <a href='x") == "unclosed"


def test_names_that_only_contain_a_word_for_asides_keep_their_text():
    words = "A sentence that is long enough to count as text of its own, with a few words more. "
    page = f"""<div class="wrap no-sidebar"><h2 id="search">Search trees</h2><p>{words}</p><section id="related-work"><p>{words}</p>
    </section><div class="cookie-notice"><p>We use them</div><div class="site-footer">Imprint</div></div>"""
    assert page_text.main_text(page).split("\n\n") == ["Search trees", words.strip(), words.strip()]
    # An element that holds most of the page is kept, but a menu in it is not.
    page = f"<form><div class=widget><ul class=menu><li><a href=/>Home</a></ul><p>{words}</p></div></form><p>End"
    assert page_text.main_text(page) == f"{words.strip()}\n\nEnd"


def test_short_lines_of_an_article_are_kept_beside_long_ones():
    box = "<div class=toc><p>One<p>Two<p>Three</div>"
    page = f"<p>Elsewhere<article><h1>Title</h1>{box}<p>{'long ' * 100}</p>{box}<p>Last words.</article>"
    assert page_text.main_text(page) == f"Title\n\n{('long ' * 100).strip()}\n\nLast words."


def test_article_elements_are_a_hint_only():
    story = " ".join(["A long story."] * 60)
    page = f"<div><p>{story}</p><p>Its end.</p></div><article><p>Read this next.</p></article>"
    assert page_text.main_text(page) == f"{story}\n\nIts end."
    assert page_text.main_text("<p>Some words beside it.</p><article><p>Short.</p></article>") == "Short."
    assert page_text.main_text("<article><header><h1>Title</h1><p>by someone</p></header><p>Text.</p></article><header><h1>Site</h1></header>") == "Title\n\nText."


def test_formulas_and_short_comments_lose_no_text():
    assert page_text.main_text("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then.</p>") == "If x=2 then."
    assert page_text.main_text("<p>One</p><!--><p>two</p><!---><p>three</p><!-- > --!><p>four</p>") == "One\n\ntwo\n\nthree\n\nfour"


def _kept_lines(sizes, window, enough):
    """Lines of each run of windows with text that has a full one, else of the longest run, found window by window."""
    full = [sum(sizes[i : i + window]) for i in range(len(sizes))]
    runs, i = [], 0
    while i < len(full):
        if full[i]:
            j = i
            while j < len(full) and full[j]:
                j += 1
            runs.append(range(i, j))
            i = j
        i += 1
    good = [r for r in runs if max(full[i] for i in r) >= enough] or sorted(runs, key=lambda r: -sum(sizes[i] for i in r))[:1]
    return [i for r in good for i in r if sizes[i]]


@pytest.mark.parametrize("tag", ["div", "article"])
def test_windows_equal_a_slow_version(tag):
    rng = random.Random(9)
    for _ in range(300):
        sizes = [rng.choice([0, 0, 0, 5, 30, 90]) for _ in range(rng.randrange(1, 25))]
        lines = [f"<p>{i:02}{'x' * (n - 2)}</p>" if n else "<nav>menu</nav>" for i, n in enumerate(sizes)]
        kept = _kept_lines(sizes, page_text.WINDOW, page_text.ENOUGH) if tag == "div" else [i for i, n in enumerate(sizes) if n]
        got = page_text.main_text(f"<{tag}>{''.join(lines)}</{tag}>")
        assert [int(line[:2]) for line in got.split("\n\n") if line] == kept


def test_text_column_is_replaced(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (None, None, None)], "page_id long, html string, text string")
    got = page_text.extract_text(pages)
    assert got.columns == ["page_id", "text"] and {tuple(r) for r in got.collect()} == {(1, "a"), (None, "")}


def test_word_scores_equal_direct_counts_and_the_tree_knows_contexts(spark, odd, none):
    rng = random.Random(6)
    syllables = [a + b for a in "bklmt" for b in "aeiu"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randrange(1, 5)))
    rows = [(i, " ".join(word() for _ in range(60))) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS).unionByName(odd)
    training = docs.filter("doc_id % 5 > 0")
    got = suffix_tree.score_texts(docs, F.col("doc_id") % 5 > 0).collect()
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    count = Counter(t for r in training.collect() for t in tokens(r.text))
    n, v = sum(count.values()), len(count)
    base = lambda t: sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t))
    want = sorted((len(tokens(t)), round(base(t), 6)) for _, t in rows + ODD)
    assert sorted((r.n_tokens, round(r.base_score, 6)) for r in got) == want
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 5 == 0 and r.n_tokens == 61]
    # Texts that it hasn't seen are likelier to the tree than to letter frequencies.
    letters = Counter(c for r in training.collect() for c in (r.text or "") + "\n")
    by_letter = sum(math.log10(letters[c] / sum(letters.values())) for i, t in rows if i % 5 == 0 for c in t + "\n")
    assert len(held_out) == 60 and sum(r.score for r in held_out) > 0.8 * by_letter
    assert all(r.score < 0 and r.train_tokens == n for r in got)
    assert suffix_tree.score_texts(none, F.lit(True)).count() == 0
    assert all(r.n_known == 0 for r in suffix_tree.score_texts(odd, F.lit(False)).collect())


def test_long_words_of_two_letters_are_told_apart(spark):
    # Made up for the test: each word is the one before and its opposite, so weighted sums over the letters coincide.
    word, opposite = "a", "b"
    for _ in range(11):
        word, opposite = word + opposite, opposite + word
    docs = spark.createDataFrame([(1, word), (2, f"{word} {word}"), (3, opposite), (4, f"{word}\0")], DOCS)
    got = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") < 3).collect()}
    assert [got[i].n_known for i in (1, 2, 3, 4)] == [2, 3, 1, 1]
    chance = lambda count: math.log10((count + 0.1) / (5 + 0.1 * 3))
    assert [got[i].base_score for i in (1, 3)] == pytest.approx([chance(3) + chance(2), chance(0) + chance(2)])


def _runs(text):
    """Each byte of a text from its first word on, with the longest run before it that counts."""
    stream = b"\n\n\n " + b"".join(w.encode() + b" " for w in text.split()) + b"\n"
    for i in range(4, len(stream)):
        start = stream.rfind(b" ", 0, i)
        yield stream[min(start, i - 4) : i], stream[i]


def _tree_scores(texts, training):
    """log10 of each text's probability by a suffix tree that is built run by run."""
    follows = {}
    for run, byte in (x for t in training for x in _runs(t)):
        for start in range(len(run) + 1):
            follows.setdefault(run[start:], Counter())[byte] += 1
    total = {run: sum(c.values()) for run, c in follows.items()}
    states = {run for run in follows if len(run) < 3 and (total[run] >= suffix_tree.LEAST or not run)}
    for run, next_ in follows.items():
        if len(run) > 2 and total[run] >= suffix_tree.LEAST:
            shorter = run[1:]
            gain = sum(n / total[run] * math.log(n / total[run] / (follows[shorter][c] / total[shorter])) for c, n in next_.items())
            if gain >= suffix_tree.DIVERGENCE:
                states |= {run[i:] for i in range(len(run))}
    for text in texts:
        log = 0.0
        for run, byte in _runs(text):
            p = 1 / 256
            for size in range(len(run) + 1):
                state = run[len(run) - size :]
                if state not in states:
                    break
                p = (follows[state][byte] + len(follows[state]) * p) / (total[state] + len(follows[state]))
            log += math.log10(p)
        yield log


@pytest.mark.parametrize("together", [suffix_tree.TOGETHER, 200])
def test_tree_scores_equal_a_plain_tree(spark, monkeypatch, together):
    monkeypatch.setattr(suffix_tree, "TOGETHER", together)
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", 0.01)
    rng = random.Random(8)
    parts = ["ab", "abra", "cad", "é", "x", "over", "ing", "1", "internationalisation"]
    texts = [" ".join("".join(rng.choices(parts, [9, 5, 4, 2, 1, 4, 6, 1, 1], k=rng.randrange(1, 4))) for _ in range(40)) for _ in range(60)]
    texts += ["", "a", "x " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    known = {w for t in texts[:50] for w in [*t.split(), ""]}
    want = list(_tree_scores(texts, texts[:50]))
    for r in suffix_tree.score_texts(docs, F.col("doc_id") < 50).collect():
        assert r.score == pytest.approx(want[r.doc_id], rel=1e-5)
        assert r.n_known == sum(w in known for w in [*texts[r.doc_id].split(), ""])


def test_checksum_of_ids_is_little_endian(spark):
    ids = np.array([1, 70000], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
