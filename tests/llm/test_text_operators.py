"""Corpus operators on small tables against brute force, exact round trips or planted cases."""

import hashlib
import io
import os
import random
import re
import zipfile

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe, chunks, components, decontamination, fingerprints, html_text, language, personal_data, sharding, simhash, warc

WORDS = ["stone", "river", "été", "brücke", "light", "moon", "harbour", "fifty", "señal", "north", "cloud", "paper"]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


def documents(spark, texts, extra=""):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string" if extra else "doc_id long, text string, source string")


def test_token_ids_equal_those_of_whole_texts(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    coder = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", " ", "   ", "a  b   c \n d\n\n e ", "it's 12,5% \t x", "nul\0 here  ok", "日本語 テスト", "x" * 5000, prose(1, 500), prose(1, 500)]
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == coder.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    assert byte_bpe.encode(documents(spark, []), ranks).count() == 0


def test_shards_are_contiguous_and_near_equal(spark):
    df = documents(spark, [prose(i, i % 50) for i in range(400)] + [None] * 3, extra="clash").selectExpr("*", "length(text) AS size")
    rows = sorted(sharding.balanced_shards(df, ["doc_id"], "size", 4).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = [sum(r.size or 0 for r in rows if r.shard == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size or 0 for r in rows)
    for k in range(4):
        assert [r.slot for r in rows if r.shard == k] == list(range(sum(r.shard == k for r in rows)))
    assert sharding.balanced_shards(df.limit(0), ["doc_id"], "size", 4).count() == 0


def test_components_match_a_search(spark):
    r = random.Random(3)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)] + [(None, 1), (5, 5)]
    group = {n: n for a, b in links if a is not None and a != b for n in (a, b)}
    for _ in group:
        for a, b in links:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == group


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)  # so that a bucket is dealt into tiles
    base = prose(7, 400).split()
    texts = [None, "", "One  two", "one two"] + [prose(i, 60) for i in range(30)]
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 8)]

    def brute(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "").encode())
        h = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))

    prints = [brute(t) for t in texts]
    group = list(range(len(texts)))
    for _ in group:
        for i in range(len(texts)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in rows} == dict(enumerate(zip(prints, group)))


def test_languages_of_held_out_texts(spark):
    # Made-up languages: each has words of its own.
    parts = {"aa": ["lo", "mi", "ra", "te"], "bb": ["krz", "ost", "win", "gar"], "cc": ["ñu", "éa", "io", "que"]}
    r = random.Random(5)
    texts = [(lang, " ".join("".join(r.choices(own, k=3)) for _ in range(60))) for _ in range(60) for lang, own in parts.items()]
    rows = [(i, t, lang if i < 120 else None) for i, (lang, t) in enumerate(texts)] + [(900, None, "aa"), (901, "12 !?", None), (902, "", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.fit(docs)).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, (lang, _) in enumerate(texts))
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}


def test_phrases_are_the_longest_matches():
    sample, text = "abracadabra", "cadabrabra"
    step, cut, state = language.suffix_automaton([ord(c) for c in sample]), 0, 0
    for c in map(ord, text):
        if c in step[state]:
            state = step[state][c]
        else:
            cut, state = cut + 1, step[0][c]
    assert cut == 1 and "cadabra" in sample and "cadabrab" not in sample


def test_leaks_within_the_edit_budget(spark):
    passage = prose(11, 30)
    edited = passage.replace("1", "7", 3)
    texts = [None, "", f"before {passage} after", f"before {edited.upper()}!!", prose(12, 80), passage[: len(passage) // 2]]
    items = spark.createDataFrame([(1, passage), (2, None), (3, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_leaks(documents(spark, texts), items).collect()}
    assert found == {(2, 1): 0, (3, 1): 3}
    assert decontamination.find_leaks(documents(spark, texts), items.limit(0)).count() == 0


def test_short_passages_count_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Art?"), (2, "..."), (3, "river moon")], "item_id long, text string")
    texts = ["art of war", "a party", "the river, moon", "river moonlight", "modern ART"]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, texts), items).collect()}
    assert found == {(0, 1), (2, 3), (4, 1)}


def test_edit_distance_matches_a_full_table():
    r = random.Random(2)
    for _ in range(200):
        p, t = ("".join(r.choices("abc", k=r.randrange(1, 9))) for _ in range(2))
        row = [0] * (len(t) + 1)
        for i, a in enumerate(p, 1):
            new = [i]
            for j, b in enumerate(t, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        assert decontamination.edit_distance_within(p, t)[0] == min(row)


def test_shared_passages_are_found_and_cut(spark):
    passage = prose(21, 60)
    texts = [None, "", prose(22, 90) + passage + prose(23, 50), prose(24, 70), "é" + prose(25, 33) + passage, "same line. " + prose(26, 40), "same line. " + prose(27, 40)]
    docs = documents(spark, texts)
    found = chunks.shared_passages(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {2, 4} and rows[4].first_id == 2
    assert len(passage) - 120 <= rows[4].end - rows[4].start <= len(passage) + 60
    kept = {r.doc_id: r.text for r in chunks.without_repeats(docs, found).collect()}
    assert kept[4] == texts[4][: rows[4].start] + texts[4][rows[4].end :]
    assert {i: kept[i] for i in (0, 1, 2, 3, 5)} == {i: texts[i] for i in (0, 1, 2, 3, 5)}


def test_every_shared_passage_is_found_to_its_ends(spark):
    copied = [prose(100 + i, 60)[: 120 + 5 * i] for i in range(40)]
    texts = [f"{prose(200 + i, 30)}<{p}>{prose(300 + i, 30)}" for i, p in enumerate(copied)]
    texts += [f"{prose(400 + i, 30)}[{p}]{prose(500 + i, 30)}" for i, p in enumerate(copied)]
    found = {(r.doc_id, r.first_id): texts[r.doc_id][r.start : r.end] for r in chunks.shared_passages(documents(spark, texts)).collect()}
    assert found == {(i + k, i): p for i, p in enumerate(copied) for k in (0, 40)}


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/é b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "ü" * 9)]
    out = str(tmp_path / "packages")
    warc.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), out)
    found = {r.record_id[10:-1]: r for r in warc.read_packages(spark, out).collect()}
    assert {k: r.record_type for k, r in found.items()} == {"1": "revisit", "2": "response", "3": "revisit", "4": "response", "5": "response"}
    assert found["1"].refers_to == "<urn:page:2>" and found["1"].payload_bytes == 8
    assert bytes(found["5"].payload).decode() == "ü" * 9
    assert found["1"].payload_digest == found["2"].payload_digest == warc.payload_digest(b"<p>x</p>")


def test_archives_keep_every_payload_of_an_id(spark, tmp_path):
    rows = [(1, "http://a", "old"), (1, "http://a", "new"), (2, "http://b", "new"), (3, "http://c", "x"), (3, "http://c", "y"), (4, "http://d", "x"), (5, "http://e", "y")]
    out = str(tmp_path / "packages")
    warc.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), out)
    found = sorted((r.record_id[10:-1], r.payload_digest, r.refers_to and r.refers_to[10:-1], r.payload and bytes(r.payload).decode()) for r in warc.read_packages(spark, out).collect())
    original = {(1, "new"): "2", (3, "x"): "4", (3, "y"): "5"}
    assert found == sorted((str(i), warc.payload_digest(t.encode()), original.get((i, t)), None if (i, t) in original else t) for i, _, t in rows)


def test_zip64_members_are_located():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("wide", "w", force_zip64=True) as f:
            f.write(b"content")
        z.writestr("packed", b"y" * 99, zipfile.ZIP_DEFLATED)
        z.comment = b"note"
    at, n = warc.stored_members(out, len(out.getvalue()))["wide"]
    assert out.getvalue()[at : at + n] == b"content"
    assert "packed" not in warc.stored_members(out, len(out.getvalue()))


def test_page_text_leaves_the_template_out(spark):
    page = '<html><head><title>T</title></head><body><nav><a>Home</a></nav><div>Our shop since 1950</div>{}<footer>F</footer><div class="comments">nice</div>'
    pages = [(i, f"http://h/{i}", page.format(f"<div>Story {i} &amp;  more<br>text</div><script>x='</p>'</script>")) for i in range(8)]
    pages += [(90, "http://other/", page.format("<article><h1>A</h1><p>b<b>c</b><aside>z</aside><p>d")), (91, None, None), (92, "http://h/9", "<p")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} & more text" for i in range(8)} | {90: "A bc d", 91: "", 92: ""}


def test_template_inside_articles_is_left_out(spark):
    page = "<body><main><article id=post-{0}><h1>Story {0}</h1><p>Read our other stories too</p><p>Text {0} of today</p><p>{1}</p><ul><li>Home<li>Shop</ul></article></main>"
    pages = [(i, f"http://h/{i}", page.format(i, "English" if i % 4 else "French")) for i in range(12)]
    pages += [(20 + i, f"http://copies/{i}", "<p>No. {}</p><article><h1>One text</h1><p>under many addresses".format(i)) for i in range(6)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} Text {i} of today {'English' if i % 4 else 'French'}" for i in range(12)} | {20 + i: "One text under many addresses" for i in range(6)}


def test_sections_named_after_their_subject_stay():
    page = ('<article><h2 id="search-algorithms">Search</h2><section id=related-work>Earlier work</section><div class="share-prices">Prices</div>'
            '<p id="notice">Note</p><div class="box Related">Other stories</div><div role="search">Find</div><aside>Advert</aside><p>End</article>')
    assert html_text.main_text(page, set()) == "Search Earlier work Prices Note End"


def test_differing_paragraphs_are_recovered(spark):
    lines = [prose(i, 8) for i in range(60)]
    pairs = [("\n".join(lines), "\n".join(lines[:50] + ["new"])), ("\n".join(lines[:3]), "\n".join(lines[30:])), (None, ""), ("a", "a"), ("a", None)]
    df = spark.createDataFrame(pairs, "text string, other string")
    likeness = [r.near for r in fingerprints.compare_versions(df, {"other": "near"}).collect()]
    assert likeness == pytest.approx([50 / 61, 0, 1, 1, 0])
    prints = df.select(*[fingerprints.paragraph_digests(df[c]).alias(c) for c in df.columns])
    apart = fingerprints.differing(fingerprints.fingerprint(prints.text), fingerprints.fingerprint(prints.other))
    for row in prints.withColumn("found", apart).collect():
        assert sorted(row.found.digests) == sorted(set(row.text) ^ set(row.other)) and row.found.apart == len(row.found.digests)


def test_likeness_of_long_texts_is_estimated_from_their_fingerprints(spark):
    lines = [prose(i, 4) + f" {i}" for i in range(6000)]
    pairs = [("\n".join(lines[:n]), "\n".join(reversed(lines[k : n + k]))) for n, k in [(3000, 0), (3000, 20), (3000, 600), (1000, 500), (3000, 3000)]]
    compared = fingerprints.compare_versions(spark.createDataFrame(pairs, "text string, other string"), {"other": "near"})
    for row in compared.withColumn("again", fingerprints.likeness(F.col("fingerprint"), F.col("other_fingerprint"))).collect():
        a, b = set(row.text.split("\n")), set(row.other.split("\n"))
        assert row.near == row.again == pytest.approx(len(a & b) / len(a | b), abs=1e-12)
        assert (row.fingerprint == row.other_fingerprint) == (a == b)


def test_personal_data_spans_and_redaction(spark):
    # The addresses and numbers are made up for the test.
    texts = ["write to a.b@mail.example.com_x@y.org now", "at 10.0.0.255 or 10.0.0.256", "card 4539 1488 0343 6467, not 4539 1488 0343 6468",
             "+1 (555) 010-9999 x", None, "", "version 1.2.3", "9" * 3000, "+" + "1(" * 2000]
    docs = documents(spark, texts)
    model = personal_data.fit(docs)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.base] for r in personal_data.find_personal_data(docs, model).collect()}
    assert found[0] == [("email", "a.b@mail.example.com"), ("email", "_x@y.org")]
    assert found[1] == [("ip", "10.0.0.255")] and found[2] == [("card", "4539 1488 0343 6467")] and found[3] == [("phone", "+1 (555) 010-9999")]
    assert all(not found[i] for i in range(4, 9))
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, model).collect()}
    assert clean[2] == "card [card], not [card]" and clean[0] == "write to [email][email] now" and clean[4] is None and clean[6] == texts[6]


def test_votes_teach_who_is_reliable():
    model = personal_data.learn([((1, 1, 1, -1), 90), ((-1, -1, -1, 1), 90), ((1, 1, 0, 1), 10)])
    assert model.reliability["format"] > 0.9 > 0.5 > model.reliability["alone"]
