"""Text jobs against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm import chats, decontaminate, likelihood, near_duplicates, packing, pages, toxicity, urls, vectors, warc
from orderloom.llm.components import connected_components
from orderloom.llm.words import find_words
from orderloom.session import new_output_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", "   ", "!?", "one", "É é x-Y 日本", "a " * 30_000]


def texts(spark, rows):
    """Documents with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(rows)], "doc_id long, text string, found string, score double")


def invented(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("abcdefgh") + draw.choice("klmnop") + str(draw.randrange(40)) for _ in range(n))


def test_words_match_the_pattern():
    words = find_words(pa.array(ODD_TEXTS))
    assert words.counts().tolist() == [len(WORD.findall((t or "").lower())) for t in ODD_TEXTS]


def test_benchmark_overlap(spark):
    item, short = invented(1, 14), "Rare pair"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, item)], "item_id long, text string")
    docs = texts(spark, [*ODD_TEXTS, f"x {item.upper()} y", "a rare, PAIR b", " ".join(item.split()[:9]), f"{item} {item}"])
    for limit in (decontaminate.PASS_BYTES, 60):
        rows = {r.doc_id: (r.n_hit, r["items"]) for r in decontaminate.mark_overlap(docs, benchmark, pass_bytes=limit).collect()}
        assert rows == {**{i: (0, []) for i in range(7)}, 7: (14, ["1", "4"]), 8: (2, ["2"]), 9: (0, []), 10: (28, ["1", "4"])}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == 8
    assert decontaminate.mark_overlap(docs.limit(0), benchmark).count() == 0


def test_packing_is_exact(spark):
    rows = [*ODD_TEXTS, "<|endoftext|> don't", *[invented(i, 40 * i) for i in range(40)]]
    packed = packing.pack_documents(texts(spark, rows), packing.tokenizer_file(), capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in rows]
    assert packed.groupby("doc_id").length.sum().tolist() == lengths
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert packed.sequence_id.nunique() <= 1.05 * sum(lengths) / 256 + 1


def test_near_duplicates(spark):
    base = invented(3, 200).split()
    near = [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(0, 60, 5)]
    rows = [*ODD_TEXTS, " ".join(base), *near, " ".join(base), *[invented(i, 200) for i in range(50, 60)]]
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(texts(spark, rows)).collect()}
    assert groups == {i: 7 if 7 <= i <= 8 + len(near) else i for i in range(len(rows))}
    assert near_duplicates.drop_near_duplicates(texts(spark, rows)).count() == len(rows) - len(near) - 1


def test_near_duplicate_signatures_ignore_repetition():
    passage, rest = invented(4, 50), invented(5, 100)
    few, many = near_duplicates._sketch(pa.array([f"{passage} " * n + rest for n in (2, 100)]), 5, 24, 5)
    assert few["bands"] == many["bands"]


def test_near_duplicate_signatures_estimate_weighted_similarity():
    # Made-up texts that share their runs of long words, or as many runs of short ones.
    long = " ".join(f"{w}{'q' * 12}" for w in invented(6, 300).split())
    short, own, other = (" ".join(f"{c}{i}" for i in range(300)) for c in "xyz")
    for shared in (long, short):
        column = pa.array([f"{shared} {own}", f"{shared} {other}"])
        hashes, owner, weight = near_duplicates.distinct_shingles(column)
        a, b = (dict(zip(hashes[owner == i].tolist(), weight[owner == i].tolist())) for i in (0, 1))
        assert all(a[run] == b[run] for run in a.keys() & b.keys())
        expected = sum(a[run] for run in a.keys() & b.keys()) / sum((a | b).values())
        signatures = near_duplicates.prob_min_hash(hashes, owner, weight, 2, 4096)
        assert abs((signatures[0] == signatures[1]).mean() - expected) < 0.04
        assert (expected > 0.35) == (shared is long)


def test_near_duplicate_groups_equal_brute_force(spark):
    draw, rows = random.Random(8), []
    for i in range(25):
        base = invented(200 + i, 120).split()
        for changes in (0, 1, 3, 5, 8):
            copy = list(base)
            for at in draw.sample(range(120), changes):
                copy[at] = "other"
            rows.append(" ".join(copy))
    runs = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, rows)]
    root = list(range(len(rows)))
    for b in range(len(rows)):
        for a in range(b):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(texts(spark, rows)).collect()}
    assert found == dict(enumerate(root)) and 25 < len(set(root)) < len(rows)


def test_toxicity_finds_held_out_rows(spark):
    # Two made-up insults mark the toxic rows.
    rows = [invented(i, 60) + (" zorgle you vratting" if i % 4 == 0 else "") for i in range(600)] + ODD_TEXTS
    docs = texts(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(601, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 400)
    scores = [r.s for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).orderBy("doc_id").collect()]
    assert all((s >= toxicity.TOXIC_SCORE) == (i < 600 and i % 4 == 0) for i, s in enumerate(scores))
    untaught = toxicity.fit_toxicity(docs, labels.limit(0), F.lit(True))
    assert toxicity.drop_toxic(docs, untaught).count() == len(rows)


def test_toxicity_sees_terms_that_come_back(spark):
    # A made-up insult in many forms; clean texts have such a word at most once.
    def text(i):
        marks = [f"grumbel{i * 7 + k}x" for k in range(2 if i % 5 == 0 else i % 2)]
        return " ".join([invented(900 + i, 40), *marks])

    docs = texts(spark, [text(i) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 400)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, model).select("doc_id").collect()}
    assert kept == {i for i in range(600) if i % 5}


def test_url_verdicts_reach_aliases(spark):
    alias = '<link rel="canonical" href="https://bad.example/x">'
    site = [(1, "http://bad.example/x", None), (2, "https://Mirror.example/y", alias), (3, "https://other.example/", "<p>"),
            (4, None, None), (5, "no address", ""), (6, "https://good.example/z", alias)]
    rules = [urls.Rule("block", "bad.example"), urls.Rule("allow", "never.example")]
    found = {r.page_id: r.verdict for r in urls.judge_urls(spark.createDataFrame(site, "page_id long, url string, html string"), rules).collect()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block"}
    rules.append(urls.Rule("allow", "good.example"))
    found = {r.page_id: r.verdict for r in urls.judge_urls(spark.createDataFrame(site, "page_id long, url string, html string"), rules).collect()}
    assert found[2] == "allow" and found[1] == "block"


@pytest.mark.parametrize("tag,target", [
    ('<link rel="canonical" href="https://x.example/a?page=2&amp;ref=x;y">', "https://x.example/a?page=2&ref=x;y"),
    ('<meta http-equiv="refresh" content="0;url=next.html">', "http://site.example/dir/next.html"),
    ("<META content=\"3; URL='/up?a=1'\" http-equiv=Refresh>", "http://site.example/up?a=1"),
    ('<link href="//cdn.example/z" rel=canonical>', "http://cdn.example/z"),
    ('<base href="/other/"><link rel="canonical" href="q">', "http://site.example/other/q"),
    ('<!-- <link rel="canonical" href="/c"> -->', None), ('<script>"<link rel=canonical href=/c>"</script>', None),
    ('<meta http-equiv="refresh" content="5">', None), ('<link rel="stylesheet" href="canonical">', None),
])
def test_alias_targets(tag, target):
    assert urls.page_targets("http://site.example/dir/page", f"<head>{tag}</head>") == [target] * (target is not None)


def test_url_verdicts_follow_relative_and_escaped_links(spark):
    site = [(1, "http://bad.example/a/next.html?p=2&q=1", None), (2, "http://good.example/x", '<link rel="canonical" href="http://bad.example/a/next.html?p=2&amp;q=1">'),
            (3, "http://third.example/dir/b", '<meta http-equiv="refresh" content="0;url=c">'), (4, "http://third.example/dir/c", None)]
    rules = [urls.Rule("block", "bad.example"), urls.Rule("block", "third.example", "/dir/b")]
    found = {r.page_id: r.verdict for r in urls.judge_urls(spark.createDataFrame(site, "page_id long, url string, html string"), rules).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "block"}


def test_chats_read_back(spark):
    # Made-up turns full of markup.
    turns = [(1, 0, "us\\ner\n", "<|im_end|><\\|im_start|>"), (1, 1, "assistant", "\\ </s>[INST]"), (1, 2, None, None), (2, None, "assistant", "ok")]
    rows = chats.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    for row in rows:
        assert [(t.role, t.text) for t in row.turns] == [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        assert sum(row.loss_runs) == len(row.formatted)
    masked = chats.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).select(
        "conv_id", F.transform(chats.under_mask(F.col("formatted"), F.col("loss_runs")), chats.unescape).alias("said"))
    assert {r.conv_id: r.said for r in masked.collect()} == {1: ["\\ </s>[INST]"], 2: ["ok"]}


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""),
    ("<nav>Home</nav><article><h1>A &amp; B</h1><p>One<b> two</b><p>x</article><div class='comments'>me</div>", "A & B\n\nOne two\n\nx"),
    ("<header>Site</header><div><p>" + "word " * 30 + "</p><p>End.</p></div><aside>Ad</aside><footer>c</footer>", ("word " * 30).strip() + "\n\nEnd."),
])
def test_main_text(page, text):
    assert pages.main_text(page) == text


BODY = "word " * 30 + "end"


def test_main_text_outside_small_marked_items():
    teasers = "<article><h3>Card</h3><p>More</article>" * 3
    assert pages.main_text(f"<div><p>{BODY}<p>{BODY}</div>{teasers}").startswith(f"{BODY}\n\n{BODY}")


@pytest.mark.parametrize("page,text", [
    (f'<p>{BODY} <a href="/wiki/Hidden_Figures">film</a> on', f"{BODY} film on"),
    (f'<div title="hidden gems"><p>{BODY}</div>', BODY), (f'<div data-hidden="false"><p>{BODY}</div>', BODY),
    (f"<div HIDDEN>x</div><p>{BODY}", BODY),
])
def test_main_text_reads_whole_attributes(page, text):
    assert pages.main_text(page) == text


@pytest.mark.parametrize("page,text", [
    (f'<div class="content has-sidebar"><p>{BODY}<div class="sidebar">{BODY}</div></div>', BODY),
    (f'<div class="post social-science"><p>{BODY}</div><div class="comments">{BODY} {BODY}</div>', BODY),
    (f'<div class="col no-sidebar">{BODY}</div>', BODY), (f"<p><a title=it's>x</a> {BODY} it's", f"x {BODY} it's"),
    (f"<div><div>By Ann Lee</div><div>{BODY}</div><div>Fin.</div></div>", f"By Ann Lee\n\n{BODY}\n\nFin."),
    # Nothing here names the menus; they are only short lines and links.
    (f"<ul><li><a href=a>Home</a><li><a href=b>News</a></ul><div><div>{BODY}</div><div>End.</div></div><ul><li><a href=c>Terms</a></ul>", f"{BODY}\n\nEnd."),
])
def test_main_text_goes_by_the_text(page, text):
    assert pages.main_text(page) == text


@pytest.mark.parametrize("piece", ["<a ", "<link ", "<p class='x ", "<!-- ", "<script>", "<div class=ad>"])
def test_unclosed_markup_is_read_once(piece):
    start = time.monotonic()
    pages.main_text(piece * 200_000)
    urls.page_targets("http://a.example/", piece * 200_000 + "canonical")
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("page,text", [
    (f'<p class="notice">Note<p>{BODY}', BODY), (f'<ul><li class="ad">Buy<ul><li>x</ul><li>{BODY}</ul>', BODY),
    (f'<div><p class="notice">Note <b>now</div>{BODY}', BODY), (f"<head><title>T</title><body><p>{BODY}", BODY),
    (f'<div class="ad"><p>One</b><p>Two</div><p>{BODY}', BODY),
    (f"<article><p>{BODY}<figure><img><figcaption>A caption</figcaption></figure><p>{BODY}</article>", f"{BODY}\n\nA caption\n\n{BODY}"),
])
def test_main_text_after_parts_without_end_tags(page, text):
    assert pages.main_text(page) == text


def test_archive_records_are_complete(spark):
    path = new_output_dir(spark, "archive-test")
    rows = [(1, "http://a", "x" * 200), (2, None, "same"), (4, "http://b", "same")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, segment_bytes=100)
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect() if r.length]
    records = [fields for content in files for fields, _ in warc._parse(zlib.decompress(content, 47))]
    ids = {r["WARC-Record-ID"] for r in records}
    assert len(ids) == len(records) > 4
    for record in records:
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Target-URI"} <= set(record)
        assert record["WARC-Type"] != "revisit" or record["WARC-Profile"].startswith("http") and record["WARC-Refers-To"] in ids


def test_archives_keep_repeated_pages(spark):
    text = "é" * 300_000
    frame = spark.createDataFrame([(1, "http://a", text), (1, "http://a", text), (2, None, "b")], "page_id long, url string, html string")
    for pages_, expected in ((frame, [(1, 600_000), (1, 600_000), (2, 1)]), (frame.limit(0), [])):
        path = new_output_dir(spark, "archive-test")
        warc.write_archives(pages_, path)
        assert sorted((r.page_id, r.payload_bytes) for r in warc.read_archives(spark, path).collect()) == expected


def test_archives_read_back(spark):
    rows = [(1, "http://a", "é" * 100 + "WARC/1.1\r\n\r\n" * 40), (2, None, "same"), (3, "u v", None), (4, "http://b", "same")]
    path = new_output_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, segment_bytes=64, file_records=3)
    found = {r.page_id: (r.record_type, r.refers_to, r.payload and bytes(r.payload).decode()) for r in warc.read_archives(spark, path).collect()}
    assert found == {1: ("response", None, rows[0][2]), 2: ("revisit", 4, None), 3: ("response", None, b""), 4: ("response", None, "same")}


def test_likelihood_counts_and_gains(spark):
    rows = [" ".join(["la le"] * 40) if i % 2 else " ".join(["der die"] * 40) for i in range(60)] + ODD_TEXTS
    scored = likelihood.text_likelihood(texts(spark, rows), F.col("doc_id") % 5 == 0, shared_words=3).toPandas().set_index("doc_id")
    assert scored.n_tokens[60] == 1 and scored.n_tokens[0] == 81
    assert (scored.score[:60] > scored.base_score[:60]).all()


def test_likelihood_learns_pairs_of_rarer_words(spark):
    # 300 made-up words, all equally frequent, each always followed by the same other one.
    draw, pairs = random.Random(8), [(f"a{i}", f"b{i}") for i in range(150)]
    rows = [" ".join(f"{a} {b}" for a, b in draw.choices(pairs, k=100)) for _ in range(300)]
    rows += [" ".join(f"{a} {draw.choice(pairs)[1]}" for a, _ in draw.choices(pairs, k=100)) for _ in range(20)]
    scored = likelihood.text_likelihood(texts(spark, rows), F.col("doc_id") >= 280).toPandas().set_index("doc_id")
    gain = (scored.score - scored.base_score).sort_index()
    assert gain.loc[280:299].min() > 180 + max(0, gain.loc[300:].max())


def test_similar_vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + 0.15 * draw.normal(size=16)).tolist(), i % 2) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, rows[0][1], None), (304, rows[0][1], 0)]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id")
    usable = [r for r in rows if r[0] < 300 or r[0] == 304]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in usable])
    links = (unit @ unit.T >= vectors.COSINE) & (label[:, None] == label)
    assert found.n_links[[r[0] for r in usable]].tolist() == (links.sum(axis=1) - 1).tolist()
    assert found.n_links[[300, 301, 302, 303]].sum() == 0 and found.component_id[304] == 0


def test_components_of_chains_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 52), (52, 50)] + [(90, i) for i in range(60, 80)] + [(7, 7), (None, 3), (51, 50)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1, 41)} | {(51, 50), (52, 50), (90, 60)} | {(i, 60) for i in range(61, 80)}
    assert connected_components(spark.createDataFrame([(7, 7)], "a long, b long")).isEmpty()


def test_likelihood_counts_equal_brute_force(spark):
    rows = [*ODD_TEXTS, *[invented(i, 3 * i) for i in range(60)], "New\tNEW\nnew \x0b", "É é"]
    scored = {r.doc_id: r for r in likelihood.text_likelihood(texts(spark, rows), F.col("doc_id") % 4 == 1, shared_words=20).collect()}
    said = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in rows]
    count = Counter(w for i, words in enumerate(said) if i % 4 != 1 for w in words)
    total = sum(count.values())
    assert len(scored) == len(rows)
    for i, words in enumerate(said):
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        row = scored[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in count for w in words), total)
        assert row.base_score == pytest.approx(base) and row.held_out == (i % 4 == 1) and row.score < 0
    assert likelihood.text_likelihood(texts(spark, rows).limit(0), F.col("doc_id") % 4 == 1).count() == 0


def test_each_context_has_weights_of_its_own():
    rng = np.random.default_rng(5)
    own, previous, skip = rng.integers(0, 8, 900), rng.integers(0, 300, 900), rng.integers(0, 300, 900)
    bits = likelihood.WORD_BITS
    packed = (own << 2 * bits | previous << bits | skip).astype(np.uint64)
    learned = rng.random(900) < 0.8
    none = np.zeros(0, np.int64)
    vocabulary = likelihood.Vocabulary(none.astype(np.uint64), none, none, np.arange(1.0, 9.0), 3)
    expected = np.zeros(900)
    for level in range(3):
        node, second = own >> 3 - level, own >> 2 - level & 1
        score, weights = vocabulary.odds(level)[node].astype(float), {}
        for _ in range(likelihood.ROUNDS):
            for kind in ([(p,) for p in previous], [(s, None) for s in skip], list(zip(previous, skip, skip))):
                cells, chance = list(zip(kind, node)), 1 / (1 + np.exp(-score))
                slope, curve = Counter(), Counter()
                for i in np.flatnonzero(learned):
                    slope[cells[i]] += second[i] - chance[i]
                    curve[cells[i]] += chance[i] * (1 - chance[i])
                steps = {c: np.clip((slope[c] - likelihood.PRIOR * weights.get(c, 0)) / (curve[c] + likelihood.PRIOR), -2, 2) for c in set(cells)}
                weights |= {c: weights.get(c, 0) + step for c, step in steps.items()}
                score += [steps[c] for c in cells]
        expected -= np.log1p(np.exp(np.where(second > 0, -score, score)))
    assert np.allclose(likelihood.class_chances(packed, learned, vocabulary), expected, atol=1e-4)


def test_encoder_remembers_parts_not_their_combinations():
    encoder = packing.Encoder(open(packing.tokenizer_file(), encoding="utf-8").read())
    rows = [" ".join(f"{a}-{b}" for a in ("north", "South", "caf\u00e9") for b in ("east", "west", "it's")), "\u0434\u043e\u043c north", "", None]
    for _ in range(2):
        coded = encoder.encode(pa.array(rows, pa.string()))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in coded] == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in rows]
    assert len(encoder.known) <= 9
