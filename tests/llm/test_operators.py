"""Corpus operators against brute-force versions on small made-up texts."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridrisk.llm import bpe, decontaminate, fingerprints, html_text, jaccard, language, repeats, sharding, token_files, toxicity
from gridrisk.llm.common import stored
from gridrisk.llm.components import connected_components

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")
SCHEMA = "doc_id long, text string, text_hash string, shard string"


def made_up(seed=1, n=60):
    """Random word sequences with copies, near copies, shared passages and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé ") for _ in range(r.randint(1, 7))).strip() or "a"
    text = lambda k: " ".join(word() for _ in range(k))
    shared, texts = text(120), [text(r.randint(1, 150)) for _ in range(n)]
    texts += [shared + " " + text(30), text(9) + " " + shared, text(20) + shared + text(5), texts[3], texts[3].upper()]
    base = text(100).split(" ")
    for _ in range(8):
        near = list(base)
        near[r.randrange(100)] = "changed"
        texts.append(" ".join(near))
    texts += [None, "", " \n ", "one", "one", "x " * 700, "Word. Word! " * 90, "\U0001f600 " * 120, "a\n\nb\nc"]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[5], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_locate_edits(spark, docs, empty):
    found = fingerprints.fingerprint_edits(docs).collect()
    assert len(found) == len(made_up()) and fingerprints.fingerprint_edits(empty).count() == 0
    by_text = {}
    for (i, t, *_), r in zip(sorted((x for x in made_up() if x[0] is not None), key=lambda x: x[0]), sorted((x for x in found if x["doc_id"] is not None), key=lambda x: x["doc_id"])):
        assert by_text.setdefault(t or "", r["fingerprint"]) == r["fingerprint"]
        assert 0 <= r["near_next"] <= 1 and r["n_chars"] == len(t or "")
    assert len(set(by_text.values())) == len(by_text)
    pair = spark.createDataFrame([("a\nb\n\nc\nd", "a\nb\n\nc\nX")], "a string, b string").select(*(fingerprints.fingerprint(F.col(c), fingerprints.sentences(F.col(c))).alias(c) for c in "ab"))
    assert [tuple(x) for x in pair.select(fingerprints.differing_paragraphs(F.col("a"), F.col("b"))).first()[0]] == [(2, 2)]


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = spark.range(400_000).select(F.concat(F.lit("Text number "), "id").alias("t"))
    roots = texts.select(fingerprints.fingerprint(F.col("t"), fingerprints.sentences(F.col("t"))).alias("f"))
    assert roots.distinct().count() == 400_000


def test_next_document_wraps_around(spark):
    rows = spark.createDataFrame([(i, str(i)) for i in (5, 1, 9)], "doc_id long, text string")
    found = {r["text"]: r["next_text"] for r in fingerprints.with_next_document(rows, ["text"]).collect()}
    assert found == {"9": "5", "5": "1", "1": "9"}


def test_benchmark_windows_are_all_found(spark, docs, empty):
    texts = [t for _, t, *_ in made_up()]
    items = [(1, " ".join(texts[60].split()[40:55])), (2, "one"), (3, None), (4, ""), (5, "never seen words here"), (6, texts[0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in items:
        w = split(t)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + min(10, len(w))]), set()).add(str(i))
    want = []
    for i, t, *_ in made_up():
        w, hit, of = split(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    of |= ids
        want.append((str(i), len(w), len(hit), sorted(of)))
    found = [(str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.contamination(docs, benchmark).collect()]
    assert sorted(found) == sorted(want) and any(x[2] for x in want)
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert decontaminate.clean_documents(docs, benchmark).count() == sum(not x[2] for x in want)


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = []
    for _, t, *_ in made_up():
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = [x[0] for x in made_up()]
    least = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    want = sorted((str(i), len(s), str(least[g])) for i, s, g in zip(ids, sets, group))
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in jaccard.near_duplicates(docs).collect()) == want
    assert jaccard.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_goes_on_to_the_next_stages(spark, empty):
    r = random.Random(8)
    # Made-up texts of random words, each longer than the passages that are cut out.
    text = lambda: " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(90))
    copied, nameless, shared_id, clean, alone = (text() for _ in range(5))
    rows = [(1, copied)] * 3 + [(None, nameless), (None, nameless), (None, nameless + " more")]
    rows += [(2, shared_id), (7, shared_id + " more"), (None, shared_id), (7, clean), (None, alone), (8, None), (8, None), (9, " \n")]
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(x["doc_id"], x["text"]) for x in kept.collect()]
    chosen = [t for i, t in found if i is None and t != alone]
    assert len(chosen) == 1 and chosen[0] in (nameless, nameless + " more")
    want = [(1, copied), (None, chosen[0]), (2, shared_id), (7, clean), (None, alone), (8, None), (8, None), (9, " \n")]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    left = corpus_pipeline.without_repeated_passages(spark, stored(kept, "test-rows"), "")
    assert sorted(((x["doc_id"], x["text"]) for x in left.collect()), key=repr) == sorted(((i, t or "") for i, t in want), key=repr)
    assert jaccard.one_of_each(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_shards_are_even_and_gapless(spark, empty):
    rows = [(i, "hot" * 50 if i % 3 == 0 else "t" * (i % 90)) for i in range(900)] + [(7, None), (None, None), (None, "")]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])
    assert sorted(found["text_crc32"]) == sorted(zlib.crc32((t or "").encode()) for _, t in rows)
    assert sharding.shard_documents(empty, 8).count() == 0


def test_only_large_groups_of_equal_texts_are_parted(spark):
    rows = [(i, "hot" * 50 if i % 3 == 0 else f"group {i % 700}") for i in range(4200)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).groupBy("key").agg(F.count("*").alias("n"), F.count_distinct("shard").alias("shards"))
    assert {(r["n"] > 1000, r["shards"] > 1) for r in found.collect()} == {(True, True), (False, False)}


def test_repeated_strings_are_cut_out(docs, empty):
    length, texts = 400, [(t or "").encode() for _, t, *_ in made_up()]
    seen = {}
    for t in texts:
        for k in range(len(t) - length + 1):
            seen[t[k:k + length]] = seen.get(t[k:k + length], 0) + 1
    want = []
    for (i, *_), t in zip(made_up(), texts):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = True
        want.append((str(i), bytes(np.frombuffer(t, np.uint8)[~gone]), int(gone.sum())))
    cut = repeats.remove_repeats(docs, length)
    assert cut.columns == [*docs.columns, "cut"]
    assert sorted((str(r["doc_id"]), bytes(r["cut"]["kept"]), r["cut"]["n_removed"]) for r in cut.collect()) == sorted(want)
    assert sum(x[2] for x in want) > 1000 and repeats.remove_repeats(empty).count() == 0


def test_repeats_across_the_blocks_of_a_long_text(spark):
    r = np.random.default_rng(9)
    long = "".join(map(chr, r.integers(97, 123, 3 * repeats.PART)))
    at = [repeats.PART - 700, 2 * repeats.PART - 399, 2 * repeats.PART + 5000]
    size = [1500, 400, 399]
    rows = [(1, long, 1, 2), *((i + 2, "-" * i + long[a:a + n], 1, 2) for i, (a, n) in enumerate(zip(at, size)))]
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, text_hash int, spans int"), 400)
    found = {x["doc_id"]: (bytes(x["cut"]["kept"]).decode(), x["cut"]["n_spans"]) for x in cut.collect()}
    kept = long[:at[0]] + long[at[0] + 1500:at[1]] + long[at[1] + 400:]
    assert found == {1: (kept, 2), 2: ("", 1), 3: ("-", 1), 4: ("--" + rows[3][1][2:], 0)}


def test_page_text_without_template_parts(spark):
    page = lambda k: (f'<html><head><title>t</title></head><body><header>Site</header><nav><a>Menu {k}</a></nav><div class="cookie-notice">Ok?</div><p>Same on all pages</p>'
                      f'<div><h1>Title {k}</h1><p>Text &amp; more<b>bold</b><br>line {k}<p>second  par</div><div id="comments"><p>me {k}</p></div><script>var t="</p>";</script></body></html>')
    rows = [(k, f"http://a.example/{k}", page(k)) for k in range(4)] + [(9, None, None), (10, "http://a.example/x", "plain < text")]
    found = {r["page_id"]: r["text"] for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "Title 2 Text & morebold line 2 second par"
    assert found[9] == "" and found[10] == "plain < text"


@pytest.mark.parametrize("wrapper", ["layout with-sidebar", "no-sidebar", "post comments-open", "sidebar-right", "widget"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_page_wrappers_are_kept_whatever_their_name(wrapper, tag):
    text = "The article is longer than all that stands around it."
    page = f'<body><div class="{wrapper}"><{tag}><p>{text}</p></{tag}><div class="sidebar">Aside</div><ol class="comment-list"><li>Me</li></ol></div></body>'
    assert html_text.main_text(page) == text
    assert html_text.main_text(f'<main><h1>Title</h1><div class="{wrapper}"><p>{text}</p></div></main>') == "Title " + text


def test_long_parts_around_an_article_stay_out():
    long = "word " * 50
    for part in (f'<div id="comments"><article>{long}</article></div>', f'<div class="ad">{long}</div>', f'<div class="site-footer">{long}</div>'):
        assert html_text.main_text(f"<body><article>Short</article>{part}</body>") == "Short"
        assert html_text.main_text(f"<body><article></article>{part}</body>") == ""
    assert html_text.main_text(f'<body><article>Short<div class="comments">{long}</div></article></body>') == "Short"
    assert html_text.main_text(f'<body><p>Short</p><div class="related">{long}</div></body>') == "Short"


@needs_vocabulary
def test_tokens_equal_the_library_and_decode(docs, empty):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(VOCABULARY)
    for r in bpe.round_trip(docs, VOCABULARY).collect():
        assert r["ids"] == known.encode(r["text"], add_special_tokens=False).ids and r["decoded"] == r["text"]
    codec = bpe.BytePairCodec(open(VOCABULARY, encoding="utf-8").read())
    for text in ("a" * 3000, "<|endoftext|> x<|endoftext|>", "it's\r\n  \t9 ½", "-" * 500 + "é"):
        assert codec.encode_batch([text])[0] == known.encode(text, add_special_tokens=False).ids
    assert bpe.digests(empty, VOCABULARY).count() == 0


@needs_vocabulary
def test_token_files_hold_every_id(docs, tmp_path):
    from tokenizers import Tokenizer

    files = token_files.write_token_files(docs, str(tmp_path / "files"), VOCABULARY, tokens_per_file=500)
    found = token_files.read_documents(files).orderBy("start").collect()
    known = Tokenizer.from_file(VOCABULARY)
    ids = {(str(i), len(x)): x for i, t, *_ in made_up() for x in [[*known.encode(t or "", add_special_tokens=False).ids, 0]]}
    start = 0
    for r in found:
        x = ids[str(r["doc_id"]), r["n_tokens"]]
        assert r["start"] == start and r["ids_crc32"] == zlib.crc32(np.array(x, "<u4").tobytes())
        start += len(x)
    assert len(found) == len(made_up())
    assert token_files.count_token(files, 0).agg(F.sum("occurrences")).first()[0] == sum(x.count(0) for i, t, *_ in made_up() for x in [[*known.encode(t or "", add_special_tokens=False).ids, 0]])


@needs_vocabulary
def test_token_files_take_very_long_white_space(spark, tmp_path):
    from tokenizers import Tokenizer

    text = "a" + " " * 1_000_000 + "b"
    files = token_files.write_token_files(spark.createDataFrame([(1, text)], "doc_id long, text string"), str(tmp_path / "files"), VOCABULARY)
    ids = [*Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids, 0]
    found = token_files.read_documents(files).first()
    assert (found["n_tokens"], found["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_wavelet_matrix_queries():
    ids = np.random.default_rng(3).integers(0, 37, 3000).astype(np.uint16)
    matrix = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.build(ids, 6).to_bytes())
    assert (matrix.to_array() == ids).all() and [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 5, 36, 50):
        assert matrix.positions(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, 100, 2048) == int((ids[100:2048] == token).sum())


def test_languages_are_told_apart(spark):
    r = random.Random(5)
    syllables = {"aa": "ka to mi re su na".split(), "bb": "sch ung eit ber zu ach".split()}
    rows = [(i, " ".join("".join(r.choices(syllables[x], k=3)) for _ in range(30)), x) for i in range(200) for x in syllables]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language.train(docs.where("doc_id < 100"))
    found = language.identify(docs.where("doc_id >= 100"), trees)
    assert found.where("lang = lang_pred").count() >= 198
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "日本")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language.identify(odd, trees).orderBy("doc_id").collect()] == [True, True, False]


def test_texts_without_any_known_language(spark):
    schema = "doc_id long, text string, lang string"
    unnamed = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "12 !", None)], schema)
    for docs in (unnamed, unnamed.limit(0), spark.createDataFrame([(1, "", "aa")], schema)):
        found = language.identify(docs, language.train(docs)).collect()
        assert len(found) == docs.count() and all((r["lang_pred"], r["score"]) == ("und", 0.0) for r in found)
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, unnamed, "").collect()] == [1]
    assert corpus_pipeline.known_language(spark, unnamed.limit(0), "").count() == 0


def test_gapped_insults_are_recognised():
    r = random.Random(11)
    word = lambda: "".join(r.choices("the an ing er on st ou ha re".split(), k=r.randint(1, 3)))
    sentence = lambda *more: " ".join([*(word() for _ in range(9)), *more])
    # The insults are sample words of this test's made-up sentences.
    labelled = {sentence(): 0 for _ in range(2000)} | {sentence(x): 1 for x in ("idiot", "moron", "clown") for _ in range(40)}
    machine = toxicity.fit(labelled)
    bad = machine.worst([sentence("idiot"), sentence("id-iot"), sentence("idxiot"), "you i d i o t", "Moron!"])
    assert (bad > 0).all()
    assert (machine.worst([sentence() for _ in range(200)]) > 0).mean() < 0.02
    codes = np.array([toxicity.letter_codes("idiots")])
    which, weight = toxicity.triples(codes)
    dense = np.zeros(toxicity.LETTERS**3)
    np.add.at(dense, which[0], weight)
    assert np.isclose(dense @ dense, toxicity.kernel(codes, codes)[0])
