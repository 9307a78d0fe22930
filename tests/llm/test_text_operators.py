"""Each operator against a brute-force version, on small tables and on odd rows."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from salesdock.llm import bpe, impacts, lines, mixing, ngrams, pivots, quality, queries, simhash, urls


def components(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


@pytest.fixture(scope="module")
def documents(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def embeddings(spark, small):
    rows = sorted(spark.read.parquet(f"{small}/embeddings.parquet").collect())
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)


def test_single_word_scores_and_a_better_model(spark, small, documents):
    tokens = {i: [*t.encode().lower().split(), None] for i, t in documents.items()}
    held_out = {i for i in documents if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, ws in tokens.items() if i not in held_out for w in ws)
    total, words = sum(counts.values()), len(counts)
    rows = queries.score_documents(spark, small).collect()
    assert len(rows) == len(documents)
    for r in rows:
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (words + 1))) for w in tokens[r.doc_id])
        assert r.held_out == (r.doc_id in held_out)
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(expected)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_probabilities_after_a_state_sum_to_one(order):
    texts = ["a b a b c", "b a c a", "c c a b"]
    vocabulary = ["a", "b", "c", "unknown"]
    keys, sizes = ngrams.ngram_keys(texts, order)
    place = np.concatenate([np.arange(n) for n in sizes])
    counts = Counter(k for length, column in enumerate(keys) for k in column[place >= length].tolist())
    words = len(set(keys[0].tolist()))
    pairs = {(keys[n - 1][at - 1], keys[n][at]) for n in range(1, order) for at in np.flatnonzero(place >= n)}
    followers = Counter(int(state) for state, _ in pairs)
    for start in ("", "a", "b a", "c c"):
        total = 0
        # The end of a text stands for itself.
        for text in [f"{start} {w}" for w in vocabulary] + [start]:
            asked, n = ngrams.ngram_keys([text], order)
            known = np.unique(np.concatenate(asked))
            numbers = [np.array([c[k] for k in known.tolist()]) for c in (counts, followers)]
            model = ngrams.Automaton(known, *numbers, int(sizes.sum()), words)
            step = len(text.split()) - (text != start)
            total += 10 ** model.traverse(asked, n)[2][len(start.split())]
            assert step >= 0
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_use_the_different_words_after_each_state(spark, monkeypatch, order):
    monkeypatch.setattr(ngrams, "BLOCK_DOCUMENTS", 10)
    # Made-up texts: "new" is nearly always followed by "york".
    texts = ["in new york", "new york is big", "a new york a day", "new york new york", "big is a day in new shoes"] * 8
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokens = [[*t.split(), None] for t in texts]
    grams = Counter(tuple(ws[i : i + n]) for doc, ws in enumerate(tokens) if doc % 5 for n in range(1, order + 1) for i in range(len(ws) - n + 1))
    followers = Counter(g[:-1] for g in grams if len(g) > 1)
    total, words = sum(c for g, c in grams.items() if len(g) == 1), sum(len(g) == 1 for g in grams)

    def probability(state, word):
        if not state:
            return (grams[word,] + 0.5) / (total + 0.5 * (words + 1))
        shorter = probability(state[1:], word)
        if not grams[state]:
            return shorter
        return (grams[*state, word] + followers[state] * shorter) / (grams[state] + followers[state])

    for r in ngrams.score_texts(docs, docs.doc_id % 5 != 0, order=order).collect():
        ws = tokens[r.doc_id]
        expected = sum(math.log10(probability(tuple(ws[max(0, i - order + 1) : i]), w)) for i, w in enumerate(ws))
        assert r.score == pytest.approx(expected)


def test_scores_depend_on_two_words_before(spark):
    texts = ["a b c", "d b e"] * 9 + ["a b e", "a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in ngrams.score_texts(docs, docs.doc_id < 18).collect()}
    assert scores[19] > scores[18] + 0.5


def test_scoring_exchanges_little_more_than_the_text(spark):
    # Made-up texts of words that are frequent as in a language.
    words = np.random.default_rng(5).zipf(1.3, (2000, 150)) % 50000
    texts = [" ".join(f"w{w}" for w in row) for row in words.tolist()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folders = [f.getPath() for f in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def exchanged():
        files = [os.path.join(at, f) for folder in folders for at, _, names in os.walk(folder) for f in names]
        return {f: os.path.getsize(f) for f in files if f.endswith(".data")}

    before = exchanged()
    ngrams.score_texts(docs, docs.doc_id % 5 != 0).write.format("noop").mode("overwrite").save()
    assert 0 < sum(size for f, size in exchanged().items() if f not in before) < 3 * sum(map(len, texts))


def test_language_model_of_odd_tables(spark):
    schema = "doc_id long, text string, block long, learned boolean"
    docs = spark.createDataFrame([(1, None, 5, None), (None, "x y", 6, True), (3, "", None, True)], schema)
    rows = {r.doc_id: r for r in ngrams.score_texts(docs, docs.doc_id != 3).collect()}
    assert [rows[i].n_tokens for i in (1, None, 3)] == [1, 3, 1]
    assert ngrams.score_texts(docs.limit(0), docs.doc_id != 3).count() == 0


def test_top_k_is_exact(spark, small, embeddings):
    ids, vectors = embeddings
    whole = np.floor(64 * vectors)
    got = {}
    for r in queries.search_embeddings(spark, small).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for i in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[i]
        best = sorted((-s, v) for s, v in zip(scores, ids, strict=True) if v != ids[i])[:20]
        assert got.pop(ids[i]) == {n: (v, -s) for n, (s, v) in enumerate(best, 1)}
    assert not got


def test_top_k_stops_early_only_on_proof():
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.standard_normal((3000, 16)) * rng.choice([1, 40], (3000, 1)))
    ids = np.arange(3000)
    query, row, score = impacts.search_block(ids, vectors, ids[:50], vectors[:50], 5)
    for q in range(50):
        expected = sorted((-s, i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        assert list(zip(-score[query == q], row[query == q], strict=True)) == expected


VECTORS = [
    (1, [1.0, 0.0], "a"),
    (2, [1.0, 0.0], "b"),
    (3, [2.0, 0.1], "c"),
    (4, None, "d"),
    (5, [0.0, 0.0], "e"),
    (6, [1.0, None], "f"),
    (7, [float("nan"), 1.0], "g"),
    (8, [0.0, 1.0], None),
    (9, [float("inf"), 1.0], "g"),
]


def test_vectors_that_cannot_be_compared(spark):
    rows = spark.createDataFrame(VECTORS, "vec_id long, embedding array<float>, score string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in pivots.near_duplicates(rows).collect()}
    assert found == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)} | {i: (0, i, True) for i in (4, 5, 6, 7, 8, 9)}
    best = impacts.top_k(rows, rows.vec_id == 1, 3).collect()
    assert [(r.vec_id, r.score) for r in sorted(best, key=lambda r: r.rank)] == [(3, 8192), (2, 4096), (5, 0)]
    assert pivots.near_duplicates(rows.limit(0)).count() == impacts.top_k(rows.limit(0), rows.vec_id == 1, 3).count() == 0


def test_embedding_links(spark, small, embeddings):
    ids, vectors = embeddings
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.triu(unit @ unit.T >= 0.9, 1)
    links = (near | near.T).sum(axis=1)
    expected = components(len(ids), np.argwhere(near))
    for r in queries.embedding_duplicates(spark, small).collect():
        i = np.flatnonzero(ids == r.vec_id)[0]
        assert (r.n_links, r.component_id, r.kept) == (links[i], ids[expected[i]], expected[i] == i)


def test_large_groups_of_near_vectors_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(pivots, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.standard_normal(24) + rng.standard_normal((300, 24)) * 0.02, rng.standard_normal((200, 24))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in pivots.near_duplicates(rows).collect()}
    assert [found[i] for i in range(300)] == [(299, 0)] * 300


def votes(text):
    words = text.encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark, small, documents):
    ids = sorted(documents)
    prints = [votes(documents[i]) for i in ids]
    links = [(a, b) for a in range(len(ids)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = components(len(ids), links)
    for r in queries.simhash_duplicates(spark, small).collect():
        i = ids.index(r.doc_id)
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", ids[expected[i]])


def test_fingerprints_within_two_bits_always_share_a_key():
    rng = np.random.default_rng(11)
    left = rng.integers(0, 1 << 63, 4000, np.int64)
    flips = [sum({1 << int(b) for b in rng.integers(0, 63, 2)}) for _ in left]
    stored, _ = simhash.lookup_keys(left)
    _, probes = simhash.lookup_keys(left ^ np.array(flips))
    assert all(set(s.tolist()) & set(p.tolist()) for s, p in zip(stored, probes, strict=True))


def test_simhash_of_odd_rows(spark):
    rows = [(4, None, "a"), (2, " \n", "b"), (7, "one", None), (9, "one", "x"), (9, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(2, 2), (4, 2), (7, 7), (9, 7), (9, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_token_digests_match_the_tokenizers_library(spark, small, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in queries.token_digests(spark, small).collect():
        ids = tokenizer.encode(documents[r.doc_id], add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text)]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]


def test_encoding_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", "a  b \n\n c ", "<|endoftext|>x  <|endoftext|>", "it's I'LL 'd'", "aaaaaaa" * 99, "日本語 🙂🙂 x\x1c\x85y 12345", "==== ----" * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(99, None, "x")], "doc_id long, text string, token_ids string")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, bpe.read_definition(path)), bpe.read_definition(path)).collect()}
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert got[i].token_ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert got[i].decoded == text
    assert (got[99].token_ids, got[99].decoded) == ([], "")


def jaccard(a, b):
    common = len(a & b)
    return common / (len(a) + len(b) - common)


def test_repeated_lines(spark):
    long = "The quick brown fox jumps over the lazy dog while the band plays on and on in the old town hall"
    other = "Nothing of this sentence is like the other one, so it has to remain where it is in any case"
    rows = [
        (1, f"{long}\n\nshort", "a"),
        (2, f"{other}\n {long.upper()} \nshort", "b"),
        (3, f"{long[:-1]}k\n{other}\nown line", "c"),
        (4, None, None),
        (5, "", "e"),
        (6, "twice here\ntwice here", "f"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: (other, 2), 3: ("own line", 2), 4: (None, 0), 5: ("", 0), 6: ("twice here", 1)}
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_documents_with_equal_or_missing_ids(spark):
    rows = [(None, "one line that many have\nfirst", "a", 1), (None, "one line that many have\nsecond", "b", 2)]
    rows += [(7, "one more line for two\nthird", "c", 3), (7, "one more line for two\nfourth", "d", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, flags int").repartition(4)
    found = lines.remove_repeated_lines(docs).collect()
    assert sorted((r.doc, r.flags) for r in found) == [(x, y) for _, _, x, y in rows]
    assert sum("one line" in r.text for r in found) == sum("one more line" in r.text for r in found) == 1
    assert sorted(r.text.split("\n")[-1] for r in found) == ["first", "fourth", "second", "third"]


def test_very_long_lines_are_described_in_pieces(monkeypatch):
    texts = ["abcdefghij" * 30 + "xyz", "short", "k" * 200]
    whole = lines.signatures(texts)
    monkeypatch.setattr(lines, "PIECE", 50)
    assert (lines.signatures(texts) == whole).all()


def test_short_signatures_tell_similar_lines_from_others():
    draw = np.random.default_rng(3)
    same = draw.random((20_000, lines.BANDS * lines.BAND_ROWS)) < np.array([[0.8], [0.3]]).repeat(10_000, 0)
    a, b = draw.integers(0, 1 << 32, (2, *same.shape), np.uint32)
    b = np.where(same, a, b)
    found = lines.agreeing_values(lines.shorten(a), lines.shorten(b))
    assert (found == (a & 15 == b & 15).sum(axis=1)).all()
    assert (found[:10_000] < lines.LIKELY).mean() < 0.001
    assert (found[10_000:] >= lines.LIKELY).mean() < 0.05


def test_one_letter_makes_no_new_line(spark):
    # Both lines are made up; the second has one wrong letter on purpose.
    line = "Please read the terms of use before you sign up now"
    docs = spark.createDataFrame([(1, line), (2, line.replace("terms", "terns"))], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in lines.remove_repeated_lines(docs).collect()} == {1: 0, 2: 1}


def test_line_removal_matches_all_pairs(spark, small, documents):
    firsts = {}
    for i in sorted(documents):
        for place, line in enumerate(documents[i].split("\n")):
            if line := lines.normalize(line):
                firsts.setdefault(line, (i, place))
    texts = sorted(firsts, key=firsts.get)
    sets = [lines.shingles(t) for t in texts]
    links = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if min(len(sets[a]), len(sets[b])) >= 0.8 * max(len(sets[a]), len(sets[b])) and jaccard(sets[a], sets[b]) >= 0.8
    ]
    kept = {firsts[texts[c]] for c in set(components(len(texts), links))}
    wrong = 0
    for r in queries.distinct_lines(spark, small).collect():
        split = documents[r.doc_id].split("\n")
        expected = [x for place, x in enumerate(split) if not lines.normalize(x) or (r.doc_id, place) in kept]
        wrong += r.text != "\n".join(expected)
    assert wrong <= 1


def test_mixture_reaches_the_weights(spark):
    rows = [(i, "d", "en" if i % 4 else "fr", f"s{i % 3}", 10) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, tokens long")
    weights = {("d", "en"): 1, ("d", "fr"): 1}
    found = mixing.mix(docs, weights, share=0.4).collect()
    read = Counter()
    for r in found:
        read[r.lang, r.source] += r.tokens * r.epochs
    assert len(read) == 6
    assert all(abs(n - 16000 / 6) <= 10 for n in read.values())
    # French has 10,000 tokens, read twice at most; English makes up for what it lacks.
    full = Counter()
    for r in mixing.mix(docs, {("d", "fr"): 9}, share=1.0).collect():
        full[r.lang] += r.tokens * r.epochs
    assert full["fr"] == 20000
    assert abs(full["en"] - 20000) <= 30


def test_mixture_of_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string, leaf string, budget string"
    docs = spark.createDataFrame([(1, None, None, None, "x", "y"), (2, "a b", None, "s", "x", "y"), (3, "c d", "en", None, "x", "y")], schema)
    assert {r.doc_id: r.epochs for r in mixing.mix(mixing.measure(docs)).collect()} == {1: 1, 2: 1, 3: 2}
    assert mixing.mix(mixing.measure(docs.limit(0))).count() == 0


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    learned = labels.where("doc_id % 2 = 0")
    judged = quality.classify(spark.read.parquet(f"{folder}/documents.parquet"), learned)
    unseen = judged.join(labels.where("doc_id % 2 = 1").withColumnRenamed("quality", "label"), "doc_id").collect()
    assert np.mean([r.accepted == (r.label == 1) for r in unseen]) > 0.93
    assert np.mean([r.accepted for r in unseen if r.label == 1]) > 0.97


def test_quality_without_labels_and_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "x", "en", "s"), (3, "", None, "s")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert sorted(r.doc_id for r in quality.classify(docs, labels).collect()) == [1, 2, 3]
    assert quality.classify(docs.limit(0), labels).count() == 0


def test_sites_move_the_expectation(spark):
    good, bad = "A plain sentence of several words, as people write it.", "!!! ### !!! *** $$$ !!!"
    rows = [(i, bad if (i % 2 and i % 40 != 1) else good, "en", f"s{i % 2}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(rows[i][1] == good)) for i in range(400)], "doc_id long, quality int")
    expected = {r.doc_id: r.expected for r in quality.classify(docs, labels).collect()}
    assert expected[0] > 0.9 > 0.2 > expected[1]


def test_listed_paths_keep_their_case(spark):
    changes = spark.createDataFrame([("WWW.Mixed.example/Forum/", True, "2024-01-01")], "pattern string, listed boolean, changed_at string")
    pages = [(1, "https://mixed.example/Forum/x", "2024-05-01"), (2, "https://mixed.example/forum/x", "2024-05-01")]
    rows = spark.createDataFrame(pages, "page_id long, url string, fetched_at string")
    found = {r.page_id: r.blocked_by for r in urls.filter_captures(rows, changes).collect()}
    assert found == {1: "mixed.example/Forum", 2: None}


def test_block_lists_apply_as_of_the_fetch(spark):
    changes = spark.createDataFrame(
        [("bad.example", True, "2024-01-10"), ("bad.example", False, "2024-02-10"), ("WWW.mixed.example/forum/", True, "2024-01-01"), (None, True, "2024-01-01")],
        "pattern string, listed boolean, changed_at string",
    )
    captures = {
        1: ("https://bad.example/x", "2024-01-09"),
        2: ("https://a.bad.example:80/x", "2024-01-10"),
        3: ("http://bad.example", "2024-02-10"),
        4: ("https://www.mixed.example/forum/x?y=1", "2024-05-01"),
        5: ("https://mixed.example/forums", "2024-05-01"),
        6: ("https://notbad.example/", "2024-01-20"),
        7: (None, "2024-01-20"),
        8: ("https://bad.example/", None),
        9: ("no url", "2024-01-20"),
    }
    rows = spark.createDataFrame([(i, *c, "x") for i, c in captures.items()], "page_id long, url string, fetched_at string, pattern string")
    found = {r.page_id: r.blocked_by for r in urls.filter_captures(rows, changes).collect()}
    assert found == dict.fromkeys(captures) | {2: "bad.example", 4: "mixed.example/forum"}
    assert urls.filter_captures(rows, changes.limit(0)).where("blocked").count() == 0
    assert urls.filter_captures(rows.limit(0), changes).count() == 0
