"""Operators on texts against plain Python versions, with odd rows."""

from __future__ import annotations

import os
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from cardlake.llm import id_files, language, mixing, ngram_scores, packing, simhash, token_counts
from cardlake.llm.staging import stage
from cardlake.llm.tokens import WordEncoder, tokenizer_path

# Made up for these tests: odd white space, control strings, accents, repeats.
ODD_TEXTS = [None, "", " \n\t ", "word", "two words", "The cat sat on the mat", "The cat sat on the mat",
             "<|endoftext|> <|ENDOFTEXT|> End<|endoftext|>. a\x00b \x00 \x1c x", "É è T̈ H̱ İ ΣΑΣ 12 3,4.5 it's 'll", "…", "12 34 !!",
             "very long " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids are not in order; the columns n, row and block clash with names that operators use."""
    rows = [(100 - i, t, ("en", "fr", None)[i % 3], ("a", "a", "a", None, "b")[i % 5], i, "r", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n int, row string, block int")


@pytest.fixture(scope="module")
def given(spark, root):
    """The small documents table with null fields."""
    return spark.read.parquet(f"{root}/odd/documents.parquet")


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_encoder_gives_the_tokenizers_ids(encoded):
    encoder = WordEncoder(tokenizer_path())
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(ODD_TEXTS)] == [encoded(t) for t in ODD_TEXTS]
    assert encoder.count(ODD_TEXTS).tolist() == [len(encoded(t)) for t in ODD_TEXTS]


def test_special_tokens_can_count_as_text(encoded):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    assert [x.tolist() for x in WordEncoder(tokenizer_path(), special_as_text=True).encode(ODD_TEXTS)] == want
    assert want != [encoded(t) for t in ODD_TEXTS]


@pytest.mark.parametrize("table", ["docs", "given"])
def test_packing_places_every_token_once(table, request, encoded):
    docs = request.getfixturevalue(table)
    capacity = 64 if table == "docs" else 2048
    placed = packing.pack_documents(docs, capacity=capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in placed:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    total = 0
    for row in docs.select("doc_id", "text").collect():
        ids = np.array([*encoded(row.text), 0], "<u4")
        total += len(ids)
        pieces = sorted(by_doc.pop(row.doc_id), key=lambda p: p.piece)
        assert [p.start for p in pieces] == list(range(0, len(ids), capacity))
        assert [p.ids_crc32 for p in pieces] == [zlib.crc32(ids[s:s + capacity].tobytes()) for s in range(0, len(ids), capacity)]
    assert not by_doc
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= capacity
    assert len(by_sequence) <= 1.02 * total / capacity + 1


def test_best_fit_fills_bins_with_the_fullest_that_takes_the_item():
    bins, places = packing.best_fit(np.array([3, 6, 5, 2, 4]), 10)
    assert bins.tolist() == [1, 0, 1, 1, 0] and places.tolist() == [5, 0, 0, 8, 6]


def test_packing_takes_repeated_rows_and_no_rows(docs):
    twice = docs.where("doc_id > 90").unionByName(docs.where("doc_id > 90"))
    counts = Counter(r.doc_id for r in packing.pack_documents(twice).collect())
    assert set(counts.values()) == {2}
    assert packing.pack_documents(docs.where("false")).count() == 0


@pytest.mark.parametrize("table", ["docs", "given"])
def test_token_files_round_trip(table, request, encoded, spark, tmp_path):
    docs = request.getfixturevalue(table)
    id_files.write_token_files(docs, str(tmp_path / "ids"))
    rows = {r.doc_id: r for r in id_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    before = 0
    for row in docs.select("doc_id", "text").orderBy("doc_id").collect():
        ids = [*encoded(row.text), 2]
        got = rows.pop(row.doc_id)
        assert (got.start, got.n_tokens) == (before, len(ids))
        assert np.frombuffer(got.ids, "<u4").tolist() == ids
        before += len(ids)
    assert not rows


def test_token_files_of_no_documents(docs, spark, tmp_path):
    id_files.write_token_files(docs.where("false"), str(tmp_path / "ids"))
    assert id_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_variable_length_coding_keeps_every_size():
    numbers = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for n in range(len(numbers) + 1):
        control, data = id_files.encode_ranks(numbers[:n])
        assert len(control) == -(-n // 4)
        assert id_files.decode_ranks(control, data, n).tolist() == numbers[:n].tolist()


def test_recount_equals_a_full_count(docs, encoded, spark):
    rng = np.random.default_rng(5)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    edits = []
    for doc_id, text in texts.items():
        for edit_id in range(12):
            edits.append((doc_id, edit_id, int(rng.integers(0, len(text) + 3)), int(rng.integers(0, 30)),
                          str(rng.choice(["", " ", "new", " new words ", "a\nb"]))))
    edits += [(-5, 0, 0, 1, "x"), (95, 99, None, 1, "x"), (95, 98, -1, 1, "x")]
    table = spark.createDataFrame(edits, "doc_id bigint, edit_id int, start bigint, length bigint, replacement string")
    trees = token_counts.build_trees(docs, leaf_chars=20)
    rows = token_counts.recount(docs, trees, table).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, last, expected, at = texts[row.doc_id], -1, [], 0
        for _, _, start, length, put in sorted((e for e in edits if e[0] == row.doc_id and e[2] is not None and e[2] >= 0),
                                               key=lambda e: (e[2], e[1])):
            stop = min(len(text), start + length)
            if start > len(text) or start < at and (start != last or stop > start):
                continue
            expected.append(text[at:start] + put)
            last, at = start, max(at, stop)
        assert row.text == "".join(expected) + text[at:]
        assert row.n_tokens_before == len(encoded(text)) and row.n_tokens == len(encoded(row.text)) == row.token_tree[1]
    long = next(r for r in rows if len(r.text) > 20_000)
    assert long.encoded_chars < 2000


def test_trees_serve_one_round_of_edits_after_another(docs, encoded, spark):
    rng = np.random.default_rng(6)
    state = docs.select("doc_id", "text")
    trees = token_counts.build_trees(docs, leaf_chars=20)
    for _ in range(3):
        edits = [(i, e, int(rng.integers(0, 60)), int(rng.integers(0, 40)), str(rng.choice(["", " ", "new", " many new words" * 9])))
                 for i in range(80, 101) for e in range(4)]
        table = spark.createDataFrame(edits, "doc_id bigint, edit_id int, start bigint, length bigint, replacement string")
        rows = token_counts.recount(state, trees, table, leaf_chars=20).collect()
        assert rows
        for row in rows:
            assert row.n_tokens == row.token_tree[1] == len(encoded(row.text))
            assert sum(row.leaf_sizes) == len(row.text) and (len(row.leaf_sizes) == 1 or all(row.leaf_sizes))
            assert max(row.leaf_sizes) < 5100
        state = spark.createDataFrame([(r.doc_id, r.text) for r in rows], "doc_id bigint, text string")
        trees = spark.createDataFrame([(r.doc_id, r.leaf_sizes, r.token_tree) for r in rows],
                                      "doc_id bigint, leaf_sizes array<int>, token_tree array<int>")


def test_repeated_documents_take_no_edits(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "none"), (2, "two")], "doc_id bigint, text string")
    edits = spark.createDataFrame([(1, 0, 0, 1, "x"), (2, 0, 0, 1, "x")], "doc_id bigint, edit_id int, start bigint, length bigint, replacement string")
    rows = token_counts.recount(docs, token_counts.build_trees(docs), edits).collect()
    assert [(r.doc_id, r.text) for r in rows] == [(2, "xwo")]


def test_long_texts_are_fingerprinted_in_slices(monkeypatch):
    text = " ".join(str(i * i % 977) for i in range(5000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "SUMMED_HASHES", 64)
    assert simhash.fingerprint(text) == whole


def test_all_insertions_at_one_place_are_made(spark, encoded):
    docs = spark.createDataFrame([(1, None), (2, "old words"), (3, "same")], "doc_id bigint, text string")
    edits = [(1, 0, 0, 5, ""), (1, 1, 0, 0, "first "), (1, 2, 0, 9, "second"), (1, 2, 0, 9, "second"),
             (2, 0, 0, 0, ""), (2, 1, 0, 0, "two "), (2, 2, 0, 3, "new"), (2, 3, 0, 4, "lost"), (2, 4, 0, 0, "er"), (2, 5, 1, 0, "lost"),
             (3, 0, 0, 0, "")]
    table = spark.createDataFrame(edits, "doc_id bigint, edit_id int, start bigint, length bigint, replacement string")
    rows = {r.doc_id: r for r in token_counts.recount(docs, token_counts.build_trees(docs), table).collect()}
    assert {i: r.text for i, r in rows.items()} == {1: "first second", 2: "two newer words", 3: "same"}
    assert all(r.n_tokens == len(encoded(r.text)) for r in rows.values())


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_simhash_groups_equal_brute_force(given):
    rows = simhash.near_duplicates(given).collect()
    expected = {r.doc_id: _plain_fingerprint(r.text) for r in given.select("doc_id", "text").collect()}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == expected
    ids = sorted(expected)
    linked = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (expected[a] ^ expected[b]).bit_count() <= 2]
    assert linked and {r.doc_id: r.component_id for r in rows} == _smallest_reachable(ids, linked)


@pytest.mark.parametrize("bucket_rows", [4, 2048])
def test_crowded_fingerprints_are_all_linked(spark, bucket_rows):
    """Chains and clusters of close fingerprints, also where buckets must be divided."""
    rng = np.random.default_rng(3)
    prints = {0, (1 << 64) - 1}
    for centre in rng.integers(0, 1 << 63, 6):
        for _ in range(60):
            prints.add(int(centre) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)))
    prints = sorted(prints)
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "fingerprint bigint, node bigint")
    links = [tuple(r) for r in simhash.near_links(table, 2, bucket_rows).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() for a, b in links)
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert _smallest_reachable(range(len(prints)), links) == _smallest_reachable(range(len(prints)), near)


def test_thresholds_follow_the_pigeonhole_principle():
    both = np.diag(np.full(64, 500.0)) + 250 * (1 - np.eye(64))
    parts = simhash.correlated_parts(1000, both, 3)
    assert sorted(b for p in parts for b in p) == list(range(64))
    thresholds = simhash.part_thresholds(1000, both, parts, 2)
    assert sum(t + 1 for t in thresholds) == 3


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 94 in ids and 95 not in ids
    assert simhash.keep_one_of_each(docs.where("false")).count() == 0


def test_languages_of_held_out_texts(given, docs):
    labelled, rest = given.where("doc_id % 4 <> 2"), given.where("doc_id % 4 = 2 AND length(text) > 100 AND lang IS NOT NULL")
    model = language.fit(labelled)
    rows = rest.select("lang", language.language_of(model, rest["text"]).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in rows]) > 0.95 and all(0 <= r.found.score <= 1 for r in rows)
    names, scores = model.predict(ODD_TEXTS)
    unknown = [i for i, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")]
    assert [i for i, n in enumerate(names) if n == "und"] == unknown and not scores[unknown].any()
    assert language.keep_known(docs, model).count() == len(ODD_TEXTS) - len(unknown)
    assert language.fit(docs.where("false")).predict(["text"])[0] == ["und"]


def test_unlabelled_texts_with_letters_stay(docs):
    unlabelled = docs.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang")
    kept = {r.doc_id for r in language.keep_known(unlabelled, language.fit(unlabelled)).collect()}
    assert kept == {100 - i for i, t in enumerate(ODD_TEXTS) if any(c.isalpha() for c in t or "")}


def test_only_letters_beyond_the_basic_plane_are_letters():
    found = language.presence(["\U0001F600", "\U0001F600 \U0001F680!", "\U00010400", "\U00010428", "a\U0001F600b", "a b"])
    assert found.any(axis=1).tolist() == [False, False, True, True, True, True]
    assert (found[2] == found[3]).all() and (found[4] == found[5]).all()


def test_scores_equal_a_plain_automaton(given):
    """Every pair seen in training counts, however rare it or its words are."""
    train = given.where("doc_id % 7 <> 2")
    model, rare, others = ngram_scores.train(train, min_share=2e-4)
    rows = {r.doc_id: r for r in ngram_scores.score_texts(given, model, rare, others).collect()}
    split = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    counts = Counter(w for r in train.collect() for w in split(r.text))
    pairs = Counter(p for r in train.collect() for p in zip([b" ", *split(r.text)], split(r.text)))
    n, distinct = sum(counts.values()), len(counts)
    assert len(model.arcs) + others.count() == len(pairs) and 0 < len(model.arcs) < len(pairs) / 2
    ones, twos = (sum(c == k for c in counts.values()) for k in (1, 2))
    d = ones / (ones + 2 * twos)
    seen = counts | {b" ": train.count()}
    own = lambda w: (counts[w] - d if w in counts else d * distinct) / n
    kept, covered = Counter(), Counter()
    for (a, b), c in pairs.items():
        kept[a] += (c - .5) / seen[a]
        covered[a] += own(b)
    failure = lambda s: (1 - kept[s]) / (1 - covered[s])
    assert (model.tokens, model.distinct) == (n, distinct)
    for row in given.select("doc_id", "text").collect():
        words, got = split(row.text), rows[row.doc_id]
        assert (got.n_tokens, got.n_known) == (len(words), sum(w in counts for w in words))
        assert got.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + distinct + 1)) for w in words))
        assert got.score == pytest.approx(sum(
            np.log10((pairs[s, w] - .5) / seen[s] if (s, w) in pairs else failure(s) * own(w)) for s, w in zip([b" ", *words], words)))
    new = [r for i, r in rows.items() if i % 7 == 2]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_the_automaton_spreads_all_probability(given):
    model, rare, others = ngram_scores.train(given, min_share=2e-4)
    rare_own = {r.key: (r.n - model.discount) / model.tokens for r in rare.collect()}
    assert (10 ** model.own).sum() + 10 ** model.unknown + sum(rare_own.values()) == pytest.approx(1)
    own = lambda w: 10 ** model.own[w] if w >= 0 else rare_own[w]
    for state in (0, 1, 5, len(model.states)):
        out = model.arcs >> 32 == state
        more = [(own(r.word), 10 ** r.more) for r in others.where(f"state = {state}").collect()]
        rest = 1 - (10 ** model.own[model.arcs[out] & 0xFFFFFFFF]).sum() - sum(o for o, _ in more)
        failure = 10 ** model.failure[state]
        assert (10 ** model.arc_scores[out]).sum() + sum(failure * o * m for o, m in more) + failure * rest == pytest.approx(1)


def test_scores_without_training_texts(docs):
    rows = ngram_scores.score_texts(docs, *ngram_scores.train(docs.where("false"))).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.n_known == 0 for r in rows)


def test_scoring_moves_packed_pairs_and_joins_no_rows(docs):
    scored = ngram_scores.score_texts(docs, *ngram_scores.train(docs))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Generate" not in plan
    state, word = np.repeat(np.arange(1000), 100), np.tile(np.arange(100) * 977, 1000)
    packed = list(ngram_scores._dealt(8, state=state, word=word))
    assert len(packed) == 8 and sum(len(data) for _, data in packed) < 5 * len(state)
    pairs = [p for _, data in packed for p in zip(*(c.tolist() for c in ngram_scores._numbers(data)))]
    assert sorted(pairs) == list(zip(state.tolist(), word.tolist()))


def test_pieces_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(ngram_scores, "PIECE_BYTES", 10)
    texts = ["a" * 25, None, "b", "c" * 9, "", "d" * 12, "e"]
    pieces = list(ngram_scores._pieces([pa.record_batch([pa.array(texts)], names=["text"])]))
    assert [t for p in pieces for t in p.column(0).to_pylist()] == texts and len(pieces) > 2


def test_staging_can_free_its_shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        found = files.getAllFiles()
        return {n for i in range(found.size()) if (n := found.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    kept = stage(spark.range(1000).groupBy("id").count(), free_shuffles=True)
    for _ in range(100):
        if not (left := shuffled() - before):
            break
        time.sleep(0.1)
    assert not left and kept.count() == 1000


def test_mixture_loses_nothing_and_keeps_to_the_limit(spark):
    rows = [(i, "w " * 10, "large" if i < 6000 else "small" if i < 6600 else None) for i in range(7000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(docs, max_repeats=3.0)
    counts = {r.source: (r.n, r.ids) for r in mixed.groupBy("row.source").agg(
        {"*": "count", "row.doc_id": "count"}).toDF("source", "n", "ids").collect()}
    assert mixed.select("row.doc_id").distinct().count() == 7000
    assert counts["large"][0] == 6000 and counts[None][0] == pytest.approx(1200, rel=0.02)
    share = 400 / 7000
    exponent = 1 - np.log(3) / np.log(6000 / 400)
    assert counts["small"][0] == pytest.approx(600 * (600 / 6000) ** (exponent - 1), rel=0.02) and share < 1


def test_mixture_meets_an_entropy_and_a_budget(spark):
    docs = spark.createDataFrame([(i, "w", "a" if i % 10 else "b") for i in range(20000)], "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(docs, entropy=0.9, budget=10000.0)
    n = {r[0]: r[1] for r in mixed.groupBy("row.source").count().collect()}
    p = n["a"] / sum(n.values())
    assert sum(n.values()) == pytest.approx(10000, rel=0.01)
    assert -p * np.log2(p) - (1 - p) * np.log2(1 - p) == pytest.approx(0.9, abs=0.01)


def test_mixture_of_odd_rows(docs):
    mixed = mixing.mix_sources(docs)
    assert mixed.select("row.*").columns == docs.columns
    assert mixed.select("row.doc_id").distinct().count() == len(ODD_TEXTS)
    assert mixing.mix_sources(docs.where("false")).count() == 0
