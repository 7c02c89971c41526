"""Document operators against brute force, the tokenizer libraries, round trips and odd rows."""

import os
import re
import tracemalloc
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidings.llm import language_model, languages, pieces, token_counts, toxicity
from tidings.operators.components import connected
from tidings.llm.decontamination import LEAST, MASKS, decontaminate, find_leaks
from tidings.llm.licenses import KNOWN, find_licenses
from tidings.llm.near_duplicates import deduplicate, near_duplicates
from tidings.llm.shards import shard_by_bytes
from tidings.llm.syncmers import fingerprint_edits
from tidings.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, part string, id long, root long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    """Made-up words, drawn with a fixed seed."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list(letters), draw.integers(2, 7))) for _ in range(words))


LONG = prose(1, 60)
TEXTS = [LONG, LONG, LONG.upper(), LONG + " tail end", None, "", " \n\t ", "one", "two words", prose(2, 5000),
         "x" * 70_000, "tab\tand  double  spaces ", "é ﬁ 日本語 𐍈 \x1c <|endoftext|>", LONG.replace("\n", " "), "12 34"]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, an id that is missing, and columns with common names."""
    rows = [(i, t, "xx" if i % 2 else None, "p", 7, None) for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_token_counts_equal_the_library(spark, odd, empty):
    from tokenizers import Tokenizer
    for name, chunk in (("word_bpe_49k.json", 1000), ("word_bpe_49k.json", 1 << 16), ("byte_bpe_50k.json", 1000)):
        library = Tokenizer.from_file(vocabulary(name))
        rows = token_counts.count_tokens(odd, vocabulary(name), 50, chunk, 16)
        assert rows.count() == len(TEXTS) + 2
        for i, row in by_id(rows.where("doc_id is not null")).items():
            want = len(library.encode(TEXTS[i] or "", add_special_tokens=False))
            assert (row.n_tokens, row.over_limit) == (want, want > 50), (name, i)
    assert token_counts.count_tokens(empty, vocabulary("word_bpe_49k.json"), 50).count() == 0


def test_pieces_equal_the_library_and_round_trip(odd, empty):
    from sentencepiece import SentencePieceProcessor
    path = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for i, row in by_id(pieces.encode_pieces(odd, path).where("doc_id is not null")).items():
        ids = [*library.encode(TEXTS[i] or ""), library.eos_id()]
        assert row.ids == " ".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids) == (TEXTS[i] or "")
    assert pieces.encode_pieces(empty, path).count() == 0


def test_new_words_take_little_memory():
    merger = pieces.Merger(Path(vocabulary("piece_bpe_32k.model")).read_bytes())
    words = {f" {w}{i}" for i, w in enumerate(prose(4, 30_000).split())}
    tracemalloc.start()
    try:
        merger.learn(words)
        kept, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 130 * len(words) and peak < 300 * len(words)


def test_rare_words_are_forgotten_and_common_ones_kept():
    merger = pieces.Merger(Path(vocabulary("piece_bpe_32k.model")).read_bytes())
    texts = [f"the café {' '.join(f'w{part}x{i}' for i in range(200))} \U0001f9ff{part}" for part in range(8)]
    for text in [*texts, *texts]:
        (ids, decoded), = merger.encode([text])
        assert ids == " ".join(map(str, [*merger.library.encode(text), merger.end])) and decoded == text
        assert {" the", " café"} <= merger.known.keys() and len(merger.known) < 3 * 202


def test_fingerprints(odd, empty):
    rows = by_id(fingerprint_edits(odd.where("doc_id is not null")))
    assert rows[0].fingerprint == rows[1].fingerprint == rows[13].fingerprint != rows[2].fingerprint
    assert rows[0].near_next == 1 and rows[2].near_next == 0 and rows[9].near_edited > 0.35
    assert rows[4].n_chars == 0 and rows[4].fingerprint == rows[5].fingerprint
    assert fingerprint_edits(odd).count() == len(TEXTS) + 2 and fingerprint_edits(empty).count() == 0


def test_next_document_crosses_partitions(spark):
    texts = [prose(i, 30) for i in range(90)]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(7)
    import hashlib
    rows = by_id(fingerprint_edits(docs))
    for i, text in enumerate(texts):
        q = len(text) // 4
        edited = text[:len(text) - q] + texts[(i + 1) % len(texts)][:q]
        assert rows[3 * i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_leaks_survive_substitutions(spark, odd, empty):
    item = prose(5, 40)
    words = item.split()
    changed = " ".join("other" if i in (7, 19, 31) else w for i, w in enumerate(words))
    texts = [prose(6, 80) + " " + item, prose(7, 80) + "\n" + changed + " " + prose(8, 9), prose(9, 300), " ".join(words[:9])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, prose(10, 50))], "item_id long, text string")
    found = by_id(find_leaks(docs, bench))
    assert {i: (r.item_id, r.start, r.length, r.equal) for i, r in found.items()} == {0: (1, 80, 40, 40), 1: (1, 80, 40, 37)}
    assert sorted(r.doc_id for r in decontaminate(docs, bench).collect()) == [2, 3]
    assert decontaminate(odd, bench).count() == len(TEXTS) + 2 and decontaminate(odd, bench).columns == odd.columns
    assert find_leaks(empty, bench).count() == find_leaks(docs, bench.limit(0)).count() == 0


def test_every_placement_of_substitutions_is_found(spark):
    for length in range(LEAST, 2 * LEAST):
        changed = np.array([sum(1 << i for i in c) for c in combinations(range(length), length // 5)])
        missed = np.ones(len(changed), bool)
        for mask in MASKS:
            for at in range(length - len(mask) + 1):
                missed &= changed & (int(mask[::-1], 2) << at) != 0
        assert not missed.any(), length
    words = prose(11, 15).split()
    texts = [" ".join("other" if i in c else w for i, w in enumerate(words)) for c in combinations(range(15), 3)]
    docs = spark.createDataFrame([(i, f"before {t} after") for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert find_leaks(docs, bench).count() == len(texts) == 455


def test_licenses_by_canonical_text(spark, odd, empty):
    mit = dict(reversed(KNOWN))["MIT"]
    texts = ["Copyright (c) 2020 A. Person\n\n" + mit.replace(",", " ,").upper(), "some text\nReleased under the MIT Licence!\nmore",
             mit + " and more words", "licensed under the apache license version 2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.line, r.license) for r in find_licenses(docs).collect()) == \
        [(0, 0, "MIT"), (1, 2, "MIT"), (3, 0, "Apache-2.0")]
    assert find_licenses(odd).count() == find_licenses(empty).count() == 0


def test_whole_texts_of_long_licenses(spark):
    whole = {name: text for name, text in KNOWN if len(text) > 1200}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "CC0-1.0"} <= set(whole)
    docs = spark.createDataFrame([(i, text.upper()) for i, text in enumerate(whole.values())], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in find_licenses(docs).where("line = 0").collect()}
    assert {(i, name) for i, name in enumerate(whole)} <= found


def test_components_of_a_chain(spark):
    edges = spark.range(200).where("id % 50 != 49").select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = connected(edges).collect()
    assert len(roots) == 200 and len({(r.id // 50, r.root) for r in roots}) == 4


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    base, rows = prose(20, 80).split(), []
    for i in range(120):  # a group whose members differ from each other more than from the first
        draw = np.random.default_rng(i)
        words = list(base)
        for at in draw.choice(80, draw.integers(0, 4), replace=False):
            words[at] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, t) for i, t in enumerate(TEXTS)]
    sets, root = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    found = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == \
        {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates(odd).count() == len(TEXTS) + 2 and near_duplicates(empty).count() == 0
    assert deduplicate(odd).columns == odd.columns


def test_rows_without_id_and_texts_that_share_one_are_compared(spark):
    other = prose(31, 60)
    rows = [(None, LONG), (None, LONG + " end"), (3, other), (3, prose(32, 60)), (2, prose(32, 60) + " more"), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs).groupBy("component_id").count().collect()
    assert {(r.component_id, r["count"]) for r in found} == {(None, 2), (3, 2), (2, 2)}
    kept = {(r.doc_id, r.text) for r in deduplicate(docs).collect()}
    assert len(kept) == 3 and kept >= {rows[2], rows[4]}


def test_large_group_of_near_copies_equals_brute_force(spark):
    """Copies with few to many changed words, so that later rounds compare outsiders with the group."""
    draw = np.random.default_rng(5)
    base, texts = prose(9, 150).split(), {}
    for i in range(150):
        words = list(base)
        for at in draw.choice(len(words), i // 15, replace=False):
            words[at] = f"changed{draw.integers(3)}" if i % 2 else f"own{i}at{at}"
        texts[i] = words
    sets = {i: {tuple(w[j:j + 5]) for j in range(len(w) - 4)} for i, w in texts.items()}
    links = {a: [b for b in sets if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])] for a in sets}
    least = {i: i for i in sets}
    for _ in sets:
        least = {a: min(least[b] for b in links[a]) for a in sets}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == least
    assert len(set(least.values())) > 10


def test_shards_are_balanced_and_whole(spark, odd, empty):
    docs = spark.createDataFrame([(i, "é" * (i * 37 % 400)) for i in range(3000)], "doc_id long, text string").repartition(9)
    rows = shard_by_bytes(docs, 24).orderBy("doc_id").collect()
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for s in range(24):
        own = [r for r in rows if r.shard == s]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 24) <= 808
    assert all(r.text_crc32 == zlib.crc32(("é" * (r.doc_id * 37 % 400)).encode()) for r in rows)
    assert shard_by_bytes(odd, 3).count() == len(TEXTS) + 2 and shard_by_bytes(empty, 3).count() == 0


def test_network_gradients(spark):
    draw = np.random.default_rng(3)
    x, real = draw.normal(size=(5, 4, toxicity.INPUTS)).astype(np.float32), np.arange(5)[:, None] < [5, 3, 1, 4]
    label, net = np.array([1, 0, 1, 0], np.float32), toxicity.Network()
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}

    def loss():
        logit = net.run(net.project(x.reshape(20, -1)), np.arange(20).reshape(5, 4), real)
        return float(np.mean(np.log1p(np.exp(-logit * (2 * label - 1)))))

    for name, grad in net.gradients(x, real, label).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        old = net.weights[name][at]
        net.weights[name][at] = old + 1e-2
        up = loss()
        net.weights[name][at] = old - 1e-2
        assert (up - loss()) / 2e-2 == pytest.approx(grad[at], rel=0.03, abs=1e-4), name
        net.weights[name][at] = old


def test_toxicity_training_holds_only_inputs_with_evidence(spark, monkeypatch):
    # Made-up texts: long clean ones with a few words that toxic ones share.
    rows = [(i, "awful nasty words", 1) if i % 2 else (i, " ".join(f"calm{i}x{j}" for j in range(3000)), 0) for i in range(40)]
    docs, held = spark.createDataFrame(rows, "doc_id long, text string, toxic int"), []
    monkeypatch.setattr(toxicity.Network, "fit", lambda self, *given: held.extend(given))
    toxicity.train(docs, docs)
    arrays = [a for x in held for a in ([x] if isinstance(x, np.ndarray) else vars(x).values())]
    assert len(held[-1]) == 20 + 20 * 125 and held[-1].sum() == 20
    assert sum(a.nbytes for a in arrays) < 40 * len(held[-1])  # all inputs of a window take 384 bytes


def test_word_features_need_little_memory_at_once():
    text = pa.array([" ".join(f"word{i}" for i in range(100_000))])
    words = split_words(text)
    evidence = toxicity.Evidence(words.key[:1000].copy(), np.full(1000, 9), np.full(1000, 3), 0.1)
    evidence.key.sort()
    tracemalloc.start()
    got = evidence.inputs(words, np.arange(100_000))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6
    assert (got[50_000:50_010] == evidence.inputs(words, np.arange(50_000, 50_010))).all() and (got[:1000, 0] > 0).all()


def test_windows_give_back_their_inputs():
    x = np.zeros((3, toxicity.WINDOW, toxicity.INPUTS), np.float32)
    x[0, 4, 1], x[2, 0], x[2, 31, 2] = 2, (1, 0, 3), 5
    window, cell = np.nonzero(x.reshape(3, -1))
    held = toxicity.Windows(np.array([0, 1, 1, 4]), cell, x.reshape(3, -1)[window, cell], np.array([5, 0, 32]))
    got, real = held.pick(np.array([2, 1, 0, 2]))
    assert (got.transpose(1, 0, 2) == x[[2, 1, 0, 2]]).all() and real.sum(0).tolist() == [32, 0, 5, 32]


def test_models_on_held_out_documents(spark, data_root, odd, empty):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet")).select("doc_id", "toxic")
    fit, held = F.col("doc_id") % 5 != 0, F.col("doc_id") % 5 == 0
    model = toxicity.train(docs.where(fit), labels)
    right = toxicity.score_toxicity(docs.where(held), model).join(labels, "doc_id")
    assert right.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.95
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == len(TEXTS) + 2
    field = languages.train(docs.where(fit))
    found = languages.label_words(docs.where(held), field).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    plain = by_id(languages.label_words(odd.where("doc_id is not null"), field))
    assert {i for i, r in plain.items() if r.lang_pred == "und"} == {4, 5, 6, 14}
    assert languages.label_words(odd, languages.train(empty)).where("lang_pred = 'und'").count() == len(TEXTS) + 2
    assert toxicity.score_toxicity(empty, model).count() == languages.label_words(empty, field).count() == 0


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(4)
    score, transition = draw.normal(size=(3, 1, 2)), draw.normal(size=(2, 2))
    total, want = 0.0, np.zeros((3, 2))
    for path in np.ndindex(2, 2, 2):
        weight = np.exp(sum(score[t, 0, y] for t, y in enumerate(path)) + transition[path[0], path[1]] + transition[path[1], path[2]])
        total += weight
        want[range(3), path] += weight
    chance, _ = languages.marginals(score, transition, np.ones((3, 1), bool))
    assert np.allclose(chance[:, 0], want / total)


def test_language_model_learns_from_every_token(spark):
    rows = [(i, "first second third " * 200 if i else prose(12, 3000)) for i in range(50)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    words = language_model.count_words(texts, 3)
    lexicon = language_model.Lexicon.of(words, len(rows))
    counted = np.concatenate([np.frombuffer(r.counted, np.int64) for r in language_model.count_contexts(texts, lexicon, 3).collect()])
    assert (counted >> language_model.CODE).sum() == lexicon.tokens == 3000 + 49 * 600 + 50
    assert len(np.unique(counted & (1 << language_model.CODE) - 1)) == len(counted)


def test_language_model_sums_to_one_and_learns(spark, data_root, odd, empty):
    model = language_model.LogBilinear(np.arange(language_model.SYMBOLS, dtype=float))
    (near, far), total = model.tables()
    assert np.allclose(np.exp(near[3] + far[5] - total[3, 5]).sum(), 1, atol=1e-4)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = docs.where("doc_id % 5 = 1")
    sums = language_model.score_texts(held, docs.where("doc_id % 5 != 1")).agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.98 * sums[1]
    assert language_model.score_texts(odd, odd).where("n_known = n_tokens").count() == len(TEXTS) + 2
    assert language_model.score_texts(odd, empty).where("n_known = 0 and score <= 0").count() == len(TEXTS) + 2
    assert language_model.score_texts(empty, odd).count() == 0
