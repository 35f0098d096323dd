"""Operators on texts against plain versions, on small rows made up here."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm import duplicates, grammar, mixing, packing, personal, quality, sketches, toxicity
from stockyard.llm.storage import work_folder
from stockyard.llm.tokens import WordEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"


def _sentence(seed, words=40):
    letters = np.random.default_rng(seed)
    return " ".join("".join(letters.choice(list("abcdefgh"), 7)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = _sentence(1)
    return {
        1: base,
        2: base,
        3: base + " one more",
        4: "",
        5: None,
        6: "Short one, Éé don't!",
        7: "  \t\n ",
        8: _sentence(2, 9000),  # longer than one packed sequence
        9: base.upper(),
        # Invented personal data.
        10: "write to a.b@mail.example.com, +1 (555) 010-9999 or 10.0.0.1; 999.1.1.1 is none",
        11: "token = \"0a1b2c3d4e5f60718293a4b5c6d7e8f901234567\" and 4539578763621486",
        12: _sentence(3),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column named like one of the operators' own must not disturb them.
    return spark.createDataFrame([(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "x") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _ids(texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for i, t in texts.items()}


def test_packing_matches_whole_text_encoding(docs, texts, no_docs):
    rows = packing.pack_documents(docs).collect()
    expected = _ids(texts, packing.END_ID)
    parts = {(i, p): ids[p * 4096 : (p + 1) * 4096] for i, ids in expected.items() for p in range(-(-len(ids) // 4096))}
    got = {(r.doc_id, r.piece): (r.start, r.length, r.ids) for r in rows}
    assert got == {(i, p): (p * 4096, len(part), part.tolist()) for (i, p), part in parts.items()}
    checked = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.with_checksums(packing.pack_documents(docs)).collect()}
    assert checked == {at: zlib.crc32(part) for at, part in parts.items()}
    places = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 4096
    assert packing.pack_documents(no_docs).count() == 0


def test_signs_after_letters_that_normalize_to_a_mark():
    # Two Bengali and Hindi letters and a Turkish one become a letter and a mark, which forms one piece with the sign.
    words = ["\u09b9\u09df,", "\u0924\u0930\u095e,", "TAR\u0130H\u0130,", "\u09b9\u09df.", "\u09b9\u09df", "\u00dcber,", "plain."]
    ids, offsets = WordEncoder(tokenizer_path()).encode(packing.pa.array(words), packing.END_ID)
    got = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert got == [found.tolist() for found in _ids(dict(enumerate(words)), packing.END_ID).values()]


def test_packing_levels_keep_every_item(spark):
    items = spark.range(3000).select(F.col("id").alias("piece_id"), (F.col("id") * 37 % 1000 + 1).alias("length"))
    placed = packing.pack_items(items, 1000, group_items=300, fan_in=3).join(items, "piece_id").collect()
    assert len(placed) == 3000
    filled = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1000
    # Groups as small as these cost a few sequences; bins that went up a level move as a whole.
    assert len(filled) <= 1.04 * sum(r.length for r in placed) / 1000 + 1


def test_token_files_round_trip(spark, docs, texts):
    folder = work_folder(spark, "test-ids")
    grammar.write_ids(docs, folder)
    expected, start = [], 0
    for i, ids in sorted(_ids(texts, grammar.END_ID).items()):
        expected.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, grammar.read_ids(spark, folder).collect())) == expected
    block = spark.read.parquet(folder).where(F.array_contains("doc_ids", 3)).first()
    assert grammar.read_document(block, block.doc_ids.index(3)).tolist() == _ids(texts, grammar.END_ID)[3].tolist()


def test_grammar_handles_runs_of_one_id():
    ids = np.array([7] * 999 + [2] + [7, 8] * 300 + [2], np.uint32)
    symbols, doc_symbols, rules = grammar.compress(ids, np.array([1000, 601]))
    assert len(symbols) < 400 and doc_symbols.sum() == len(symbols)
    assert (grammar.expand(symbols, rules) == ids).all()


def test_near_duplicates_match_brute_force(docs, texts, no_docs):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[a : a + 4]) for a in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in duplicates.near_duplicates(docs, size=4).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert duplicates.near_duplicates(no_docs).count() == 0


def test_near_duplicates_of_a_large_group_match_brute_force(spark, monkeypatch):
    """Copies edited more and more: many pairs lie just below the threshold, and buckets are cut into small blocks."""
    monkeypatch.setattr(duplicates, "BLOCK", 7)
    monkeypatch.setattr(duplicates, "LEADERS", 1)
    random = np.random.default_rng(8)
    base = _sentence(9, 160).split()
    edited = []
    for i in range(150):
        words = list(edited[random.integers(len(edited))] if i % 3 else base)
        for at in random.choice(len(words), random.integers(1, 9), replace=False):
            words[at] = f"w{i}x{at}"
        edited.append(words)
    sets = [{tuple(w[a : a + 4]) for a in range(len(w) - 3)} for w in edited]
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if group[a] != group[b] and 100 * len(one & other) >= 80 * len(one | other):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 3 < len(set(group)) < 140
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(edited)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in duplicates.near_duplicates(table, size=4).collect()}
    assert got == dict(enumerate(group))


def test_different_texts_with_one_id_both_stay(spark):
    first, second = _sentence(20), _sentence(21)
    rows = [(1, first, "a"), (1, second, "b"), (1, second, "b"), (2, second + " more", "c"), (3, None, "d"), (3, None, "d"), (None, first, "e")]
    table = spark.createDataFrame(rows, "doc_id long, text string, node string")
    left = sorted((r.node for r in duplicates.without_duplicates(table).collect()))
    assert left == ["a", "b", "d", "e"]


def test_one_of_repeated_rows_stays(docs):
    left = duplicates.without_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 5, 6, 7, 8, 10, 11, 12]


def test_fingerprints(docs, texts, no_docs):
    rows = {r.doc_id: r for r in sketches.compare_with_next(docs).collect()}
    order = sorted(texts)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, other = texts[i] or "", texts[following] or ""
        edited = text[: len(text) - len(text) // 4] + other[: len(text) // 4]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[1].fingerprint == rows[2].fingerprint and rows[1].near_next == 1.0
    assert sketches.compare_with_next(no_docs).count() == 0


def test_sketches_merge_and_estimate():
    random = np.random.default_rng(3)
    a, b = random.integers(0, 1 << 63, 4000).astype(np.uint64) * np.uint64(2), random.integers(0, 1 << 63, 2000).astype(np.uint64) * np.uint64(2)
    one, two, both = sketches.sketch(a), sketches.sketch(b), sketches.sketch(np.concatenate([a, b]))
    assert (sketches.merged(one, two) == both).all()
    assert abs(sketches.distinct_shingles(both) / 6000 - 1) < 0.4
    assert abs(sketches.resemblance(one, both) - 2 / 3) < 0.2
    assert sketches.containment(one, both) > 0.7
    assert (sketches.from_text(sketches.as_text(one)) == one).all()


def test_mix_meets_its_targets(spark, no_docs):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), ("a", "b", None)[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs, block_words=50, shard_words=1000).collect()
    sizes, taken, targets = {}, {}, {}
    for r in plan:
        assert len(r.shards) <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * len(r.shards)
        targets[r.source] = r.target
    assert len(plan) == 900 and abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1
    assert all(abs(taken[s] - targets[s]) <= 7 and targets[s] <= 2 * sizes[s] for s in sizes)
    assert len({s for r in plan for s in r.shards}) == 8
    assert mixing.mix_documents(docs).count() == sum(len(r.shards) for r in plan)
    assert mixing.mix_documents(no_docs).count() == 0
    clashing = docs.withColumns({c: F.lit(c) for c in ("size", "target", "shards", "source_size")})
    assert {r["target"] for r in mixing.mix_documents(clashing).collect()} == {"target"}
    again = mixing.plan_mix(clashing, block_words=50, shard_words=1000)
    assert sorted(r.size * len(r.shards) for r in again.collect()) == sorted(r.size * len(r.shards) for r in plan)


def test_split_quotas_share_everything_evenly(spark):
    quotas = spark.createDataFrame([(1, 500), (2, 300), (3, 1)], "source_id long, quota long")
    leaves = mixing.split_quotas(quotas, 2).collect()
    for source, quota in ((1, 500), (2, 300), (3, 1)):
        assert sum(r.quota for r in leaves if r.source_id == source) == quota
    assert {sum(r.quota for r in leaves if r.shard == s) for s in range(4)} <= {200, 201}


def test_personal_data_patterns_and_credentials(docs, texts):
    weights = personal.fit([t for t in texts.values() if t] * 20)
    rows = {r.doc_id: r for r in personal.find_personal_data(docs, weights).collect()}
    assert (rows[10].n_email, rows[10].n_ip, rows[10].n_card, rows[10].n_phone) == (1, 1, 0, 1)
    assert rows[10].spans.startswith("email:9:29,ip:")
    assert rows[11].n_card == 1 and "secret:9:49" in rows[11].spans
    assert rows[5].spans == "" and rows[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r.text for r in personal.redact_documents(docs, weights).collect()}
    assert clean[10].startswith("write to [EMAIL], [PHONE] or [IP]; 999") and clean[5] is None and clean[1] == texts[1]


def test_quality_model_separates_made_up_texts(docs, no_docs):
    good, bad = [_sentence(i) for i in range(60)], [_sentence(i).upper() + " !! !!" for i in range(60)]
    model = quality.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    score = lambda texts: model.score(quality.features(quality.pa.array(texts, quality.pa.large_string())))
    assert score(good[40:]).min() > score(bad[40:]).max()
    scored = quality.score_quality(docs, model).collect()
    assert len(scored) == 12 and all(0 <= r.score <= 1 for r in scored)
    assert quality.passing_documents(docs, model).columns == docs.columns
    assert quality.score_quality(no_docs, quality.fit([], [])).count() == 0


def test_toxicity_model_sees_inserted_characters(docs):
    # "zilkrump" is a made-up insult.
    clean = [_sentence(i) for i in range(60)]
    toxic = [f"{_sentence(i + 100)} zilkrump {_sentence(i + 200, 5)}" for i in range(60)]
    model = toxicity.fit(clean + toxic, [0] * 60 + [1] * 60)
    score = lambda text: float(model.score(toxicity.pa.array([text], toxicity.pa.large_string()))[0])
    for insult in ("zilkrump", "zil.krump", "zilkkrump", "z i l k r u m p", "ZILKRUMP!"):
        assert score(f"{_sentence(900)} {insult} {_sentence(901, 4)}") > 0.5 > score(_sentence(900))
    assert all(r.predicted == 0 for r in toxicity.score_toxicity(docs, model).collect())


def test_toxicity_model_learns_short_and_rare_insults():
    # "zuk" and "grobzwick" are made-up insults; the second is in 4 of 500 toxic texts.
    clean = [_sentence(i) for i in range(500)]
    toxic = [f"{_sentence(i + 1000)} {'grobzwick' if i < 4 else 'zuk'} {_sentence(i + 2000, 5)}" for i in range(500)]
    model = toxicity.fit(clean + toxic, [0] * 500 + [1] * 500)
    score = lambda text: float(model.score(toxicity.pa.array([text], toxicity.pa.large_string()))[0])
    for insult in ("zuk", "Zuk!", "z u k", "grobzwick"):
        assert score(f"{_sentence(9000)} {insult} {_sentence(9001, 4)}") > 0.5 > score(_sentence(9000))


def test_queries_run_on_the_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    count = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query in (quality.document_quality, toxicity.document_toxicity, personal.document_personal_data, mixing.mixed_sizes):
        assert query(spark, folder).count() == count
