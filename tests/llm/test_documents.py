"""Operators on documents, against plain Python over small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwright.llm import (fingerprints, mixing, near_duplicates, packing, quality_classifier, quality_rules, sharding,
                            text_statistics, token_files)
from tickwright.llm.running_totals import uniform
from tickwright.llm.storage import stored

SCHEMA = "doc_id bigint, text string, source string, counts string, row int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows(n=120, seed=4):
    """Invented documents with copies, near copies and odd cases; the last two
    columns clash with names that operators use inside."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(400)]
    texts = []
    for i in range(n):
        if i % 4 == 3:
            words = texts[rng.randrange(len(texts))].split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(rng.choice(vocabulary) + rng.choice(["", "", ".\n"]) for _ in range(rng.randint(1, 150))))
    texts += ["", None, "  \t ", "one", "A b", "a B", "long " * 9000]
    rows = [(i * 3 - 50, t, rng.choice(["s", "t", "ü", None]), "x", 1) for i, t in enumerate(texts)]
    return rows + [(None, "no id here", "s", None, None), rows[0], rows[5], (rows[7][0], "same id, other text", "t", None, None)]


ROWS = _rows()


@pytest.fixture(params=[True, False], ids=["rows", "empty"])
def docs(spark, request):
    return stored(spark.createDataFrame(ROWS if request.param else [], SCHEMA), "test-documents")


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def _shingles(text):
    words = [w.encode().lower() for w in WORD.findall(text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_link_as_brute_force(docs):
    rows = docs.collect()
    sets = [_shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            same = rows[i].doc_id is not None and rows[i].doc_id == rows[j].doc_id
            alike = a and b and rows[i].doc_id is not None is not rows[j].doc_id and 100 * len(a & b) >= 85 * len(a | b)
            if same or alike:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = sorted(((r.doc_id, len(s), smallest[g], r.doc_id is None or r.doc_id == smallest[g])
                   for r, s, g in zip(rows, sets, group)), key=str)
    assert _sorted(near_duplicates.near_duplicates(docs)) == want


def test_large_family_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 7)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(40)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_among_texts_of_shared_passages(spark, percent):
    """Every text is loosely like thousands of others; only a few are near copies."""
    rng = random.Random(8)
    passages = [[f"p{i}w{k}" for k in range(30)] for i in range(26)]
    texts = [sum((passages[i] for i in sorted(rng.sample(range(26), 10))), []) for _ in range(3000)]
    for i in range(2700, 3000):
        texts[i] = list(texts[rng.randrange(2000, 2700)])
        for _ in range(rng.randint(1, 6)):
            texts[i][rng.randrange(300)] = f"new{rng.random()}"
    columns = {}
    sets = [[columns.setdefault(s, len(columns)) for s in _shingles(" ".join(t))] for t in texts]
    held = np.zeros((len(sets), len(columns)), np.float32)
    for row, found in zip(held, sets):
        row[found] = 1
    common, sizes = held @ held.T, held.sum(axis=1)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    want = np.arange(len(sets))
    while True:
        lower = np.where(linked, want, len(sets)).min(axis=1)
        if (lower == want).all():
            break
        want = lower
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, percent).collect()}
    assert [got[i] for i in range(len(sets))] == want.tolist()


def test_similarity_estimate():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2 ** 63, 3000, dtype=np.uint64)
    one, two = pool[:2000], pool[500:2500]
    found = near_duplicates.estimate_similarity(near_duplicates.set_sketch(one)[None], near_duplicates.set_sketch(two)[None],
                                                np.array([2000.0]), np.array([2000.0]))[0]
    assert abs(found - 0.6) < 0.12
    merged = np.maximum(near_duplicates.set_sketch(one), near_duplicates.set_sketch(two))
    assert (merged == near_duplicates.set_sketch(pool[:2500])).all()


def test_text_counts_match_definitions():
    for text in [r[1] for r in ROWS] + ["a b c a b c", "x x x x", "q\nq\n\nq r\n q", "#*|<>& $%"]:
        words, lines = WORD.findall(text or ""), (text or "").split("\n")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        with_word = [x for x in lines if WORD.search(x)]
        got = dict(zip(text_statistics.COUNTS, text_statistics.text_counts(text)))
        assert [got[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words")] == [
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(with_word) - len(set(with_word)),
            len(repeated), len(set(words))]


def _labelled(spark, n=600):
    """Invented prose, good, and symbol noise, bad; labels for two thirds."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]
    rows = [(i, " ".join(rng.choice(words) + ("" if i % 5 else "%%%") for _ in range(rng.randint(60, 200)))) for i in range(n)]
    docs = stored(spark.createDataFrame(rows, "doc_id bigint, text string").select(
        "doc_id", text_statistics.counts_of("text").alias("counts")), "test-counted")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(n)] + [(0, None), (None, 1)], "doc_id bigint, quality int")
    return docs, labels


def test_quality_rules_reject_noise_and_keep_prose(spark):
    docs, labels = _labelled(spark)
    rules = quality_rules.fit_quality_rules(docs, labels.where("doc_id < 400 or doc_id is null"))
    kept = {r.doc_id: r.v.kept for r in docs.select("doc_id", quality_rules.verdict(rules, F.col("counts")).alias("v")).collect()}
    assert not any(kept[i] for i in range(0, 600, 5))
    assert sum(kept[i] for i in range(600) if i % 5) > 0.97 * 480


def test_quality_rules_without_labels_are_the_base_rules(docs, spark):
    counted = docs.select("doc_id", text_statistics.counts_of("text").alias("counts"))
    rules = quality_rules.fit_quality_rules(counted, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert all(r.v.kept != r.v.base_failed for r in counted.select(quality_rules.verdict(rules, F.col("counts")).alias("v")).collect())


def test_classifier_on_held_out_documents(spark):
    docs, labels = _labelled(spark)
    model = quality_classifier.fit_quality_model(quality_classifier.labelled_counts(docs, labels))
    held = docs.where(quality_classifier.is_held_out(F.col("doc_id"))).select(
        "doc_id", quality_classifier.quality_score(model, F.col("counts")).alias("score")).collect()
    assert len(held) > 100 and all((r.score >= 0.5) == (r.doc_id % 5 > 0) for r in held)
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in held)


def test_classifier_without_labels_is_undecided(docs, spark):
    counted = docs.select("doc_id", text_statistics.counts_of("text").alias("counts"))
    model = quality_classifier.fit_quality_model(quality_classifier.labelled_counts(
        counted, spark.createDataFrame([], "doc_id bigint, quality int")))
    assert {r[0] for r in counted.select(quality_classifier.quality_score(model, F.col("counts"))).collect()} <= {0.5}


def test_isotonic_is_the_closest_rising_sequence():
    assert quality_classifier.isotonic(np.array([0, 1, 0, 1.0]), np.ones(4)).tolist() == [0, 0.5, 0.5, 1]


def test_mix_meets_targets(docs):
    plan = mixing.mix_plan(docs, mixing.word_count(F.col("text"))).collect()
    assert sorted((str(r.row.asDict()) for r in plan)) == sorted(str(r.asDict()) for r in docs.collect())
    sizes, weights = Counter(), {}
    for r in plan:
        assert r.size == len(WORD.findall(r.row.text or "")) and len(r.shards) <= 2
        sizes[r.row.source] += r.size
    for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        weights[source] = (3, 1, 2)[i % 3]
    target, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] >= 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if s in full else level * weights[s] for s in full or free}
        left -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    for source, size in sizes.items():
        own = [r for r in plan if r.row.source == source]
        assert own[0].target == pytest.approx(target[source]) and own[0].source_size == size
        assert abs(sum(r.size * len(r.shards) for r in own) - target[source]) <= max(r.size for r in own) / 2
    again = mixing.mix_plan(docs, mixing.word_count(F.col("text"))).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))


def test_mixed_rows_have_the_documents_columns(docs):
    plan = mixing.mix_plan(docs, mixing.word_count(F.col("text")))
    out = mixing.mixed(plan)
    assert out.schema.names == docs.schema.names
    assert out.count() == (plan.agg(F.sum(F.size("shards"))).first()[0] or 0)


def _first_fit(lengths, room):
    """Sequences that plain first-fit needs for lengths in the given order."""
    left = []
    for length in lengths:
        for k, space in enumerate(left):
            if space >= length:
                left[k] -= length
                break
        else:
            left.append(room - length)
    return len(left)


def test_packing_places_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = ids[at:at + 256]
            want[r.doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    rows = packing.pack_documents(docs, path, length=256).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 256
    assert len(places) <= _first_fit(sorted((r.length for r in rows), reverse=True), 256)


def test_packing_is_close_to_the_bound():
    lengths = np.random.default_rng(3).integers(1, 2049, 6000)
    sequence, _ = packing.pack(lengths, 2048)
    assert len(set(sequence.tolist())) <= 1.01 * lengths.sum() / 2048


def test_shards_move_rows_only_into_a_new_one(docs):
    rows = sharding.assign_shards(docs, [1, 1, 2]).select(
        "shard", "slot", sharding.rendezvous_shard(F.col("row.doc_id"), [1, 1, 2, 1]).alias("grown")).collect()
    assert len(rows) == docs.count() and all(r.grown in (r.shard, 3) for r in rows)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_shards_follow_weights(spark):
    shares = Counter(r[0] for r in spark.range(20000).select(sharding.rendezvous_shard(F.col("id"), [1, 3])).collect())
    assert abs(shares[1] / 20000 - 0.75) < 0.02


def test_token_files_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = token_files.read_token_files(*token_files.write_token_files(docs, path, file_tokens=3000)).orderBy("start").collect()
    ids = [np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4") for r in docs.collect()]
    assert Counter((r.n_tokens, r.ids_crc32) for r in rows) == Counter((len(x), zlib.crc32(x.tobytes())) for x in ids)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    order = [(r.doc_id is not None, r.doc_id or 0) for r in rows]
    assert order == sorted(order)


def test_any_token_is_read_on_its_own(tmp_path):
    import pyarrow as pa
    ids = np.random.default_rng(5).choice([3, 255, 256, 65535, 65536, 2 ** 31], 5000).astype("<u4")
    file = token_files.TokenFile(pa.BufferReader(token_files.encode_file([1], [5000], ids)))
    for start, stop in [(0, 5000), (0, 1), (511, 513), (1024, 1025), (4999, 5000), (7, 7)]:
        assert file.read(start, stop).tolist() == ids[start:stop].tolist()


def test_fingerprints_of_documents_and_edits(docs):
    rows = docs.collect()
    rows.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    texts = [r.text or "" for r in rows]
    want = Counter()
    for row, text, following in zip(rows, texts, texts[1:] + texts[:1]):
        edited = fingerprints.edited_text(text, following)
        want[row.doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), str(fingerprints.Fingerprint.of(text)),
             str(fingerprints.Fingerprint.of(edited))] += 1
    got = fingerprints.fingerprint_documents(docs).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


@pytest.mark.parametrize("most", [1, 7])
def test_fingerprints_over_few_ranges(docs, monkeypatch, most):
    want = Counter(map(tuple, fingerprints.fingerprint_documents(docs).collect()))
    monkeypatch.setattr(fingerprints, "PART_ROWS", 3)
    monkeypatch.setattr(fingerprints, "MAX_PARTS", most)
    assert Counter(map(tuple, fingerprints.fingerprint_documents(docs).collect())) == want


def test_likeness_follows_the_share_of_common_runs():
    """Against the cosine of the exact counts of three-word runs."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    one = [rng.choice(words) for _ in range(2000)]
    for cut in (0, 200, 500, 1000, 2000):
        two = one[:2000 - cut] + [rng.choice(words) for _ in range(cut)]
        a, b = (Counter(zip(t, t[1:], t[2:])) for t in (one, two))
        exact = sum(a[k] * b[k] for k in a) / (sum(v * v for v in a.values()) * sum(v * v for v in b.values())) ** 0.5
        found = fingerprints.Fingerprint.of(" ".join(one)).likeness(fingerprints.Fingerprint.of(" ".join(two)))
        assert abs(found - exact) < 0.25
    # One run repeated far more often than a lane of 16 bits could count.
    long = fingerprints.Fingerprint.of("long " * 40_000)
    assert long.likeness(fingerprints.Fingerprint.of("long " * 30_000 + "other " * 10_000)) > 0.85


def test_fingerprint_is_a_multiset_of_paragraphs():
    of = fingerprints.Fingerprint.of
    assert str(of("a b c d\ne\nf")) == str(of("f\na b c d\ne")) != str(of("a b c d\ne\nf\nf"))
    assert str(of("x\ny") + of("z")) == str(of("z\nx\ny")) and str(of("x\ny\nz") - of("y")) == str(of("x\nz"))


def test_quality_rules_learn_from_every_labelled_text(spark):
    """Only texts that a hash places last are bad (all made up for the test)."""
    rng = random.Random(4)
    prose = " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(90))
    good, bad = (text_statistics.text_counts(t) for t in (prose, prose.replace(" ", "%%% ")))
    ids = spark.range(25_000).withColumn("place", uniform(F.col("id"))).orderBy("place").select("id").toPandas()["id"].tolist()
    noisy = set(ids[-300:])
    columns = lambda counts: F.array(*(F.lit(int(c)).cast("bigint") for c in counts))
    marked = spark.createDataFrame([(i, int(i not in noisy)) for i in ids], "doc_id bigint, quality int")
    docs = marked.select("doc_id", F.when(F.col("quality") == 1, columns(good)).otherwise(columns(bad)).alias("counts"))
    rules = quality_rules.fit_quality_rules(docs, marked)
    assert rules.kept(np.array([good, bad], np.int64)).tolist() == [True, False]


@pytest.mark.parametrize("block", [8192, 15])
def test_buckets_tie_all_members_of_different_families(spark, monkeypatch, block):
    """However many rows of a bucket lie between two of them, and in whichever
    parts of it: each bucket holds another pair of alike rows."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SKETCHES", block)
    rng = np.random.default_rng(3)
    pairs = [(i, j) for i in range(40) for j in range(i + 1, 40) if i == 0 or j == 39]
    rows, sketches = [(-1, -i, 7) for i in range(1, 6)], [(-i, 500, b"\0" * 512) for i in range(1, 6)]
    for key, (a, b) in enumerate(pairs):
        registers = rng.integers(0, 2 ** 16, (40, near_duplicates.REGISTERS), dtype=np.uint16)
        registers[b] = registers[a]
        rows += [(key, 40 * key + i, -8 if 0 < i < 39 else 40 * key + i) for i in range(40)]
        sketches += [(40 * key + i, 500, registers[i].tobytes()) for i in range(40)]
    found = near_duplicates._ties_across_families(
        spark.createDataFrame(rows, "key bigint, doc_id bigint, family bigint"),
        spark.createDataFrame(sketches, "doc_id bigint, n_shingles bigint, sketch binary"), 0.73)
    assert {tuple(sorted(r)) for r in found.collect()} == {(40 * key + i, 40 * key + j) for key, (i, j) in enumerate(pairs)}


def test_ties_of_a_large_group_grow_with_its_members(spark):
    """However many pairs of its rows are alike, one tie joins each family."""
    sketch = lambda x: np.full(near_duplicates.REGISTERS, x, np.uint16).tobytes()
    rows = [(1, i, 0 if i < 300 else i) for i in range(600)]
    found = near_duplicates._ties_across_families(
        spark.createDataFrame(rows, "key bigint, doc_id bigint, family bigint"),
        spark.createDataFrame([(i, 500, sketch(5)) for i in range(600)], "doc_id bigint, n_shingles bigint, sketch binary"), 0.73)
    assert found.count() == 300
