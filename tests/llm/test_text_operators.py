"""Text preparation operators against plain Python on small rows made up here."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from folio.llm import boosting, fingerprints, jobs, line_dedup, mixing, packing, passages, quality, set_join, sharding, token_trees, vector_dedup
from folio.llm.components import components
from folio.llm.text import byte_count, word_count

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id long, text string, source string, window int"


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Random words with copies, edited copies, shared passages and odd texts."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        return "".join(w + ("\n" if draw.random() < 0.15 else " ") for w in draw.choices(vocabulary, k=n))

    texts: list[str | None] = [prose(draw.choice([1, 3, 5, 8, 30, 80, 300])) for _ in range(60)]
    shared = prose(45)
    texts += [prose(20) + shared + prose(15) for _ in range(8)] + [shared] * 3
    for text in texts[5:40]:
        words = text.split(" ")
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "x", "same " * 60, "same " * 60, "\n\n\n\n", "Word word WORD word word", "word " * 5, prose(9000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b"][i % 3], i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_its_targets(docs, empty):
    for table in (docs, empty):
        sized = table.select("doc_id", "source", word_count("text").alias("size"), mixing.draw("doc_id").alias("draw"))
        plan = mixing.plan_mix(sized, mixing.cycled_weights(sized, (5, 2, 1)))
        rows = mixing.with_copies(sized, plan, F.col("draw")).collect()
        assert len(rows) == table.count()
        largest = max((r["size"] for r in rows), default=0)
        for source in {r.source for r in rows}:
            own = [r for r in rows if r.source == source]
            assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= largest
            assert max(r.copies for r in own) <= 3


def test_shards_have_equal_bytes_and_gapless_slots(docs, empty):
    for table in (docs.where("doc_id < 100"), empty):
        sized = table.select("doc_id", (byte_count("text") + 1).alias("size"))
        placed = sharding.shard(sized, {"id": F.col("doc_id"), "none": F.lit(None)}, F.lit(0).cast("long"), 3)
        rows = sharding.with_slots(placed, "doc_id", 4).collect()
        assert len(rows) == table.count()
        total, largest = sum(r["size"] for r in rows), max((r["size"] for r in rows), default=0)
        for shard in {r.shard for r in rows}:
            own = [r for r in rows if r.shard == shard]
            assert abs(sum(r["size"] for r in own) - total / 3) <= 2 * largest
            assert sorted(r.slot for r in own) == list(range(len(own)))


def test_shards_take_null_and_empty_texts(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert docs.where("text is null").count() and docs.where("text = ''").count()
    rows = jobs.balanced_shards(spark, scratch).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    assert {r["size"] for r in rows if r.text_crc32 == 0} == {1}


def test_packed_pieces_are_the_texts_again(docs, empty):
    rows = packing.pack_documents(docs, lengths=(64, 128, 512)).collect()
    pieces = [p for r in rows for p in r.pieces]
    for r in rows:
        assert r.n_words == sum(p.n_words for p in r.pieces) <= r.length in (64, 128, 512)
    again = {}
    for p in sorted(pieces, key=lambda p: p.piece):
        again[p.doc_id] = again.get(p.doc_id, "") + p.text
        assert p.n_words == len(WORD.findall(p.text))
    assert again == {r.doc_id: r.text or "" for r in docs.collect()}
    assert packing.pack_documents(empty).count() == 0


def test_token_counts_follow_edits(docs, empty):
    edits = "array(named_struct('start', 3, 'end', 9, 'text', ' new  text '), named_struct('start', 100000, 'end', 5, 'text', ' end'))"
    counted = token_trees.count_tokens(docs.withColumn("before", F.col("text"))).withColumnRenamed("n_tokens", "first")
    edited = token_trees.apply_edits(counted.withColumn("n_tokens", F.col("first")).withColumn("edits", F.expr(edits)))
    table = {base64.b64decode(t): int(n) for t, n in map(bytes.split, token_trees.rank_file(None).splitlines())}
    encoding = tiktoken.Encoding("test", pat_str=token_trees.SPLIT, mergeable_ranks=table, special_tokens={})
    for r in edited.collect():
        before = r.before or ""
        assert r.text == before[:3] + " new  text " + before[9:] + " end"
        assert (r.first, r.n_tokens) == (len(encoding.encode_ordinary(before)), len(encoding.encode_ordinary(r.text)))
    assert token_trees.count_tokens(empty).count() == 0


def test_line_windows_that_start_earlier_go(docs, empty):
    seen, expected = set(), {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        lines = None if r.text is None else r.text.split("\n")
        gone = set()
        for i in range(len(lines or []) - 2):
            window = tuple(lines[i : i + 3])
            gone |= {i, i + 1, i + 2} if window in seen else set()
            seen.add(window)
        expected[r.doc_id] = (None if lines is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    assert {r.doc_id: (r.text, r.n_removed) for r in line_dedup.dedup_lines(docs).collect()} == expected
    assert line_dedup.dedup_lines(empty).count() == 0


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 16))
    x = np.concatenate([centres, centres[:20] + draw.normal(size=(20, 16)) * 0.03, centres[:5], centres[:5] * 2]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, []), (105, [1.0, 2.0])]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == len(rows + odd)
    assert [found[i].n_links for i in range(len(x))] == (linked.sum(1) - 1).tolist()
    assert all(found[i].component_id == int(np.flatnonzero(linked[i]).min()) for i in range(len(x)))
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_near_vectors_join_whatever_their_order(spark):
    draw = np.random.default_rng(9)
    ids = draw.permutation(240)
    group = np.arange(240) % 12
    x = draw.normal(size=(12, 16))[group] + draw.normal(size=(240, 16)) * 0.01
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x, strict=True)], "vec_id long, embedding array<float>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {r.vec_id: r for r in vector_dedup.near_vectors(rows.repartition(7)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [found[int(i)].component_id for i in ids] == [int(ids[group == g].min()) for g in group]
    assert sum(r.kept for r in found.values()) == 12


def test_fingerprints_of_equal_and_edited_texts(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(jobs.document_fingerprints(spark, scratch).collect())
    texts = [r.text or "" for r in sorted(docs.collect())]
    assert len(rows) == len(texts)
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and (edited != text or row.near_edited == 1)
    by_text = {text: row.fingerprint for text, row in zip(texts, rows, strict=True)}
    assert all(by_text[text] == row.fingerprint for text, row in zip(texts, rows, strict=True))
    assert len(set(by_text.values())) > 80


def test_the_next_row_crosses_ranges_and_wraps(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE", 3)
    rows = [(5, "e"), (1, "a"), (None, "n"), (700, "y"), (700, "z"), (6, None), (9, "i"), (-40, "m")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "k long, text string, part string").repartition(3)
    found = fingerprints.with_next(docs, "k", "text", ["k", "text"]).collect()
    order = [(None, "n"), (-40, "m"), (1, "a"), (5, "e"), (6, None), (9, "i"), (700, "y"), (700, "z")]
    assert {(r.k, r.text): tuple(r.next) for r in found} == dict(zip(order, order[1:] + order[:1], strict=True))
    assert len(found) == len(rows)
    assert fingerprints.with_next(docs.limit(0), "k", "text", ["k"]).count() == 0


def test_fingerprints_of_common_texts_still_find_near_copies(spark):
    others = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(60)]
    copied, edited = ([f"{name}{k}" for k in range(60)] for name in ("copied", "edited"))
    copies = [" ".join(copied)] * 40 + [" ".join([*copied[:-1], "changed"])]
    near = [" ".join([*edited[:i], f"new{i}", *edited[i + 1 :]]) for i in range(30)]
    texts = spark.createDataFrame(list(enumerate(copies + near + others)), "doc_id long, text string")
    rows = fingerprints.fingerprinted(texts, "text", fingerprints.lexicon_of(texts, "text"), "hashes")
    pairs = rows.alias("a").join(rows.alias("b"), F.expr("a.doc_id + 1 = b.doc_id"))
    alike = {r[0]: r[1] for r in pairs.select("a.doc_id", fingerprints.likeness("a.hashes", "b.hashes")).collect()}
    assert alike[0] == 1 and alike[39] > 0.5
    assert all(alike[i] > 0.5 for i in range(41, 70))
    assert all(alike[i] < 0.1 for i in range(71, 130))


def jaccard_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and component of every text, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_jaccard_components_match_all_pairs(docs, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.near_duplicates(docs).collect()}
    assert found == jaccard_components({r.doc_id: r.text for r in docs.collect()})
    assert set_join.near_duplicates(empty).count() == 0


def test_barely_similar_texts_link_although_a_passage_is_common_to_all(spark):
    draw = random.Random(8)
    passage = [f"common{i}" for i in range(40)]
    texts = []
    for n in [6, 12, 25, 40, 60, 90, 150, 300] * 12:
        words = [f"w{draw.randrange(10**6)}" for _ in range(n)] + passage
        texts.append(" ".join(words))
        # As many words changed or added as bring the pair near a similarity of 0.8.
        changed = list(words)
        for at in draw.sample(range(len(words)), max(1, round(len(words) * draw.uniform(0.018, 0.026)))):
            changed[at] = f"new{at}"
        texts.append(" ".join(changed))
        texts.append(" ".join(words + [f"more{i}" for i in range(round(len(words) * draw.uniform(0.22, 0.26)))]))
    expected = jaccard_components(dict(enumerate(texts)))
    linked = sum(component != i for i, (_, component) in expected.items())
    assert 50 < linked < 180
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.near_duplicates(rows).collect()}
    assert found == expected


def test_texts_that_are_never_compared_mostly_stay_out_of_the_join(spark):
    rows = spark.range(-5000, 5000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    wanted = rows.where("doc_id % 50 = 0").select("doc_id")
    left = set_join.mostly_in(rows, wanted.union(wanted))
    assert left.columns == rows.columns
    assert left.join(wanted, "doc_id").count() == 200
    assert left.count() < 2500
    assert set_join.mostly_in(rows, wanted.limit(0)).count() == 0


def test_passages_that_start_earlier_go(docs, empty):
    seen, expected = set(), {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        words = WORD.findall(r.text or "")
        gone = set()
        for i in range(len(words) - 19):
            run = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if run in seen else set()
            seen.add(run)
        expected[r.doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    found = passages.dedup_passages(docs).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected and len(found) == len(expected)
    assert passages.dedup_passages(empty).count() == 0


def test_rows_that_share_a_key_are_all_kept(spark):
    rows = [(1, "a b c " * 30), (1, "a b c " * 30), (1, "short"), (2, "a b c " * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(r.doc_id for r in passages.dedup_passages(table).collect()) == {1: 3, 2: 1}
    assert Counter(r.doc_id for r in line_dedup.dedup_lines(table).collect()) == {1: 3, 2: 1}
    assert sum(len(r.pieces) for r in packing.pack_documents(table).collect()) == 4


def test_quality_model_on_documents_it_has_not_seen(spark, docs):
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(400)]
    rows = [(i, t.upper() + "!!" if i % 3 == 0 else t, int(i % 3 != 0)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table.drop("quality"), table.where("doc_id < 300").select("doc_id", "quality"))
    scored = table.where("doc_id >= 300").select("quality", quality.quality_score(model, "text").alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.quality) for r in scored)
    odd = docs.select(quality.quality_score(model, "text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    nothing = quality.train(table.limit(0), table.select("doc_id", "quality"))
    assert boosting.probability(nothing, np.zeros((2, 14))).tolist() == [0.5, 0.5]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}
