"""Text operators on columns with clashing names, groups of copies and unusual texts, and the stages of the pipeline.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from folio.llm import boosting, jobs, line_dedup, mixing, packing, sharding, token_trees
from folio.llm.text import word_count

CLASHING = ["copies", "target", "source_size", "draw", "whole", "cut", "n_lines", "n_removed", "of", "at", "window", "salt"]
CLASHING += ["node", "code", "shard", "slot", "block", "place", "start", "row", "size", "tie", "own", "large", "values", "a.b"]


@pytest.fixture(scope="module")
def crowded(spark):
    """Documents whose further columns are named like those that the operators work with."""
    text = F.when(F.col("id") % 7 == 0, None).otherwise(F.expr("concat_ws('\n', 'one', 'two', 'three', string(id % 9))"))
    docs = spark.range(40).select(F.col("id").alias("doc_id"), text.alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    return docs.select("*", *(F.lit(7).cast("long").alias(c) for c in CLASHING))


def test_added_columns_replace_those_of_the_same_name(crowded):
    drawn = mixing.draw("doc_id")
    sized = crowded.select("source", word_count("text").alias("size"), drawn.alias("draw"))
    plan = mixing.plan_mix(sized, mixing.cycled_weights(sized, (5, 2, 1)))
    mixed = mixing.with_copies(crowded, plan, drawn)
    cleaned = line_dedup.dedup_lines(crowded)
    placed = sharding.shard(crowded, {"id": F.col("doc_id")}, F.lit(0).cast("long"), 3)
    slotted = sharding.with_slots(placed, "doc_id", 2)
    for table, added in [(mixed, {"copies", "source_size", "target"}), (cleaned, {"n_lines", "n_removed"}), (slotted, {"shard", "slot"})]:
        assert sorted(table.columns) == sorted(crowded.columns)
        rows = table.collect()
        assert len(rows) == 40
        assert all(r[c] == 7 for r in rows for c in set(CLASHING) - added)
    assert {r.n_removed for r in cleaned.collect()} == {0, 3, 4}


def test_targets_match_water_filling(spark):
    sizes = {"a": 100, "b": 4000, "c": 10, "d": 900, None: 50}
    sized = spark.createDataFrame([(s, n, i) for i, (s, n) in enumerate(sizes.items())], "source string, size long, draw long")
    plan = mixing.plan_mix(sized, mixing.cycled_weights(sized, (5, 2, 1)))
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    expected, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while True:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 3 * sizes[s]}
        if not full:
            break
        expected |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_sources -= full
    expected |= {s: level * weights[s] for s in open_sources}
    assert {r.source: r.target for r in plan.collect()} == pytest.approx(expected)


def test_equal_texts_share_a_shard_where_they_fit(spark, scratch):
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(9999)}" for _ in range(draw.randint(5, 80))) for _ in range(3000)]
    total = sum(map(len, texts))
    # One group fills most of a shard, one a fifth, and one more than a whole shard.
    texts += [t for share, t in zip((0.11, 0.03, 0.3), texts, strict=False) for _ in range(int(total * share / len(t)))]
    texts += [None] * 3 + [""] * 3
    order = list(range(len(texts)))
    draw.shuffle(order)
    spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.balanced_shards(spark, scratch).collect()
    assert len(rows) == len(texts)
    shards, sizes, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in rows:
        shards[texts[r.doc_id] or ""].add(r.shard)
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert [t for t, own in shards.items() if len(own) > 1] == [texts[2]]
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_edits_in_texts_without_spaces_encode_their_surroundings():
    vocabulary = token_trees.Vocabulary(token_trees.rank_file(None))
    encoding, draw = vocabulary.encoding, random.Random(2)
    chinese = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(20_000))
    mixed = "".join(draw.choice(["語", "の", "テスト", "é", "ß", "'s", "　", "。", "x1", "😀", "한국"]) for _ in range(5_000))
    for text in (chinese, mixed, "ab1" * 3000):
        node = token_trees.tree(*token_trees.leaves(text, vocabulary))
        assert token_trees.total(node) == len(encoding.encode_ordinary(text))
        for at, end, new in [(9000, 9001, "中"), (50, 60, ""), (4000, 4000, "文字" * 9000), (0, 1, "'s "), (10**6, 10**6, "末")]:
            text, node, encoded = token_trees.edit(text, node, at, end, new, vocabulary)
            assert token_trees.total(node) == len(encoding.encode_ordinary(text))
            assert sum(node["lengths"]) == len(text)
            assert encoded < len(new) + 9100
    _, _, encoded = token_trees.edit(chinese, token_trees.tree(*token_trees.leaves(chinese, vocabulary)), 9000, 9001, "中", vocabulary)
    assert encoded < 6000


def test_arrays_of_trees_score_like_a_walk():
    draw = np.random.default_rng(6)
    x = draw.normal(size=(500, 5))
    model = boosting.fit(x, (x[:, 0] * x[:, 1] > 0.1).astype(int), trees=12, depth=3)
    for row, score in zip(x[:60], boosting.probability(model, x[:60]), strict=True):
        odds = model.base
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            odds += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-odds)))


def test_pieces_go_where_they_fill_best():
    draw = random.Random(7)
    sizes = [draw.randint(0, 512) for _ in range(400)]
    lengths, room, held = (64, 128, 256, 512), {}, {}
    packed = packing.pack(sizes, lengths)
    assert sorted(i for _, own in packed for i in own) == list(range(400))
    for length, own in packed:
        words = sum(sizes[i] for i in own)
        assert length == min(n for n in lengths if n >= words)
    # Replayed in the order of placing, no piece had an open sequence that it would have filled better.
    place = {i: k for k, (_, own) in enumerate(packed) for i in own}
    for i in sorted(range(400), key=lambda i: -sizes[i]):
        k = place[i]
        fits = [r for r in room.values() if r >= sizes[i]]
        if k in room:
            assert room[k] == min(fits)
        else:
            assert not fits
            left = sum(sizes) - sum(held.values())
            room[k] = min((n for n in lengths if n >= sizes[i]), key=lambda n: packing.sequence_cost(n) / max(1, min(n, left)))
        room[k] -= sizes[i]
        held[i] = sizes[i]


def test_pipeline_stages_keep_what_they_should(spark):
    schema = "doc_id long, text string, source string, n_chars long"
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), "a\nb\nc\nown line", "x\na\nb\nc", "a\nb\nc", "", None]
    docs = spark.createDataFrame([(i, t, "s", len(t or "")) for i, t in enumerate(texts)], schema)
    cleaned = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert cleaned == {i: (t, None if t is None else len(t)) for i, t in enumerate(texts) if i not in (3, 4)} | {3: ("x", 1)}
    first = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in first.collect()) == [0, 2, 3, 4, 5, 6] and first.columns == docs.columns
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and set(mixed.groupBy("doc_id").count().toPandas()["count"]) == {1}
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted(p.doc_id for r in packed for p in r.pieces) == list(range(7))
