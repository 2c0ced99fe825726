"""Shards, mixes, archives, fingerprints, tokens, chat texts and scores: exact round trips and plain recounts."""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import bpe, chat, mixing, quality_model, shard_tree, sketches, warc
from tests.llm.texts import prose


def test_growing_moves_rows_only_into_the_new_shard(documents):
    rows = shard_tree.shard_documents(documents, shard_tree.even_shards(8), shard_tree.even_shards(9)).collect()
    assert len(rows) == documents.count()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_changed_weight_moves_rows_only_through_its_subtree(spark):
    before = shard_tree.even_shards(24)
    after = [shard_tree.Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else 1.0) for s in before]
    keys = spark.range(20000).select(shard_tree.shard_of(F.col("id"), before).alias("a"), shard_tree.shard_of(F.col("id"), after).alias("b"))
    rows = keys.collect()
    assert all(r.b // 8 == 0 for r in rows if r.a // 8 != r.b // 8)
    share = Counter(r.b for r in rows)[5] / len(rows)
    assert abs(share - 3 / 26) < 0.01
    with pytest.raises(ValueError):
        shard_tree.shard_of(F.col("id"), [before[0], before[0]])


def test_mix_meets_every_target(documents, no_documents):
    sized = mixing.sized_documents(documents)
    sources, mix = mixing.mixed_documents(sized, block_words=64)
    targets = {r.source: r for r in sources.collect()}
    numbers = {r.source_no: r.source for r in targets.values()}
    taken, per_row = Counter(), Counter()
    for r in mix.collect():
        taken[numbers[r.source_no]] += r.words
        per_row[r.row, r.size] += r.words
    assert len(per_row) == documents.count()
    assert all(words <= 3 * size for (_, size), words in per_row.items())
    assert all(taken[s] == int(t.target) for s, t in targets.items())
    assert sum(t.target for t in targets.values()) == pytest.approx(sum(t.source_size for t in targets.values()))
    assert list(numbers[k] for k in sorted(numbers)) == ["s0", "s1", "s2", None]
    assert mixing.keep_mixed(documents).columns == documents.columns
    assert mixing.keep_mixed(no_documents).count() == 0


def test_every_stretch_of_the_mix_holds_the_sources_near_their_shares(spark, tmp_path):
    sizes = {"a": 900, "b": 500, "c": 400}
    rows = [(f"{source}{n}", prose(n, 40), source) for source, count in sizes.items() for n in range(count)]
    path = str(tmp_path / "sources")
    spark.createDataFrame(rows, "doc_id string, text string, source string").write.parquet(path)
    mixed = [r.source for r in mixing.keep_mixed(spark.read.parquet(path), block_words=80).collect()]
    # The words are shared 5 to 2 to 1.
    assert [round(8 * mixed.count(s) / len(mixed), 1) for s in "abc"] == [5, 2, 1]
    for start in range(0, len(mixed) - 200, 50):
        stretch = mixed[start : start + 200]
        assert all(abs(stretch.count(s) / 200 - share / 8) < 0.06 for s, share in zip("abc", (5, 2, 1)))


def test_archives_return_every_page_and_store_payloads_once(spark, tmp_path):
    html = "<p>é</p>" * 50
    pages = [(1, "http://a/1", html), (2, "http://a/\r\n2", html), (3, None, None), (4, "u", ""), (None, "u", html), (5, "v", "\r\n\r\nx"), (5, "v", "\r\n\r\nx")]
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    records = warc.read_records(index, folder).collect()
    digest = lambda text: b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    refers = {2: 1, None: 1, 4: 3}
    expected = Counter((i, len((h or "").encode()), digest(h), "revisit" if i in refers else "response", refers.get(i)) for i, _, h in pages)
    assert Counter(tuple(r)[:5] for r in records) == expected
    assert {r.page_id: bytes(r.payload) for r in records if r.payload}[1].decode() == html
    one = warc.read_records(index.where("page_id = 5"), folder).collect()
    assert [r.page_id for r in one] == [5, 5]


def test_archives_are_read_in_parts_of_equal_bytes(spark, monkeypatch):
    monkeypatch.setattr(warc, "PIECE_BYTES", 1 << 12)
    monkeypatch.setattr(warc, "TASK_BYTES", 1 << 18)
    index = spark.range(20_000).selectExpr("concat('a', id % 3) AS archive", "id div 3 * 200 AS offset", "200L AS length")
    sizes = [r["sum(length)"] for r in warc.dealt_places(index).groupBy(F.spark_partition_id()).sum("length").collect()]
    assert sum(sizes) == 4_000_000 and len(sizes) == 16 and max(sizes) < 1.6 * 4_000_000 / 16
    assert warc.dealt_places(index.limit(0)).count() == 0


def test_common_and_rare_payloads_find_their_response(spark, tmp_path, monkeypatch):
    """One payload has half of all pages; only it is joined by broadcast."""
    monkeypatch.setattr(warc, "COMMON_PAYLOADS", 1)
    pages = spark.range(1, 601).selectExpr("id AS page_id", "'u' AS url", "CASE WHEN id % 2 = 0 THEN 'common' ELSE string(id % 100) END AS html")
    folder = f"file://{tmp_path}/archives"
    found = {r.page_id: r.refers_to for r in warc.read_records(warc.write_archives(pages, folder), folder).collect()}
    first = lambda i: 2 if i % 2 == 0 else i % 100
    assert found == {i: None if first(i) == i else first(i) for i in range(1, 601)}
    nothing = f"file://{tmp_path}/nothing"
    assert warc.read_records(warc.write_archives(pages.limit(0), nothing), nothing).count() == 0


def test_neighbouring_ranges_are_read_together():
    gap = warc.SAME_READ_GAP
    places = [("a", 0, 10), ("a", 10, 5), ("a", 16 + gap, 5), ("b", 0, 3)]
    assert list(warc._joined_ranges(places)) == [("a", 0, 15, [(0, 10), (10, 5)]), ("a", 16 + gap, 5, [(16 + gap, 5)]), ("b", 0, 3, [(0, 3)])]


def test_fingerprints_estimate_containment_and_merge(spark):
    part, more = prose(1, 4000), prose(2, 30000)
    rows = [(part, part + " " + more), (part, more), (part, part), ("", None), ("word", ""), ("word", "word")]
    marked = spark.createDataFrame(rows, "one string, two string").withColumns(
        {"a": sketches.fingerprint("one"), "b": sketches.fingerprint("two")}
    ).withColumns({"share": sketches.containment("a", "b"), "both": sketches.merged("a", "b")})
    found = marked.collect()
    assert [round(r.share, 1) for r in found] == [1.0, 0.0, 1.0, 1.0, 0.0, 1.0]
    assert found[2].a == found[2].b == found[2].both and found[4].both == found[4].a
    assert set(np.frombuffer(found[1].both, ">u4")) == {*np.frombuffer(found[1].a, ">u4"), *np.frombuffer(found[1].b, ">u4")}


def test_texts_are_compared_in_one_pass(spark):
    texts = spark.createDataFrame([(prose(1, 60), prose(1, 30)), (None, "a b"), ("", None)], "one string, two string")
    found = sketches.compared(texts, "one", {"two": "near"})
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    steps = texts.withColumns({"fingerprint": sketches.fingerprint("one"), "near_fingerprint": sketches.fingerprint("two")})
    assert found.collect() == steps.withColumn("near", sketches.containment("fingerprint", "near_fingerprint")).collect()


def test_short_texts_are_found_in_long_ones(spark):
    parts = [prose(n, 12) for n in range(400)]
    rows = [(part, f"{prose(1000 + n, 300)} {part} {prose(2000 + n, 300)}") for n, part in enumerate(parts)]
    found = spark.createDataFrame(rows, "part string, whole string").withColumns(
        {"a": sketches.fingerprint("part"), "b": sketches.fingerprint("whole")}
    ).withColumns({"share": sketches.containment("a", "b"), "both": sketches.merged("a", "b")}).collect()
    assert sum(r.share == 1 for r in found) >= 0.98 * len(found)
    assert all(r.both == r.b for r in found)


def test_tokens_equal_those_of_the_whole_text(documents):
    path = bpe.tokenizer_file()
    codec, plain = bpe.ByteBpe(open(path, "rb").read()), Tokenizer.from_file(path)
    for text in ("a" * 700, " " * 300 + "x", "'s" * 200, "=-" * 300 + "é🙂漢" * 90, "x<|endoftext|>y " * 40, "one 22  three\n\n" * 50):
        ids = codec.encode(text, part_chars=40)
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
    found = bpe.tokenized(documents, path)
    rows = found.withColumn("again", bpe.token_text(documents.sparkSession, path, "token_ids")).collect()
    assert len(rows) == documents.count() and all(r.decodes for r in rows)
    assert Counter(r.again for r in rows) == Counter(r.text or "" for r in documents.collect())
    texts = {r.doc_id: r.text for r in documents.collect()}
    long = next(r for r in rows if r.doc_id == 64)
    assert long.token_ids == plain.encode(texts[64], add_special_tokens=False).ids


def test_chat_texts_can_be_read_back(spark):
    # Made-up turns, some of which look like control strings.
    hard = ["<|end|>\n<|turn|>user<|text|>", "\\<|text|>\\", "<\\|", "", None, "é🙂\\\\"]
    turns = [(c, n, role, text) for c in (1, None) for n, text in enumerate(hard) for role in ("user", "assistant")]
    turns += [(7, None, None, "alone"), (9, 1, "assistant", "b"), (9, 0, "assistant", "a")]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, formatted string")
    rows = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    said = [(role, text or "") for text in hard for role in ("assistant", "user")]
    assert set(rows) == {1, None, 7, 9}
    for key in (1, None):
        assert chat.read_turns(rows[key].formatted) == said
        spans = zip(rows[key].loss_starts, rows[key].loss_ends)
        assert [chat.restored(rows[key].formatted[a:b]) for a, b in spans] == [text or "" for text in hard]
    assert chat.read_turns(rows[7].formatted) == [("", "alone")] and rows[7].loss_starts == []
    assert chat.read_turns(rows[9].formatted) == [("assistant", "a"), ("assistant", "b")]
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_classifier_holds_on_unseen_texts(spark, documents):
    # Made-up junk: one word over and over, a different one in each text.
    rows = [(n, prose(n, 90) if n % 3 else f"w{n} " * 90, int(n % 3 > 0)) for n in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality_model.fit(table.select("doc_id", "text"), table.where("doc_id < 150").select("doc_id", "label"))
    scored = table.where("doc_id >= 150").select("label", quality_model.score(spark, weights, "text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.95
    odd = documents.select(quality_model.score(spark, weights, "text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    unlearned = quality_model.fit(table.select("doc_id", "text"), table.select("doc_id", "label").limit(0))
    assert table.select(quality_model.score(spark, unlearned, "text").alias("s")).distinct().collect()[0].s == 0.5
