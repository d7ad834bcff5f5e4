import hashlib
import io
import os
import re

import numpy as np
import pytest
from llm.helpers import odd_rows, prose, table
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainlens.llm import middles, token_files, vector_codes


def byte_tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_give_back_every_id_in_order(spark, tmp_path):
    texts = [None, "", " \n\n  a\tb \r\n", "It's 12 Ünï 中文 <|endoftext|> x", prose(1, 40_000), *[prose(k % 7, 300) for k in range(60)]]
    docs = table(spark, texts).orderBy(F.rand(1)).repartition(5)
    shards = token_files.write_token_ids(docs, f"file://{tmp_path}/ids", byte_tokenizer_path(), shard_ids=5000)
    assert shards.count() > 5
    got = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_files.read_token_ids(shards).collect()}
    tokenizer, start = Tokenizer.from_file(byte_tokenizer_path()), 0
    for k, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[k] == (start, want)
        start += len(want)


def test_token_files_of_odd_and_empty_tables(spark, tmp_path):
    docs = odd_rows(spark)
    write = lambda d, name: token_files.write_token_ids(d, f"file://{tmp_path}/{name}", byte_tokenizer_path())
    rows = token_files.read_token_ids(write(docs, "odd")).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [*range(5), 4, 5, 6, None, None]
    assert token_files.read_token_ids(write(docs.limit(0), "empty")).count() == 0


@pytest.mark.parametrize("n, kinds", [(0, 5), (1, 5), (3, 1), (20_000, 1), (20_000, 40), (20_000, 70_000)])
def test_any_range_of_a_shard_can_be_read_alone(n, kinds):
    ids = np.random.default_rng(n + kinds).zipf(1.3, n).astype(np.uint64) % kinds
    ids = ids.astype(np.uint32)
    data = io.BytesIO(b"before" + token_files.shard_bytes([1, None], [ids[: n // 3], ids[n // 3 :]]))
    shard = token_files.Shard(data, 6)
    assert shard.sizes.tolist() == [n // 3, n - n // 3] and shard.has_id.tolist() == [1, 0]
    for start, stop in [(0, n), (0, 1), (n // 2, n // 2 + 7), (n - 1, n), (n // 3, n), (5, 5), (257, 300)]:
        assert shard.ids(max(start, 0), stop).tolist() == ids[max(start, 0) : stop].tolist()


def test_frequent_pairs_get_rules_that_save_space():
    ids = np.array([5, 9, 7, 7] * 1000, np.uint32)
    terminals, rules, symbols = token_files.replace_pairs(ids)
    assert terminals.tolist() == [5, 7, 9] and len(rules) >= 3 and len(symbols) < 200


def plain_codes(vectors, n_parts, n_entries, rounds):
    """Codebooks and codes by comparing every part with every entry."""
    whole = np.floor(np.array(vectors, np.float64) * 256).astype(np.int64).reshape(len(vectors), n_parts, -1)
    books = [whole[:n_entries, p].copy() for p in range(n_parts)]
    for turn in range(rounds + 1):
        distance = [((whole[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(n_parts)]
        nearest = [d.argmin(axis=1) for d in distance]
        if turn < rounds:
            for p in range(n_parts):
                for e in set(nearest[p].tolist()):
                    books[p][e] = np.floor_divide(whole[nearest[p] == e, p].sum(axis=0), (nearest[p] == e).sum())
    return np.stack(books), np.stack(nearest, 1), sum(d.min(axis=1) for d in distance)


@pytest.mark.parametrize("spread", [0.05, 1.0, 1e3])
def test_vector_codes_match_a_plain_search(spark, spread):
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-40, 40, (700, 12)) * spread).astype(np.float32).astype(float).tolist()
    vectors += [vectors[9]] * 50
    rows = [(k, v, k % 3 or None, "extra") for k, v in enumerate(vectors)]
    rows += [(-1, None, 1, ""), (-2, [float("nan")] * 12, 1, ""), (-3, [None] * 12, 1, ""), (-4, [float("inf")] * 12, 1, ""), (-5, [1.0] * 8, 1, ""), (-6, [], 1, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, _label string")
    usable = vector_codes.usable_vectors(table, "embedding", 4).repartition(3)
    books = vector_codes.learn_codebooks(usable, n_parts=4, n_entries=20)
    want_books, want_codes, want_error = plain_codes(vectors, 4, 20, 2)
    assert books.tolist() == want_books.tolist()
    got = {r["vec_id"]: r for r in vector_codes.encode_vectors(usable, books).collect()}
    assert sorted(got) == list(range(len(vectors)))
    for k, r in got.items():
        same = [j for j in range(len(vectors)) if (j % 3 or None) == (k % 3 or None)]
        assert list(r["code"]) == want_codes[k].tolist() and r["error"] == want_error[k]
        assert k > 20 or r["label_error"] == want_error[same].sum()


def test_vector_codes_of_an_empty_table_and_back(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25, -1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    books = vector_codes.learn_codebooks(table, n_parts=2)
    decoded = vector_codes.encode_vectors(table, books).select(vector_codes.decode(F.col("code"), books)).first()[0]
    assert decoded == pytest.approx([0.5, 0.25, -1.0, 2.0], abs=1 / 256)
    none = vector_codes.usable_vectors(table.limit(0), "embedding", 2)
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none, n_parts=2)).count() == 0


def plain_middle(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(h[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_a_plain_cut_and_can_be_restored(spark):
    lined = lambda k, n: prose(k, n).replace("a ", "é\n").replace("b ", "\r\n\n")
    texts = [None, "", "\n", "a", "a\n", "\n\na", "x <S> y\nz", "<S\nP>", *[lined(k, 10 * k) for k in range(40)], lined(99, 60_000)]
    found = middles.fill_in_middle(table(spark, texts)).withColumn("text", middles.restore(F.col("form"), F.col("output")))
    rows = {r["doc_id"]: r for r in found.collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_middle(k, text or "")
        assert r["text"] == (text or "")
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}


def test_middles_of_odd_and_empty_tables(spark):
    docs = odd_rows(spark)
    found = middles.fill_in_middle(docs)
    assert found.count() == docs.count() and middles.fill_in_middle(docs.limit(0)).count() == 0
    assert middles.fill_in_middle(docs, rearranged=0).where("form != 'plain'").count() == 0


@pytest.mark.parametrize("block", [1, 3, 8, 4096])
def test_line_ends_are_found_in_any_blocks(block):
    text = "ä\n\nbc\nü中\n\n\nx".encode()
    tree, ends = middles.LineTree(text, block), [0, *[k + 1 for k, x in enumerate(text) if x == 10], len(text)]
    assert tree.n_lines == len(ends) - 1
    assert [tree.end_of_line(k) for k in range(len(ends))] == [(e, len(text[:e].decode())) for e in ends]
